"""Each of the 54 checks passes on clean rows and fails on a defect."""

import datetime as dt

import pytest

from reelhouse.operators import video_checks as vc
from reelhouse.schemas import DIMENSION, HISTORY, STAGING

# Made-up rows: one clean row per table, then one defect at a time.
NOW = dt.datetime(2026, 12, 11, 0, 0, 0)
T = dt.datetime(2026, 12, 10, 14, 0, 0)
IVL = dt.timedelta


def staging_row(**kw):
    row = dict(video_id="abcdefghijk", title="A title", published_at=dt.datetime(2026, 11, 1),
               duration="PT1M5S", duration_readable="1:05", view_count=10, like_count=1,
               comment_count=0, channel_id="UC" + "x" * 22, channel_handle="handle",
               extraction_date=T, created_at=T)
    row.update(kw)
    return row


def dimension_row(**kw):
    row = dict(video_id="abcdefghijk", title="A title", published_at=dt.datetime(2026, 11, 1),
               duration="PT1M5S", duration_readable="1:05", duration_seconds=IVL(seconds=65),
               duration_label="long", channel_id="UC" + "x" * 22, channel_handle="handle",
               created_at=T, updated_at=T)
    row.update(kw)
    return row


def history_row(**kw):
    row = dict(id=1, video_id="abcdefghijk", view_count=10, like_count=1, comment_count=0,
               recorded_at=T, created_at=T)
    row.update(kw)
    return row


def run(spark, table, rows, parent_rows=None):
    if table == "staging":
        return {r["check_id"]: r for r in vc.check_staging(
            spark.createDataFrame(rows, STAGING), NOW).collect()}
    if table == "dimension":
        return {r["check_id"]: r for r in vc.check_dimension(
            spark.createDataFrame(rows, DIMENSION), NOW).collect()}
    parent = spark.createDataFrame(parent_rows or [dimension_row()], DIMENSION)
    return {r["check_id"]: r for r in vc.check_history(
        spark.createDataFrame(rows, HISTORY), parent, NOW).collect()}


def test_clean_tables_pass(spark):
    for table, row in (("staging", staging_row()), ("dimension", dimension_row()),
                       ("history", history_row())):
        results = run(spark, table, [row])
        assert all(r["outcome"] == "pass" for r in results.values()), results


def test_result_shape(spark):
    r = run(spark, "staging", [staging_row()])
    assert len(r) == 20
    assert r["stg01"]["kind"] == "row_count" and r["stg01"]["column_name"] is None
    assert r["stg19"]["value"] == int((NOW - T).total_seconds())
    assert len(run(spark, "dimension", [dimension_row()])) == 17
    assert len(run(spark, "history", [history_row()])) == 17


STAGING_DEFECTS = [
    ("stg01", []),
    ("stg02", [staging_row(video_id=None)]),
    ("stg03", [staging_row(title=None)]),
    ("stg04", [staging_row(published_at=None)]),
    ("stg05", [staging_row(duration=None)]),
    ("stg06", [staging_row(duration_readable=None)]),
    ("stg07", [staging_row(channel_id=None)]),
    ("stg08", [staging_row(channel_handle=None)]),
    ("stg09", [staging_row(extraction_date=None)]),
    ("stg10", [staging_row(video_id="abc")]),
    ("stg11", [staging_row(title="")]),
    ("stg11", [staging_row(title="x" * 501)]),
    ("stg12", [staging_row(duration="1:00")]),
    ("stg13", [staging_row(duration_readable="5:5")]),
    ("stg13", [staging_row(duration_readable="1:05\n")]),
    ("stg14", [staging_row(channel_id="UCshort")]),
    ("stg15", [staging_row(view_count=-1)]),
    ("stg16", [staging_row(like_count=-1)]),
    ("stg17", [staging_row(comment_count=-1)]),
    ("stg18", [staging_row(), staging_row()]),
    ("stg19", [staging_row(extraction_date=NOW - IVL(days=1))]),
    ("stg20", [staging_row(created_at=NOW - IVL(days=2))]),
]


@pytest.mark.parametrize("check_id,rows", STAGING_DEFECTS)
def test_staging_defect_fails(spark, check_id, rows):
    assert run(spark, "staging", rows)[check_id]["outcome"] == "fail"


DIMENSION_DEFECTS = [
    ("dim01", []),
    ("dim02", [dimension_row(video_id=None)]),
    ("dim03", [dimension_row(title=None)]),
    ("dim04", [dimension_row(published_at=None)]),
    ("dim05", [dimension_row(channel_id=None)]),
    ("dim06", [dimension_row(duration_seconds=None)]),
    ("dim07", [dimension_row(duration_label=None)]),
    ("dim08", [dimension_row(video_id="abcdefghijkl")]),
    ("dim09", [dimension_row(title="x" * 501)]),
    ("dim10", [dimension_row(duration_label="Long")]),
    ("dim11", [dimension_row(duration_label="short")]),
    ("dim12", [dimension_row(duration_seconds=IVL(seconds=59.9))]),
    ("dim13", [dimension_row(duration_seconds=None)]),
    ("dim14", [dimension_row(), dimension_row()]),
    ("dim15", [dimension_row(created_at=None)]),
    ("dim16", [dimension_row(updated_at=NOW - IVL(days=3))]),
    ("dim17", [dimension_row(published_at=NOW + IVL(seconds=1))]),
]


@pytest.mark.parametrize("check_id,rows", DIMENSION_DEFECTS)
def test_dimension_defect_fails(spark, check_id, rows):
    assert run(spark, "dimension", rows)[check_id]["outcome"] == "fail"


HISTORY_DEFECTS = [
    ("his01", []),
    ("his02", [history_row(video_id=None)]),
    ("his03", [history_row(view_count=None)]),
    ("his04", [history_row(like_count=None)]),
    ("his05", [history_row(comment_count=None)]),
    ("his06", [history_row(recorded_at=None)]),
    ("his07", [history_row(view_count=-1, like_count=0)]),
    ("his08", [history_row(like_count=-1)]),
    ("his09", [history_row(comment_count=-1)]),
    ("his10", [history_row(view_count=1000, like_count=1200)]),
    ("his11", [history_row(view_count=1000, comment_count=1500)]),
    ("his12", [history_row(recorded_at=NOW + IVL(hours=1))]),
    ("his13", [history_row(recorded_at=NOW - IVL(days=1))]),
    ("his14", [history_row(created_at=NOW - IVL(days=5))]),
    ("his15", [history_row(video_id="orphan00000")]),
    ("his16", [history_row(view_count=0, like_count=3, comment_count=0)]),
    ("his17", [history_row(view_count=0, like_count=0, comment_count=2)]),
]


@pytest.mark.parametrize("check_id,rows", HISTORY_DEFECTS)
def test_history_defect_fails(spark, check_id, rows):
    assert run(spark, "history", rows)[check_id]["outcome"] == "fail"


def test_null_comparisons_are_no_failure(spark):
    r = run(spark, "history", [history_row(view_count=None, like_count=5, comment_count=None)])
    assert r["his10"]["outcome"] == "pass" and r["his16"]["outcome"] == "pass"


def test_valid_vectors_pass(spark):
    # Lengths of exactly 1 and 500, ids with - and _, readable forms with many digits.
    rows = [staging_row(video_id="abc-def_ghi", title="x", duration_readable="100:59"),
            staging_row(video_id="abc-def_gh2", title="y" * 500, duration_readable="1:23:45")]
    r = run(spark, "staging", rows)
    assert all(r[c]["outcome"] == "pass" for c in ("stg10", "stg11", "stg13", "stg18"))


def test_suite_has_54_checks(spark):
    suite = vc.quality_suite(spark.createDataFrame([staging_row()], STAGING),
                             spark.createDataFrame([dimension_row()], DIMENSION),
                             spark.createDataFrame([history_row()], HISTORY), NOW)
    rows = suite.collect()
    assert len(rows) == 54 and len({r["check_id"] for r in rows}) == 54


def test_freshness_boundary(spark):
    # Exactly one day old fails; one second less passes.
    r = run(spark, "staging", [staging_row(extraction_date=NOW - IVL(days=1), created_at=NOW - IVL(seconds=86399))])
    assert r["stg19"]["value"] == 86400 and r["stg19"]["outcome"] == "fail"
    assert r["stg20"]["value"] == 86399 and r["stg20"]["outcome"] == "pass"
