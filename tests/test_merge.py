"""Table maintenance on small hand-built cases: upserts, deletes, cascades, appends."""

from pyspark.sql import functions as F

from reelhouse.operators import merge


def test_upsert_updates_and_inserts(spark):
    old = spark.createDataFrame([("1", 1000, "t1"), ("2", 2000, "t2")], "k string, views bigint, first string")
    new = spark.createDataFrame([("1", 1500), ("2", 2000), ("3", 3000)], "k string, views bigint")
    got = {r["k"]: (r["views"], r["first"]) for r in merge.upsert(old, new, "k", ["views"]).collect()}
    assert got == {"1": (1500, "t1"), "2": (2000, "t2"), "3": (3000, None)}
    actions = {r["k"]: r["action"] for r in merge.diff_keys(old, new, "k").collect()}
    assert actions == {"1": "update", "2": "update", "3": "insert"}


def test_upsert_null_overwrites(spark):
    old = spark.createDataFrame([("1", 1000)], "k string, likes bigint")
    new = spark.createDataFrame([("1", None)], "k string, likes bigint")
    assert merge.upsert(old, new, "k", ["likes"]).first()["likes"] is None


def test_delete_missing(spark):
    old = spark.createDataFrame([(k, "a") for k in ("1", "2", "3", "4")], "k string, ch string")
    new = spark.createDataFrame([(k, "a") for k in ("2", "3", "5", "6")], "k string, ch string")
    assert sorted(r["k"] for r in merge.delete_missing(old, new, "k").collect()) == ["2", "3"]
    other = spark.createDataFrame([("9", "b")], "k string, ch string")
    both = old.unionByName(other)
    kept = sorted(r["k"] for r in merge.delete_missing(both, new, "k", scope="ch").collect())
    assert kept == ["2", "3", "9"]
    assert sorted(r["k"] for r in merge.diff_keys(old, new, "k").where("action = 'delete'").collect()) == ["1", "4"]


def test_cascade_and_orphans(spark):
    hist = spark.createDataFrame([("1", 1), ("1", 2), ("2", 3)], "k string, id bigint")
    gone = spark.createDataFrame([("1",)], "k string")
    assert [r["id"] for r in merge.cascade_delete(hist, gone, "k").collect()] == [3]
    parent = spark.createDataFrame([("2",)], "k string")
    assert [r["id"] for r in merge.delete_orphans(hist, parent, "k").collect()] == [3]
    assert sorted(r["id"] for r in merge.orphans(hist, parent, "k").collect()) == [1, 2]


def test_append_history_skips_replays(spark):
    hist = spark.createDataFrame([("1", 10, "2026-12-01")], "k string, v bigint, t string")
    rows = spark.createDataFrame([("1", 11, "2026-12-01"), ("1", 12, "2026-12-02")], "k string, v bigint, t string")
    assert merge.append_history(hist, rows, "k", "t").count() == 2
    assert merge.append_history(hist, rows, "k", "t", skip_existing=False).count() == 3


def test_fill_defaults_keeps_explicit_null(spark):
    df = spark.createDataFrame([("1", None)], "k string, views bigint")
    out = merge.fill_defaults(df, {"views": F.lit(0).cast("bigint"), "likes": F.lit(0).cast("bigint")},
                              ["k", "views", "likes"]).first()
    assert out["views"] is None and out["likes"] == 0
