"""Scalar rules: durations, counters, timestamps and title normalisation."""

import datetime as dt
from decimal import Decimal

import pytest

from reelhouse.functions import counters, durations, text, timestamps

# (text, seconds, readable, label); None seconds means invalid.
DURATION_VECTORS = [
    ("PT0S", 0, "0:00", "short"),
    ("PT1S", 1, "0:01", "short"),
    ("PT35S", 35, "0:35", "short"),
    ("PT58S", 58, "0:58", "short"),
    ("PT1M", 60, "1:00", "long"),
    ("PT2M28S", 148, "2:28", "long"),
    ("PT5M", 300, "5:00", "long"),
    ("PT13M11S", 791, "13:11", "long"),
    ("PT22M26S", 1346, "22:26", "long"),
    ("PT37M4S", 2224, "37:04", "long"),
    ("PT1H5M12S", 3912, "1:05:12", "long"),
    ("PT1H23M45S", 5025, "1:23:45", "long"),
    ("PT2H", 7200, "2:00:00", "long"),
    ("P1D", 86400, "24:00:00", "long"),
    ("P0D", 0, "0:00", "short"),
    ("P1W", 604800, "168:00:00", "long"),
    ("PT59.9S", Decimal("59.9"), "0:59", "short"),
    ("P1DT2H3M4.5S", Decimal("93784.5"), "26:03:04", "long"),
    ("INVALID", None, "0:00", None),
    ("PT", None, "0:00", None),
    ("P", None, "0:00", None),
    ("P1M", None, "0:00", None),
    ("1:00", None, "0:00", None),
    ("PT1H\n", None, "0:00", None),
    (None, None, "0:00", None),
]


def test_duration_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in DURATION_VECTORS], "d string")
    secs = durations.duration_total_seconds("d")
    rows = df.select("d", secs.alias("s"), durations.readable_duration("d").alias("r"),
                     durations.duration_label(secs).alias("l"),
                     durations.seconds_to_interval(secs).alias("i")).collect()
    got = {r["d"]: r for r in rows}
    for text_value, seconds, readable, label in DURATION_VECTORS:
        row = got[text_value]
        if seconds is None:
            assert row["s"] is None and row["i"] is None, text_value
        else:
            assert row["s"] == Decimal(seconds), text_value
            assert row["i"] == dt.timedelta(seconds=float(seconds)), text_value
        assert row["r"] == readable, text_value
        assert row["l"] == label, text_value


def test_counter_values(spark):
    cases = [("54506132", 54506132, False), (None, 0, False), ("", None, True),
             (" 42", None, True), ("1.5", None, True), ("12K", None, True), ("-", None, True),
             ("0042", 42, False), ("99999999999999999999", None, False)]
    df = spark.createDataFrame([(c[0],) for c in cases], "c string")
    rows = df.select("c", counters.counter_value("c").alias("v"),
                     counters.is_malformed_counter("c").alias("m")).collect()
    got = {r["c"]: (r["v"], r["m"]) for r in rows}
    for raw, value, malformed in cases:
        assert got[raw] == (value, malformed), raw


def test_strict_counter_fails_on_malformed(spark):
    df = spark.createDataFrame([("1.5",)], "c string")
    with pytest.raises(Exception):
        df.select(counters.counter_value_strict("c", "view_count")).collect()


def test_timestamps_drop_zone_without_shift(spark):
    cases = [("2026-12-03T14:27:41.123456", dt.datetime(2026, 12, 3, 14, 27, 41, 123456)),
             ("2026-11-29T06:16:43Z", dt.datetime(2026, 11, 29, 6, 16, 43)),
             ("2026-11-29T06:16:43+02:00", dt.datetime(2026, 11, 29, 6, 16, 43)),
             ("2026-13-29T06:16:43Z", None), ("garbage", None), (None, None),
             ("2026-11-29 06:16:43", None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = {r["t"]: r["n"] for r in df.select("t", timestamps.iso_to_ntz("t").alias("n")).collect()}
    for raw, expected in cases:
        assert got[raw] == expected, raw


def test_title_normalisation(spark):
    df = spark.createDataFrame([("Héllo  WORLD ",), ("ＡＢＣ ß x",), ("Straße",), (None,)], "t string")
    rows = df.select("t", text.normalized_title("t").alias("n"),
                     text.title_tokens("t").alias("k")).collect()
    got = {r["t"]: (r["n"], r["k"]) for r in rows}
    assert got["Héllo  WORLD "] == ("héllo world", ["héllo", "world"])
    assert got["ＡＢＣ ß x"] == ("abc ss x", ["abc", "ss", "x"])
    assert got["Straße"][0] == "strasse"
    assert got[None] == (None, None)
