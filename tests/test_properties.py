"""Property tests: random durations against Python arithmetic, and random
snapshot archives replayed in closed form against a file-by-file fold."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.functions import durations
from reelhouse.operators import replay
from reelhouse.schemas import SNAPSHOT_ENTRIES, SNAPSHOT_FILES

from test_replay_model import fold_model

PARTS = st.tuples(st.integers(0, 3), st.integers(0, 9), st.integers(0, 30), st.integers(0, 70),
                  st.integers(0, 80), st.sampled_from(["", ".5", ".25", ".999"]))


def iso(w, d, h, m, s, frac):
    text = "P" + (f"{w}W" if w else "") + (f"{d}D" if d else "")
    time = (f"{h}H" if h else "") + (f"{m}M" if m else "") + (f"{s}{frac}S" if s or frac else "")
    text += ("T" + time) if time else ""
    return text if text != "P" else "PT0S"


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PARTS, min_size=1, max_size=40))
def test_durations_match_arithmetic(spark, parts):
    rows = [(iso(*p),) for p in parts]
    df = spark.createDataFrame(rows, "d string")
    got = df.select("d", durations.duration_total_seconds("d").alias("s"),
                    durations.readable_duration("d").alias("r")).collect()
    for row, p in zip(got, parts):
        w, d, h, m, s, frac = p
        seconds = Decimal(w * 604800 + d * 86400 + h * 3600 + m * 60 + s) + Decimal("0" + frac if frac else "0")
        assert row["s"] == seconds, row["d"]
        whole = int(seconds)
        hours, minutes, secs = whole // 3600, whole % 3600 // 60, whole % 60
        expected = f"{hours}:{minutes:02d}:{secs:02d}" if hours else f"{minutes}:{secs:02d}"
        assert row["r"] == expected, row["d"]


T0 = dt.datetime(2026, 12, 1, 14, 0, 0)
POOL = ["v1", "v2", "v3", "v4", "v5"]


@st.composite
def archives(draw):
    """Made-up archives: two channels, random daily listings, copies and replays."""
    files, entries = [], []
    for c, channel in enumerate(("UC" + "a" * 22, "UC" + "b" * 22)):
        days = draw(st.integers(1, 5))
        for day in range(days):
            time = (T0 + dt.timedelta(days=day, minutes=c)).isoformat()
            copies = 2 if draw(st.booleans()) and day == days - 1 else 1
            listed = draw(st.lists(st.sampled_from(POOL), unique=True, max_size=5))
            for copy in range(copies):
                name = f"{channel[2]}_{day}_{copy}.json"
                files.append((name, T0 + dt.timedelta(days=day, hours=copy), f"h{c}", channel,
                              time, len(listed)))
                pos = 0
                for vid in listed:
                    for _ in range(draw(st.integers(1, 2))):
                        pos += draw(st.integers(1, 3))
                        views = draw(st.one_of(st.none(), st.integers(0, 10**6).map(str)))
                        entries.append((name, pos, f"{channel[2]}{vid}", draw(st.sampled_from(["t", "T", None])),
                                        "2026-11-01T00:00:00Z", draw(st.sampled_from(["PT1M", "PT30S", "P0D"])),
                                        "1:00", views, None, "3"))
    return files, entries


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(archives())
def test_random_archives_match_fold(spark, archive):
    files, entries = archive
    fdf = spark.createDataFrame(files, SNAPSHOT_FILES)
    edf = spark.createDataFrame(entries, SNAPSHOT_ENTRIES)
    staging, history, _ = fold_model(files, entries)
    got = {r["video_id"]: r.asDict() for r in replay.staging_state(fdf, edf).collect()}
    assert got == staging
    got_history = sorted(tuple(r) for r in replay.history_state(fdf, edf).collect())
    assert got_history == sorted(history)
