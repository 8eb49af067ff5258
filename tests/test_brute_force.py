"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import collections
import datetime as dt
import math
import os
import re
import unicodedata
from reelhouse.operators import warehouse_analytics as W
from reelhouse.plans import archive_jobs, pipeline_jobs, warehouse_jobs
from reelhouse.schemas import  WAREHOUSE_VIDEOS
from reelhouse.sources.tables import read_table

from conftest import data_dir


def norm_title(t):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).casefold()).strip()


def video(vid, title, channel="UC" + "a" * 22):
    return (vid, title, dt.datetime(2026, 11, 1), "PT1M", "1:00", 60, "long", channel, "h",
            dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 30))


def test_duplicate_titles_brute_force(spark):
    # Made-up titles that differ only in case, spacing, width or ligature form.
    rows = [video("v1", "Hello  World"), video("v2", "hello world "), video("v3", "ＨＥＬＬＯ world"),
            video("v4", "Straße"), video("v5", "STRASSE"), video("v6", ""), video("v7", " "),
            video("v8", None), video("v9", "unique title"),
            video("w1", "hello world", channel="UC" + "b" * 22)]
    df = spark.createDataFrame(rows, WAREHOUSE_VIDEOS)
    got = {(r["channel_id"], r["norm_title"]): (r["videos"], r["video_ids"])
           for r in W.duplicate_titles_in_channel(df).collect()}
    groups = collections.defaultdict(list)
    for r in rows:
        if r[1] is not None:
            groups[(r[7], norm_title(r[1]))].append(r[0])
    expected = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == expected
    assert (("UC" + "a" * 22, "hello world")) in got and ("UC" + "a" * 22, "") in got


def test_duplicate_titles_on_tables(spark):
    root = os.path.join(data_dir(), "odd")
    videos = read_table(spark, root, "warehouse_videos")
    got = {(r["channel_id"], r["norm_title"]): r["video_ids"]
           for r in warehouse_jobs.duplicate_titles_in_channel(spark, root).collect()}
    groups = collections.defaultdict(list)
    for r in videos.select("channel_id", "title", "video_id").collect():
        if r["title"] is not None:
            groups[(r["channel_id"], norm_title(r["title"]))].append(r["video_id"])
    assert got == {k: sorted(v) for k, v in groups.items() if len(v) >= 2}


def test_title_tokens_within_bounds(spark):
    root = os.path.join(data_dir(), "sf0.01")
    titles = [r["title"] for r in read_table(spark, root, "warehouse_videos").select("title").collect()]
    counts = collections.Counter()
    for t in titles:
        if t is None:
            continue
        folded = unicodedata.normalize("NFKC", t).casefold()
        counts.update(m.group(0) for m in re.finditer(r"[^\W_]+", folded))
    n = sum(counts.values())
    got = {r["token"]: r["count_estimate"] for r in warehouse_jobs.approx_title_token_top(spark, root).collect()}
    assert len(got) == min(20, len(counts))
    for token, estimate in got.items():
        assert abs(estimate - counts[token]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    for token, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert token in got


def test_view_quantile_ranks(spark):
    root = os.path.join(data_dir(), "sf0.01")
    q = archive_jobs.approx_view_quantiles(spark, root).collect()
    last = {}
    from reelhouse.operators import replay
    p = replay.replay_presence(read_table(spark, root, "snapshot_files"),
                               read_table(spark, root, "snapshot_entries"))
    for r in p.where("file_seq = last_seq AND view_count IS NOT NULL").select(
            "channel_id", "view_count").collect():
        last.setdefault(r["channel_id"], []).append(r["view_count"])
    assert {r["channel_id"] for r in q} == set(last)
    for r in q:
        values = sorted(last[r["channel_id"]])
        n = len(values)
        assert r["n"] == n
        for name, qq in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = r[name]
            assert v in values
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_compaction_versions(spark, scratch_dir):
    root = os.path.join(data_dir(), "sf0.01")
    stats = read_table(spark, root, "warehouse_stats")
    target = f"{scratch_dir}/history"
    assert pipeline_jobs.current_history_version(spark, target) is None
    v1 = pipeline_jobs.compact_history_version(spark, target, stats)
    assert pipeline_jobs.current_history_version(spark, target) == v1
    compacted = spark.read.parquet(v1)
    again = W.history_compaction(compacted)
    assert compacted.count() == again.count() == compacted.select("video_id", "recorded_at").distinct().count()
    assert compacted.subtract(stats).count() == 0
    v2 = pipeline_jobs.compact_history_version(spark, target, compacted)
    assert v2.endswith("v=2") and pipeline_jobs.current_history_version(spark, target) == v2
