"""Physical plans stay on the JVM, shuffle entries once, and prune columns."""

import os
import re

from reelhouse.operators.archive_analytics import archive_envelopes
from reelhouse.operators.replay import dimension_from_staging
from reelhouse.operators.snapshots import applied_files, presence, snapshots_for
from reelhouse.plans import archive_jobs, replay_jobs, warehouse_jobs
from reelhouse.schemas import STAGING
from reelhouse.sources.tables import read_table

from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_has_one_entry_shuffle_and_no_python(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(replay_jobs.live_video_latest_stats(spark, root))
    assert "Python" not in text
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
    entry_exchanges = [line for line in text.splitlines()
                       if "Exchange" in line and "video_id" in line]
    assert len(entry_exchanges) == 1, entry_exchanges
    assert "PushedFilters: [IsNotNull(video_id)" in text


def test_counter_typing_reads_only_needed_columns(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(archive_jobs.entry_counters(spark, root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {
        "file_name", "pos", "view_count", "like_count", "comment_count"}


def test_dimension_checks_scan_table_at_most_twice(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(warehouse_jobs.quality_checks_dimension(spark, root, now="2026-12-01T00:00:00"))
    assert text.count("warehouse_videos.parquet") <= 2
    assert "Python" not in text


def test_latest_stats_view_has_no_python(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(warehouse_jobs.videos_latest_stats(spark, root))
    assert "Python" not in text and "CartesianProduct" not in text


def entry_sorts(df) -> list[str]:
    """Sorts of entry rows; those of the file listing have no video."""
    return [line for line in plan_text(df).splitlines() if re.search(r"\bSort \[", line) and "video_id" in line]


def test_replay_sorts_entries_once(spark):
    root = os.path.join(data_dir(), "sf0.01")
    assert len(entry_sorts(replay_jobs.history_state(spark, root))) == 1


def test_entry_texts_are_typed_before_the_shuffle(spark):
    root = os.path.join(data_dir(), "sf0.01")
    p = presence(snapshots_for(applied_files(read_table(spark, root, "snapshot_files")), read_table(spark, root, "snapshot_entries")))
    lines = plan_text(p.select("video_id", "prev_seq", "view_count", "published_ts")).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "hashpartitioning(video_id" in line)
    assert not [line for line in lines[:shuffle] if "published_at#" in line or "RLIKE" in line]


def test_the_dimension_parses_a_duration_once(spark):
    text = plan_text(dimension_from_staging(spark.createDataFrame([], STAGING).localCheckpoint()))
    assert text.count("regexp_extract(") == 5


def test_versions_sort_entries_once(spark):
    root = os.path.join(data_dir(), "sf0.01")
    assert len(entry_sorts(archive_jobs.dimension_versions(spark, root))) == 1


def test_a_job_reads_only_the_frozen_fields_it_needs(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(archive_jobs.frozen_duration_drift(spark, root))
    schema = next(s for s in re.findall(r"ReadSchema: struct<([^>]*)>", text) if "pos:" in s)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"file_name", "pos", "video_id", "duration"}


def test_file_audit_does_not_multiply_entries(spark):
    root = os.path.join(data_dir(), "sf0.01")
    assert "Expand" not in plan_text(archive_jobs.snapshot_file_audit(spark, root))


def test_envelopes_shuffle_entries_by_file_only(spark):
    root = os.path.join(data_dir(), "sf0.01")
    text = plan_text(archive_envelopes(read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_entries")))
    assert not re.search(r"hashpartitioning\([^)]*pos#", text)
