"""Jobs over the snapshot archive tables (``snapshot_files``, ``snapshot_entries``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import archive_analytics as A
from reelhouse.operators import replay
from reelhouse.operators.snapshots import quarantined_files, usable_files
from reelhouse.operators import versions
from reelhouse.session import job_folder
from reelhouse.sources.archive import FOLDERS, archive_folders, write_envelopes
from reelhouse.sources.tables import read_table


def _files(spark, root):
    return read_table(spark, root, "snapshot_files")


def _entries(spark, root):
    return read_table(spark, root, "snapshot_entries")


def _presence(spark, root):
    return replay.replay_presence(_files(spark, root), _entries(spark, root))


def snapshot_rows(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Raw video rows of usable snapshot files with their envelope fields.

    Unusable files are written, with the reason, to ``quarantine_path``
    (default: a fresh job folder).
    """
    files = _files(spark, root)
    path = quarantine_path or f"{job_folder(spark, 'snapshot_rows')}/quarantine"
    quarantined_files(files).write.mode("errorifexists").parquet(path)
    return A.snapshot_rows(files, _entries(spark, root))


def snapshot_dedup_last(spark: SparkSession, root: str) -> DataFrame:
    """One record per video and file: the last occurrence in the file wins."""
    return A.snapshot_dedup_last(_entries(spark, root))


def entry_counters(spark: SparkSession, root: str) -> DataFrame:
    """Typed counters of every entry (absent 0, malformed null)."""
    return A.entry_counters(_entries(spark, root))


def malformed_counters(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose counter text is not a plain integer."""
    return A.malformed_counters(_entries(spark, root))


def entry_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Publish and extraction times of entries as zoneless timestamps."""
    return A.entry_timestamps(_files(spark, root), _entries(spark, root))


def duration_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ISO durations with validity, seconds, interval and label."""
    return A.duration_enrich(_entries(spark, root))


def duration_readable_audit(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose stored readable duration disagrees with the recomputed one."""
    return A.duration_readable_audit(_entries(spark, root))


def latest_snapshot_file(spark: SparkSession, root: str) -> DataFrame:
    """Per channel the most recently modified usable file (what a daily load picks)."""
    return A.latest_snapshot_file(_files(spark, root))


def cross_channel_claims(spark: SparkSession, root: str) -> DataFrame:
    """Video ids claimed by more than one channel."""
    return A.cross_channel_claims(_files(spark, root), _entries(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """insert / update / delete per video between consecutive applied snapshots."""
    return A.snapshot_diff(_files(spark, root), _presence(spark, root))


def video_daily_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Counter growth per video between consecutive snapshots of its channel."""
    return A.video_daily_deltas(_presence(spark, root))


def channel_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Videos, views, likes, comments and shorts per channel and snapshot."""
    return A.channel_daily_totals(_files(spark, root), _presence(spark, root))


def top_growth_videos(spark: SparkSession, root: str) -> DataFrame:
    """Ten videos per channel with the largest view gain, first to last snapshot."""
    return A.top_growth_videos(_presence(spark, root))


def counter_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Counters that went down between consecutive snapshots."""
    return A.counter_regressions(_presence(spark, root))


def video_presence_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken stretch of snapshots that listed a video."""
    return A.video_presence_spans(_presence(spark, root))


def channel_daily_churn(spark: SparkSession, root: str) -> DataFrame:
    """Appeared, returned, disappeared and kept videos per channel and snapshot."""
    return A.channel_daily_churn(_files(spark, root), _presence(spark, root))


def title_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every title edit between consecutive snapshots."""
    return A.title_change_log(_presence(spark, root))


def frozen_duration_drift(spark: SparkSession, root: str) -> DataFrame:
    """Live videos whose stored first-seen duration differs from the latest one."""
    return A.frozen_duration_drift(_presence(spark, root))


def snapshot_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file: usability, size, duplicates, landing delay and replay status."""
    return A.snapshot_file_audit(_files(spark, root), _entries(spark, root))


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without a usable snapshot between a channel's first and last one."""
    return A.missing_snapshot_days(_files(spark, root))


def channel_handle_history(spark: SparkSession, root: str) -> DataFrame:
    """Handles each channel used, with first and last sighting."""
    return A.channel_handle_history(_files(spark, root))


def capture_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hours from publication to a new video's first snapshot."""
    return A.capture_lag(_presence(spark, root))


def deleted_videos_log(spark: SparkSession, root: str) -> DataFrame:
    """Each disappearance of a video with its last known counters."""
    return A.deleted_videos_log(_files(spark, root), _presence(spark, root))


def counter_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """View growth far outside the channel's growth that day (median / MAD)."""
    return A.counter_anomalies(_presence(spark, root))


def archive_envelopes(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Each usable file rebuilt as one nested envelope, also written as one UTF-8
    JSON document per envelope (``channel_key=<handle>/stamp=<stamp>/``)."""
    files, entries = _files(spark, root), _entries(spark, root)
    path = archive_path or f"{job_folder(spark, 'archive_envelopes')}/archive"
    write_envelopes(A.archive_envelopes(archive_folders(usable_files(files)), entries, FOLDERS), path)
    return A.archive_envelopes(files, entries)


def approx_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    """Distinct videos per channel and extraction day."""
    return A.approx_distinct_videos(_files(spark, root), _entries(spark, root))


def approx_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p90 and p99 of views in each channel's newest snapshot."""
    return A.approx_view_quantiles(_presence(spark, root))


def channel_weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots and view, like and comment growth per channel and week."""
    return A.channel_weekly_growth(_files(spark, root), _presence(spark, root))


def dimension_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each video's title, duration and handle, with the time it was valid."""
    return versions.dimension_versions(_files(spark, root), _entries(spark, root))
