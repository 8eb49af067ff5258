"""Jobs over the exported relational warehouse (``warehouse_videos``,
``warehouse_stats``) and the quality checks of all three warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import constraints as C
from reelhouse.operators import replay
from reelhouse.operators import video_checks as checks
from reelhouse.operators import views
from reelhouse.operators import warehouse_analytics as W
from reelhouse.operators.snapshots import applied_files
from reelhouse.plans.params import as_date, as_timestamp, midnight_after_latest
from reelhouse.schemas import HISTORY
from reelhouse.session import ensure_checkpoint_dir, job_folder
from reelhouse.sources.tables import read_table


def _videos(spark, root):
    return read_table(spark, root, "warehouse_videos")


def _stats(spark, root):
    return read_table(spark, root, "warehouse_stats")


def export_now(spark: SparkSession, root: str):
    """Default "now" for the export: midnight after its newest load (max updated_at)."""
    return midnight_after_latest(_videos(spark, root), "updated_at")


def history_now(spark: SparkSession, root: str):
    """Default "now" for the exported history: midnight after its newest insert."""
    return midnight_after_latest(_stats(spark, root), "created_at")


def videos_latest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each exported video joined with its newest statistics row."""
    return views.videos_latest_stats(_videos(spark, root), _stats(spark, root))


def video_stats_history(spark: SparkSession, root: str) -> DataFrame:
    """Every statistics row with its video's current title, handle and publish time."""
    return views.video_stats_history(_videos(spark, root), _stats(spark, root))


def duration_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of exported videos per stored duration label."""
    return W.duration_distribution(_videos(spark, root))


def engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Like and comment rates from each video's newest statistics row."""
    return W.engagement_rates(_videos(spark, root), _stats(spark, root))


def stats_as_of(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Counters of every video as they stood at ``as_of`` (default: end of the export day)."""
    as_of = as_timestamp(as_of) if as_of is not None else history_now(spark, root)
    return views.stats_as_of(_stats(spark, root), as_of)


def daily_stats_grid(spark: SparkSession, root: str, end_date=None) -> DataFrame:
    """Counters carried forward onto a daily grid up to ``end_date`` (default: export day)."""
    if end_date is None:
        end_date = (history_now(spark, root) - dt.timedelta(days=1)).date()
    return W.daily_stats_grid(_stats(spark, root), as_date(end_date))


def history_replay_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Statistics recorded twice for the same video and time."""
    return W.history_replay_pairs(_stats(spark, root))


def history_compaction(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """History with one row per video and recording time (highest id kept).

    The result is written as a new version below ``history_root`` (default: a
    fresh job folder) and read back from that version once it is complete.
    """
    from reelhouse.plans.pipeline_jobs import compact_history_version
    target = history_root or f"{job_folder(spark, 'history_compaction')}/history"
    path = compact_history_version(spark, target, _stats(spark, root))
    return spark.read.schema(HISTORY).parquet(path)


def orphan_history(spark: SparkSession, root: str) -> DataFrame:
    """History of videos missing from the dimension, per video."""
    return W.orphan_history(_videos(spark, root), _stats(spark, root))


def publish_cadence_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Videos and shorts published per channel and week."""
    return W.publish_cadence_weekly(_videos(spark, root))


def channel_view_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Latest views by channel and label with subtotals and a grand total."""
    return W.channel_view_rollup(_videos(spark, root), _stats(spark, root))


def shorts_share_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of shorts per channel judged by duration, and mislabeled rows."""
    return W.shorts_share_by_channel(_videos(spark, root))


def duplicate_titles_in_channel(spark: SparkSession, root: str) -> DataFrame:
    """Videos of a channel whose normalised titles coincide."""
    return W.duplicate_titles_in_channel(_videos(spark, root))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size, shorts, newest upload and latest total views per channel."""
    return W.channel_summary(_videos(spark, root), _stats(spark, root))


def view_trend_slopes(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Least-squares daily view growth per video up to ``now``."""
    now = as_timestamp(now) if now is not None else history_now(spark, root)
    return W.view_trend_slopes(_stats(spark, root), now)


def approx_title_token_top(spark: SparkSession, root: str) -> DataFrame:
    """Twenty most frequent title words of the catalogue."""
    return W.title_token_top(_videos(spark, root), 20)


def export_handover_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Videos only in the export or only in the first archived snapshot of a channel."""
    files = read_table(spark, root, "snapshot_files")
    entries = read_table(spark, root, "snapshot_entries")
    p = replay.replay_presence(files, entries)
    return W.export_handover_gaps(_videos(spark, root), applied_files(files), p)


# ------------------------------------------------------------------ quality

def quality_checks_dimension(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The 17 dimension checks on the exported video table."""
    now = as_timestamp(now) if now is not None else export_now(spark, root)
    return checks.check_dimension(_videos(spark, root), now)


def quality_checks_history(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The 17 history checks on the exported statistics table."""
    now = as_timestamp(now) if now is not None else history_now(spark, root)
    return checks.check_history(_stats(spark, root), _videos(spark, root), now)


def quality_checks_staging(spark: SparkSession, root: str, now=None) -> DataFrame:
    """The 20 staging checks on the staging table left by replaying the archive."""
    # Several passes read this staging table (fused checks, duplicates, the default
    # "now"); materialise the replay once instead of recomputing it per pass.
    ensure_checkpoint_dir(spark)
    staging = replay.staging_state(read_table(spark, root, "snapshot_files"),
                                   read_table(spark, root, "snapshot_entries")).checkpoint(eager=True)
    now = as_timestamp(now) if now is not None else midnight_after_latest(staging, "extraction_date")
    return checks.check_staging(staging, now)


def quality_failed_rows(spark: SparkSession, root: str, now=None,
                        quarantine_root: str | None = None) -> DataFrame:
    """Every exported dimension or history row failing a row-level rule; the
    failing rows are also written, whole, to one quarantine folder per rule."""
    from reelhouse.plans.pipeline_jobs import quarantine_failed_rows
    now = as_timestamp(now) if now is not None else export_now(spark, root)
    target = quarantine_root or f"{job_folder(spark, 'quality_failed_rows')}/quarantine"
    return quarantine_failed_rows(spark, root, target, now)


def warehouse_import_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every exported dimension or history row that breaks a table constraint."""
    videos, stats = _videos(spark, root), _stats(spark, root)
    return (C.violations(videos, C.DIMENSION_CONSTRAINTS)
            .unionByName(C.violations(stats, C.HISTORY_CONSTRAINTS, {"dimension": videos})))


def warehouse_import(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bulk-import the export: typed dimension and history tables of the clean
    rows, violating rows in quarantine, and the list of violations (returned)."""
    from reelhouse.plans.pipeline_jobs import import_export_into
    return import_export_into(spark, root, out_root or job_folder(spark, "warehouse_import"))
