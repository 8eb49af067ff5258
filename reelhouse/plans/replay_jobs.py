"""Jobs over the replayed snapshot archive (state tables and the flagship view)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import replay
from reelhouse.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_entries")


def staging_state(spark: SparkSession, root: str) -> DataFrame:
    """Final staging table after replaying every usable snapshot per channel."""
    return replay.staging_state(*_inputs(spark, root))


def dimension_state(spark: SparkSession, root: str) -> DataFrame:
    """Final video dimension (interval duration, short/long label) after the replay."""
    return replay.dimension_state(*_inputs(spark, root))


def history_state(spark: SparkSession, root: str) -> DataFrame:
    """Final statistics history: each live video's current run of snapshots."""
    return replay.history_state(*_inputs(spark, root))


def live_video_latest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: every live video with its newest counters after the replay."""
    return replay.live_video_latest_stats(*_inputs(spark, root))
