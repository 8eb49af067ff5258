"""Load jobs: replay the archive, daily latest-file load, quality scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans.load import apply_snapshots
from reelhouse.session import job_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore


def load_snapshot_archive_into(spark: SparkSession, root: str, warehouse_root: str) -> DataFrame:
    """Replay every archived snapshot into the warehouse; per-file change counts."""
    run = apply_snapshots(spark, read_table(spark, root, "snapshot_files"),
                          read_table(spark, root, "snapshot_entries"), warehouse_root, "archive")
    return WarehouseStore(spark, warehouse_root).read_run_records("file_metrics", run)


def load_snapshot_archive(spark: SparkSession, root: str) -> DataFrame:
    """Replay the archive into a fresh warehouse; one row per applied file."""
    return load_snapshot_archive_into(spark, root, job_folder(spark, "load_snapshot_archive"))


def load_latest_snapshot_into(spark: SparkSession, root: str, warehouse_root: str) -> DataFrame:
    """Daily load: each channel's most recently modified file; the staging table."""
    run = apply_snapshots(spark, read_table(spark, root, "snapshot_files"),
                          read_table(spark, root, "snapshot_entries"), warehouse_root, "latest")
    staging = WarehouseStore(spark, warehouse_root).read_full("staging", run)
    return staging.drop("created_at")


def load_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily load of each channel's latest file into a fresh warehouse; staging rows."""
    return load_latest_snapshot_into(spark, root, job_folder(spark, "load_latest_snapshot"))
