"""The archive loaded day by day, and the audit that the runs leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.load import apply_snapshots
from reelhouse.session import job_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore


def load_daily_runs(spark: SparkSession, files: DataFrame, entries: DataFrame, warehouse_root: str) -> None:
    """One run for each day on which files landed, in order.  Days that a run is committed for are left out,
    so a load that stopped goes on where it was."""
    done = WarehouseStore(spark, warehouse_root).read_runs().where("run_day is not null").select(F.col("run_day").alias("day"))
    landed = files.withColumn("day", F.to_date("modified_at"))
    # One row per calendar day.
    days = landed.where("day is not null").select("day").distinct().join(done, "day", "left_anti").orderBy("day").collect()
    for row in days:
        apply_snapshots(spark, landed.where(F.col("day") == F.lit(row.day)).drop("day"), entries, warehouse_root, "archive", run_day=row.day)


def run_audit(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """What each committed daily run applied, skipped, quarantined and wrote, from the commit records alone."""
    return WarehouseStore(spark, warehouse_root).read_runs().where("run_day is not null").select(
        "run_day", F.col("files_applied").alias("applied"), F.col("files_skipped").alias("skipped"),
        F.col("files_quarantined").alias("quarantined"), F.col("snapshot_videos").alias("history_rows"),
        F.col("staging_rows").alias("live_videos"))


def load_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive into a fresh warehouse, a run a day, and audit the runs."""
    warehouse = job_folder(spark, "load_run_audit")
    load_daily_runs(spark, read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_entries"), warehouse)
    return run_audit(spark, warehouse)
