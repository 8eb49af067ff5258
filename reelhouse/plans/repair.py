"""Repairing a history that was loaded as files arrived.

A load in arrival order skips a file that is older than what its channel has already applied.  The
history then lacks that file's counters, and it may hold rows that the file would have removed,
because a video was missing from it.  :func:`repair_late_snapshots` compares the history with that of
the complete archive and appends what differs as a run of its own: rows for what is missing, and
deletions for what has to go.  Nothing that is already written is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.counters import COUNTER_COLUMNS
from reelhouse.operators.keys import assign_ids
from reelhouse.operators.snapshots import presence, snapshots_for, usable_files
from reelhouse.plans.load import LoadRejected, apply_snapshots, number_files
from reelhouse.session import ensure_checkpoint_dir, job_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore

ROW_KEY = ["channel_id", "video_id", "recorded_at"]


def first_arrivals(files: DataFrame) -> DataFrame:
    """The complete listing: for each channel and extraction time the usable file that arrived first."""
    arrival = Window.partitionBy("channel_id", "extraction_time").orderBy("modified_at", "file_name")
    return number_files(usable_files(files).withColumn("_nth", F.row_number().over(arrival)).where("_nth = 1"))


def complete_history(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """``channel_id, video_id, recorded_at``, counters and ``run_started`` of every history row that the listed
    files give; ``malformed`` marks counters that are no numbers."""
    rows = presence(snapshots_for(listing, entries)).where("in_final_run")
    malformed = F.lit(False)
    for c in COUNTER_COLUMNS:
        malformed |= F.col(f"raw_{c}").isNotNull() & F.col(c).isNull()
    return rows.select("channel_id", "video_id", F.col("extraction_time").alias("recorded_at"), *COUNTER_COLUMNS,
                       F.col("run_first.extraction_time").alias("run_started"), malformed.alias("malformed"))


def repair_late_snapshots(spark: SparkSession, files: DataFrame, entries: DataFrame, warehouse_root: str) -> DataFrame:
    """Bring the history at ``warehouse_root`` in line with the complete archive.

    Returns the history rows that were added or removed: ``channel_id, video_id, recorded_at, action`` and
    counters.  ``files`` and ``entries`` must hold every snapshot that the warehouse has applied.  Only
    channels with a file that was never applied are read.  Without a difference no run is
    written, so a second repair changes nothing.  Malformed counters reject the repair.
    """
    ensure_checkpoint_dir(spark)
    store = WarehouseStore(spark, warehouse_root)
    complete = first_arrivals(files)
    late = complete.join(store.read_appended("file_metrics").select("file_name"), "file_name", "left_anti").select("channel_id").distinct()
    listing = complete.join(late, "channel_id", "left_semi").checkpoint()
    wanted = complete_history(listing, entries).checkpoint()
    if bad := wanted.where("malformed").count():
        raise LoadRejected(f"{bad} history rows with malformed counters")

    present = store.read_history_by_channel().join(listing.select("channel_id").distinct(), "channel_id", "left_semi")
    added = wanted.join(present.select(*ROW_KEY), ROW_KEY, "left_anti").select(*ROW_KEY, F.lit("add").alias("action"), *COUNTER_COLUMNS)
    removed = present.join(wanted.select(*ROW_KEY), ROW_KEY, "left_anti").select(*ROW_KEY, F.lit("remove").alias("action"), *COUNTER_COLUMNS)
    changes = added.unionByName(removed).checkpoint()
    if changes.isEmpty():
        return changes

    # A row goes because the video's unbroken run of files begins later: the run's start deletes what is before.
    starts = wanted.groupBy("channel_id", "video_id").agg(F.min("run_started").alias("deleted_at"))
    deletions = changes.where("action = 'remove'").select("channel_id", "video_id").distinct().join(starts, ["channel_id", "video_id"])
    next_id = store.read_runs().agg(F.max("max_history_id")).first()[0] + 1
    rows = assign_ids(changes.where("action = 'add'").drop("action").withColumn("created_at", F.col("recorded_at")), next_id, stable_input=True)
    run = store.new_run_number()
    store.write_tables(run, {"history": rows, "deletions": deletions})
    count = store.read_uncommitted("history", run).count()
    before = store.run_record()
    store.commit(run, {"files_applied": 0, "staging_rows": before["staging_rows"], "dimension_rows": before["dimension_rows"],
                       "history_rows_added": count, "max_history_id": next_id + count - 1})
    return changes


def late_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive as its files arrived, then repair the history with the late ones: rows added and removed."""
    warehouse = job_folder(spark, "late_snapshot_backfill")
    files, entries = read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_entries")
    apply_snapshots(spark, files, entries, warehouse, "arrival")
    return repair_late_snapshots(spark, files, entries, warehouse)
