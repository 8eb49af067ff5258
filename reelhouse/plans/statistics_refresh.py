"""Newer counters between full snapshots: landed video details appended to the statistics history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.counters import COUNTER_COLUMNS, counter_value_strict
from reelhouse.operators.keys import assign_ids
from reelhouse.operators.merge import fill_defaults, orphans
from reelhouse.operators.views import latest_per_key
from reelhouse.plans.pipeline_jobs import typed_export
from reelhouse.session import ensure_checkpoint_dir, job_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore

#: The statistic behind each counter, in the order in which the details name them.
STATISTICS = dict(zip(COUNTER_COLUMNS, ("viewCount", "likeCount", "commentCount")))


def newest_details(details: DataFrame) -> DataFrame:
    """``video_id, response_id, fetched_at`` and counter texts of each video's newest item: latest fetch, then
    highest response, then last position."""
    items = details.select("response_id", "fetched_at", F.posexplode("items").alias("pos", "item"))
    found = items.select(F.col("item.id").alias("video_id"), "response_id", "fetched_at", "pos",
                         *[F.col(f"item.statistics.{name}").alias(c) for c, name in STATISTICS.items()])
    return latest_per_key(found, "video_id", [F.desc("fetched_at"), F.desc("response_id"), F.desc("pos")]).drop("pos")


def refresh_statistics(spark: SparkSession, details: DataFrame, warehouse_root: str, now: dt.datetime | None = None) -> DataFrame:
    """Append the newest counters of every video in the dimension to the history; returns the rows added.

    A counter that the response omits is 0, other text than digits fails the job, and the time of
    the run fills ``created_at``.  A video that has a row for that fetch gets no new one, so a repeated run
    adds nothing.  Items of videos that the dimension lacks are written to the run's ``unlisted``
    table, never to the history.
    """
    ensure_checkpoint_dir(spark)
    store = WarehouseStore(spark, warehouse_root)
    channels = store.read_full("dimension").select("video_id", "channel_id")
    newest = newest_details(details).checkpoint()
    counted = newest.join(channels, "video_id").select(
        "channel_id", "video_id", *[counter_value_strict(c, c).alias(c) for c in COUNTER_COLUMNS], F.col("fetched_at").alias("recorded_at"))
    known = store.read_history().select("video_id", "recorded_at")
    fresh = counted.join(known, ["video_id", "recorded_at"], "left_anti")
    defaults = {"created_at": F.lit(now or dt.datetime.now()).cast("timestamp_ntz")}
    rows = fill_defaults(fresh, defaults, ["channel_id", "video_id", *COUNTER_COLUMNS, "recorded_at", "created_at"])
    next_id = (store.read_runs().agg(F.max("max_history_id")).first()[0] or 0) + 1
    run = store.new_run_number()
    store.write_tables(run, {"history": assign_ids(rows, next_id),
                             "unlisted": orphans(newest, channels, "video_id")})
    added = store.read_uncommitted("history", run)
    count = added.count()
    before = store.run_record()
    store.commit(run, {"files_applied": 0, "staging_rows": before["staging_rows"], "dimension_rows": before["dimension_rows"],
                       "history_rows_added": count, "max_history_id": next_id + count - 1})
    return added.drop("channel_id")


def seed_warehouse(spark: SparkSession, dimension: DataFrame, history: DataFrame, warehouse_root: str) -> int:
    """Commit existing tables, whole and as they are, as a run of the warehouse."""
    store = WarehouseStore(spark, warehouse_root)
    run = store.new_run_number()
    state = dimension.select("channel_id", F.lit(None).alias("last_applied"), F.lit(run).alias("data_run")).distinct()
    store.write_tables(run, {"dimension": dimension, "channel_state": state,
                             "history": history.join(dimension.select("video_id", "channel_id"), "video_id", "left")})
    last = store.read_uncommitted("history", run).agg(F.max("id"), F.count(F.lit(1))).first()
    store.commit(run, {"files_applied": 0, "history_rows_added": last[1], "max_history_id": last[0] or 0})
    return run


def statistics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the exported history with the landed details of the latest run; the rows added."""
    warehouse = job_folder(spark, "statistics_refresh")
    seed_warehouse(spark, *typed_export(spark, root), warehouse)
    return refresh_statistics(spark, read_table(spark, root, "detail_batches"), warehouse)
