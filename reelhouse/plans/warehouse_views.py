"""The warehouse's two read views, by name, for SQL queries after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import views
from reelhouse.plans.load import apply_snapshots
from reelhouse.session import job_folder
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore

BOTH_VIEWS_SQL = """
SELECT 'videos_latest_stats' AS view_name, video_id, title, CAST(NULL AS STRING) AS channel_handle, published_at,
       duration_readable, view_count, like_count, comment_count, stats_date AS recorded_at
FROM videos_latest_stats
UNION ALL
SELECT 'video_stats_history', video_id, title, channel_handle, published_at,
       CAST(NULL AS STRING), view_count, like_count, comment_count, recorded_at
FROM video_stats_history
"""


def register_views(spark: SparkSession, warehouse_root: str, run: int | None = None) -> int | None:
    """Offer ``videos_latest_stats`` and ``video_stats_history`` to ``spark.sql``, as of ``run`` (default: the latest).

    Both read the same committed run, also while later loads are written; register them again to
    see a later one.  The history view is sorted, newest rows first.  An empty warehouse has empty views.
    Returns the run.
    """
    store = WarehouseStore(spark, warehouse_root)
    run = store.latest_run() if run is None else run
    dimension, history = store.read_full("dimension", run), store.read_history(run)
    views.videos_latest_stats(dimension, history).createOrReplaceTempView("videos_latest_stats")
    views.video_stats_history(dimension, history).createOrReplaceTempView("video_stats_history")
    return run


def loaded_warehouse_views(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive into a fresh warehouse and read both views from it with SQL."""
    warehouse = job_folder(spark, "loaded_warehouse_views")
    apply_snapshots(spark, read_table(spark, root, "snapshot_files"), read_table(spark, root, "snapshot_entries"), warehouse)
    register_views(spark, warehouse)
    return spark.sql(BOTH_VIEWS_SQL)
