"""End-to-end jobs: quality scan and report, daily refresh, resume from the
export, bulk export, and the writers of quarantined and compacted tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.durations import seconds_to_interval
from reelhouse.operators import constraints as C
from reelhouse.operators import extract as X
from reelhouse.operators import quality as q
from reelhouse.operators import video_checks as checks
from reelhouse.operators import warehouse_analytics as W
from reelhouse.operators.archive_analytics import archive_envelopes
from reelhouse.operators.views import latest_per_key
from reelhouse.plans.load import apply_snapshots
from reelhouse.plans.params import as_timestamp, midnight_after_latest
from reelhouse.session import ensure_checkpoint_dir, job_folder
from reelhouse.sources import archive as ar
from reelhouse.sources import jdbc
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse_store import WarehouseStore

REPORT_DDL = ("timestamp TIMESTAMP_NTZ, checks_evaluated BIGINT, checks_passed BIGINT, "
              "checks_failed BIGINT, checks_warned BIGINT, exit_code INT")


#: Up to so many violations are sent to every task (some 100 bytes each).
BROADCAST_VIOLATIONS = 200_000


class QualityScanFailed(RuntimeError):
    pass


# ------------------------------------------------------------ quality scan

def scan_warehouse(spark: SparkSession, warehouse_root: str, report_root: str, now=None,
                   raise_on_failure: bool = False) -> tuple[DataFrame, dict]:
    """Run the 54 checks on the committed warehouse; save a timestamped report.

    The report folder ``<report_root>/scan_<yyyyMMdd_HHmmss>/`` holds the
    result rows and a one-row summary (exit code 0 when every check passed,
    2 otherwise).  With ``raise_on_failure`` a failed check fails the job
    after the report is saved.
    """
    store = WarehouseStore(spark, warehouse_root)
    staging = store.read_full("staging")
    dimension = store.read_full("dimension")
    history = store.read_history()
    now = as_timestamp(now) if now is not None else midnight_after_latest(staging, "extraction_date")
    results = checks.quality_suite(staging, dimension, history, now)
    stamp = dt.datetime.now().replace(microsecond=0)
    folder = f"{report_root.rstrip('/')}/scan_{stamp.strftime('%Y%m%d_%H%M%S')}"
    results.coalesce(1).write.mode("errorifexists").json(f"{folder}/results")
    saved = spark.read.schema(
        "check_id STRING, table_name STRING, kind STRING, column_name STRING, value BIGINT, "
        "outcome STRING").json(f"{folder}/results")
    counts = saved.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("outcome") == "pass").alias("passed"),
                       F.count_if(F.col("outcome") == "fail").alias("failed")).first()
    summary = {"timestamp": stamp, "checks_evaluated": counts["n"], "checks_passed": counts["passed"],
               "checks_failed": counts["failed"], "checks_warned": 0,
               "exit_code": 0 if counts["failed"] == 0 else 2}
    spark.createDataFrame([summary], REPORT_DDL).coalesce(1).write.mode("errorifexists") \
        .json(f"{folder}/summary")
    if raise_on_failure and summary["exit_code"] != 0:
        raise QualityScanFailed(f"{counts['failed']} of {counts['n']} checks failed; see {folder}")
    return saved, summary


def quality_scan(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Replay the archive into a fresh warehouse, then run and report the 54 checks."""
    folder = job_folder(spark, "quality_scan")
    apply_snapshots(spark, read_table(spark, root, "snapshot_files"),
                    read_table(spark, root, "snapshot_entries"), f"{folder}/warehouse", "archive")
    results, _ = scan_warehouse(spark, f"{folder}/warehouse", f"{folder}/reports", now)
    return results


# ------------------------------------------------------------ daily refresh

def daily_refresh(spark: SparkSession, root: str, extraction_time=None) -> DataFrame:
    """One day end to end: extract, archive, load, scan, report.

    The warehouse is first brought up to date from the existing archive; the
    run's landed responses then become new envelopes (stamped with
    ``extraction_time``, default: the run's last fetch), are archived as JSON,
    read back from the archive, loaded as each channel's latest file, and the
    quality scan publishes its report.  Returns the report summary.
    """
    folder = job_folder(spark, "daily_refresh")
    warehouse = f"{folder}/warehouse"
    files = read_table(spark, root, "snapshot_files")
    entries = read_table(spark, root, "snapshot_entries")
    apply_snapshots(spark, files, entries, warehouse, "archive")

    responses = read_table(spark, root, "channel_responses")
    runs = X.newest_responses(responses, require_found=False)
    pages = read_table(spark, root, "playlist_pages")
    ids = X.playlist_walk(pages, runs, since_run_start=True)
    if extraction_time is None:
        latest = read_table(spark, root, "detail_batches").agg(F.max("fetched_at")).first()[0]
        extraction_time = latest
    stamp_text = as_timestamp(extraction_time).isoformat(timespec="microseconds")
    stamped = ar.archive_folders(runs.withColumn("extraction_date", F.lit(stamp_text)))
    envelopes = X.snapshot_assemble(stamped, ids, read_table(spark, root, "detail_batches"), ("extraction_date", *ar.FOLDERS))
    not_found = responses.select("channel_id").distinct().join(runs, "channel_id", "left_anti")
    not_found.write.mode("errorifexists").parquet(f"{folder}/channels_not_found")
    ar.write_envelopes(envelopes, f"{folder}/archive")

    landed = ar.reject_incomplete(ar.read_envelopes(spark, f"{folder}/archive"))
    new_files, new_entries = ar.envelopes_to_tables(landed)  # named by path: handles may be shared
    new_files = new_files.checkpoint(eager=True)  # a row per document; the load reads this listing several times
    run = apply_snapshots(spark, new_files, new_entries, warehouse, "latest")
    _, summary = scan_warehouse(spark, warehouse, f"{folder}/reports")
    record = WarehouseStore(spark, warehouse).run_record(run)
    row = {**summary, "warehouse_run": run, "files_applied": record["files_applied"]}
    return spark.createDataFrame([row], REPORT_DDL + ", warehouse_run INT, files_applied BIGINT")


# ------------------------------------------------------- export and import

def typed_export(spark: SparkSession, root: str):
    """The exported tables typed as warehouse tables (seconds -> interval)."""
    videos = read_table(spark, root, "warehouse_videos")
    dimension = videos.withColumn(
        "duration_seconds", seconds_to_interval(F.col("duration_seconds").cast("decimal(18,6)")))
    return dimension, read_table(spark, root, "warehouse_stats")


def import_export_into(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Import the export: typed clean tables, quarantined rows, violations."""
    dimension, history = typed_export(spark, root)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = (C.violations(dimension, C.DIMENSION_CONSTRAINTS, partitions=partitions)
             .unionByName(C.violations(history, C.HISTORY_CONSTRAINTS, {"dimension": dimension}, partitions)))
    found = found.checkpoint(eager=True)
    short = found.count() <= BROADCAST_VIOLATIONS
    C.clean_rows(dimension, C.DIMENSION_CONSTRAINTS, found, short).write.mode("errorifexists") \
        .parquet(f"{out_root}/dimension")
    C.clean_rows(history, C.HISTORY_CONSTRAINTS, found, short).write.mode("errorifexists") \
        .parquet(f"{out_root}/history")
    C.quarantined_rows(dimension, C.DIMENSION_CONSTRAINTS, found, short).write.mode("errorifexists") \
        .parquet(f"{out_root}/quarantine/dimension")
    C.quarantined_rows(history, C.HISTORY_CONSTRAINTS, found, short).write.mode("errorifexists") \
        .parquet(f"{out_root}/quarantine/history")
    found.write.mode("errorifexists").parquet(f"{out_root}/violations")
    return spark.read.parquet(f"{out_root}/violations")


def warehouse_export(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Export dimension and history in bulk, intervals as seconds.

    With a JDBC ``url`` (or the session setting ``reelhouse.export.jdbc.url``)
    rows go to ``video_dimension`` and ``video_statistics`` there; without
    one they are written as Parquet bulk-load files.  Returns one row per
    exported table with its row count and target.
    """
    dimension, history = typed_export(spark, root)
    url = url or spark.conf.get("reelhouse.export.jdbc.url", None)
    targets = {}
    if url:
        jdbc.write_jdbc(dimension, url, "video_dimension")
        jdbc.write_jdbc(history, url, "video_statistics")
        targets = {"video_dimension": url, "video_statistics": url}
        counted = {"video_dimension": jdbc.read_jdbc(spark, url, "video_dimension").count(),
                   "video_statistics": jdbc.read_jdbc(spark, url, "video_statistics").count()}
    else:
        folder = job_folder(spark, "warehouse_export")
        counted = {}
        for table, df in (("video_dimension", dimension), ("video_statistics", history)):
            path = f"{folder}/{table}"
            jdbc.intervals_as_seconds(df).write.mode("errorifexists").parquet(path)
            targets[table] = path
            counted[table] = spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(t, counted[t], targets[t]) for t in ("video_dimension", "video_statistics")],
        "table_name STRING, rows BIGINT, target STRING")


def resume_from_export(spark: SparkSession, root: str) -> DataFrame:
    """Seed a warehouse from the export, then apply the snapshot archive on top.

    Staging is rebuilt from the clean exported dimension and each video's
    latest statistics not after its channel's last export load; the channel
    state is that load time, so only newer snapshots apply.  Returns the
    per-file changes of the continuation run.
    """
    ensure_checkpoint_dir(spark)
    folder = job_folder(spark, "resume_from_export")
    import_export_into(spark, root, f"{folder}/import")
    dimension = spark.read.parquet(f"{folder}/import/dimension")
    history = spark.read.parquet(f"{folder}/import/history")
    loaded = dimension.groupBy("channel_id").agg(F.max("updated_at").alias("last_applied"))
    bounded = (history.join(dimension.select("video_id", "channel_id"), "video_id")
               .join(loaded, "channel_id").where(F.col("recorded_at") <= F.col("last_applied")))
    latest = latest_per_key(bounded, "video_id", [F.desc("recorded_at"), F.desc("id")])
    staging = (dimension.join(latest.select("video_id", "view_count", "like_count", "comment_count"),
                              "video_id", "left")
               .select("video_id", "title", "published_at", "duration", "duration_readable",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("view_count", "like_count", "comment_count")],
                       "channel_id", "channel_handle",
                       F.col("updated_at").alias("extraction_date"), "created_at"))
    store = WarehouseStore(spark, f"{folder}/warehouse")
    run = store.new_run_number()
    store.write_tables(run, {
        "staging": staging, "dimension": dimension,
        "history": history.join(dimension.select("video_id", "channel_id"), "video_id", "left"),
        "deletions": spark.createDataFrame([], "video_id STRING, channel_id STRING, deleted_at TIMESTAMP_NTZ"),
        "channel_state": loaded.withColumn("data_run", F.lit(run)),
    })
    max_id = history.agg(F.max("id")).first()[0] or 0
    store.commit(run, {"files_applied": 0, "files_skipped": 0, "files_quarantined": 0,
                       "staging_rows": store.read_uncommitted("staging", run).count(),
                       "dimension_rows": store.read_uncommitted("dimension", run).count(),
                       "history_rows_added": store.read_uncommitted("history", run).count(),
                       "max_history_id": max_id})
    next_run = apply_snapshots(spark, read_table(spark, root, "snapshot_files"),
                               read_table(spark, root, "snapshot_entries"),
                               f"{folder}/warehouse", "archive")
    return store.read_run_records("file_metrics", next_run)


# ---------------------------------------------- quarantine and compaction

def quarantine_failed_rows(spark: SparkSession, root: str, out_root: str, now=None) -> DataFrame:
    """Write the exported rows failing each row-level rule, whole, per rule."""
    videos = read_table(spark, root, "warehouse_videos")
    stats = read_table(spark, root, "warehouse_stats")
    now = as_timestamp(now) if now is not None else midnight_after_latest(videos, "updated_at")
    for cid, rule in checks.DIMENSION_RULES.items():
        q.failing_rows(videos, q.failed_rows(cid, rule), now).write.mode("errorifexists") \
            .parquet(f"{out_root}/{cid}")
    for cid, rule in checks.HISTORY_RULES.items():
        q.failing_rows(stats, q.failed_rows(cid, rule), now).write.mode("errorifexists") \
            .parquet(f"{out_root}/{cid}")
    return checks.failed_row_keys(videos, stats, now)


def compact_history_version(spark: SparkSession, history_root: str, source: DataFrame) -> str:
    """Write the compacted history as the next version ``<history_root>/v=<n>``.

    The previous version stays readable; the new one becomes current only when
    its ``_COMPLETE`` marker exists (written after the data).
    """
    store = WarehouseStore(spark, history_root)
    fs, base = store._fs_path(history_root)
    version = 1
    if fs.exists(base):
        names = [s.getPath().getName() for s in fs.listStatus(base)]
        used = [int(n.split("=", 1)[1]) for n in names if n.startswith("v=")]
        version = max(used, default=0) + 1
    path = f"{history_root.rstrip('/')}/v={version}"
    W.history_compaction(source).write.mode("errorifexists").parquet(path)
    fs.create(store._fs_path(f"{path}/_COMPLETE")[1]).close()
    return path


def current_history_version(spark: SparkSession, history_root: str) -> str | None:
    store = WarehouseStore(spark, history_root)
    fs, base = store._fs_path(history_root)
    if not fs.exists(base):
        return None
    done = []
    for s in fs.listStatus(base):
        n = s.getPath().getName()
        if n.startswith("v=") and fs.exists(store._fs_path(f"{history_root}/{n}/_COMPLETE")[1]):
            done.append(int(n.split("=", 1)[1]))
    return f"{history_root.rstrip('/')}/v={max(done)}" if done else None


def rebuild_archive(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write every usable archived snapshot as one JSON envelope per file."""
    envelopes = archive_envelopes(read_table(spark, root, "snapshot_files"),
                                  read_table(spark, root, "snapshot_entries"))
    ar.write_envelopes(envelopes.withColumn(
        "videos", F.transform("videos", lambda v: v.dropFields("pos"))), out_path)
    return ar.read_envelopes(spark, out_path)
