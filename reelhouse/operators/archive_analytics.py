"""Analytics over the snapshot archive: entry typing, audits, diffs, trends.

All operators take the raw ``files`` and ``entries`` DataFrames (or derived
applied snapshots) and return a DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counters import COUNTER_COLUMNS, counter_value, is_malformed_counter
from reelhouse.functions.durations import (duration_label, duration_total_seconds,
                                           is_valid_duration, readable_duration,
                                           seconds_to_interval)
from reelhouse.functions.timestamps import hours_between, iso_to_ntz
from reelhouse.operators.keys import exact_group_median
from reelhouse.operators.snapshots import (applied_files, classify_files, file_snapshots,
                                           usable_files)

ENTRY_FIELDS = ("video_id", "title", "published_at", "duration", "duration_readable",
                "view_count", "like_count", "comment_count")


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One row per (file_name, pos); rows equal in those two are copies."""
    return entries.dropDuplicates(["file_name", "pos"])


# ---------------------------------------------------------------- scanning

def snapshot_rows(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Raw entry rows of usable files with channel, handle and extraction time."""
    u = usable_files(files).select("file_name", "channel_id", "channel_handle", "extraction_time")
    return (entries.join(u, "file_name", "inner")
            .select("file_name", "pos", *ENTRY_FIELDS, "channel_id", "channel_handle",
                    "extraction_time"))


def snapshot_dedup_last(entries: DataFrame) -> DataFrame:
    """Per (file, video) the whole entry with the highest pos."""
    return file_snapshots(entries).select("file_name", "pos", *ENTRY_FIELDS)


def entry_counters(entries: DataFrame) -> DataFrame:
    return distinct_entries(entries).select(
        "file_name", "pos", *[counter_value(c).alias(c) for c in COUNTER_COLUMNS])


def malformed_counters(entries: DataFrame) -> DataFrame:
    """Entries with counter text that is not a plain integer, with whether a load keeps them."""
    d = distinct_entries(entries)
    keep_rank = Window.partitionBy("file_name", "video_id").orderBy(F.desc("pos"))
    d = d.withColumn("kept", F.when(F.col("video_id").isNull(), F.lit(False))
                     .otherwise(F.row_number().over(keep_rank) == 1))
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in COUNTER_COLUMNS]))
    return (d.select("file_name", "pos", "video_id", "kept", cells.alias("cell"))
            .select("file_name", "pos", "video_id", "cell.column_name", "cell.raw_value", "kept")
            .where(is_malformed_counter("raw_value")))


def entry_timestamps(files: DataFrame, entries: DataFrame) -> DataFrame:
    f = files.select("file_name", "extraction_date").dropDuplicates(["file_name"])
    return (distinct_entries(entries).join(f, "file_name", "inner")
            .select("file_name", "pos", iso_to_ntz("published_at").alias("published_ts"),
                    iso_to_ntz("extraction_date").alias("extraction_ts")))


def duration_enrich(entries: DataFrame) -> DataFrame:
    """Each distinct duration text with validity, seconds, interval and label."""
    d = entries.select("duration").where(F.col("duration").isNotNull()).distinct()
    seconds = duration_total_seconds("duration")
    return d.select(
        "duration",
        F.coalesce(is_valid_duration("duration"), F.lit(False)).alias("valid"),
        seconds.alias("total_seconds"),
        seconds_to_interval(seconds).alias("duration_seconds"),
        duration_label(seconds).alias("duration_label"))


def duration_readable_audit(entries: DataFrame) -> DataFrame:
    d = distinct_entries(entries).select(
        "file_name", "pos", "duration", F.col("duration_readable").alias("stored"),
        readable_duration("duration").alias("expected"))
    return d.where(~F.col("stored").eqNullSafe(F.col("expected")))


def latest_snapshot_file(files: DataFrame) -> DataFrame:
    """Per channel, the usable file with the newest modification time."""
    u = usable_files(files)
    by_mod = Window.partitionBy("channel_id").orderBy(F.desc("modified_at"), F.desc("file_name"))
    newest = Window.partitionBy("channel_id")
    return (u.withColumn("_max_time", F.max("extraction_time").over(newest))
            .withColumn("_rn", F.row_number().over(by_mod)).where("_rn = 1")
            .select("channel_id", "file_name", "modified_at", "extraction_time",
                    (F.col("extraction_time") >= F.col("_max_time")).alias("newest_extraction")))


def cross_channel_claims(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Video ids listed under two or more channels."""
    u = usable_files(files).select("file_name", "channel_id", "extraction_time")
    e = entries.where(F.col("video_id").isNotNull()).select("file_name", "video_id")
    pairs = (e.join(u, "file_name").groupBy("video_id", "channel_id")
             .agg(F.min("extraction_time").alias("first_seen")))
    return (pairs.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("channels"),
                 F.sort_array(F.collect_list("channel_id")).alias("channel_ids"),
                 F.min("first_seen").alias("first_seen"))
            .where(F.col("channels") > 1))


# ------------------------------------------------------ consecutive files

def consecutive_pairs(p: DataFrame) -> DataFrame:
    """Rows of videos also listed in the channel's immediately preceding applied
    file, with the previous row's fields as ``prev_*``."""
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("file_seq")
    prev = F.lag(F.struct("title", "duration", *COUNTER_COLUMNS, "extraction_time")).over(by_video)
    return (p.withColumn("_prev", prev)
            .where(F.col("prev_seq") == F.col("file_seq") - 1)
            .withColumn("prev_title", F.col("_prev.title"))
            .withColumn("prev_extraction_time", F.col("_prev.extraction_time"))
            .withColumns({f"prev_{c}": F.col(f"_prev.{c}") for c in COUNTER_COLUMNS})
            .drop("_prev"))


def _leaving() -> Column:
    """The video is not listed in the channel's next applied file."""
    return ((F.col("file_seq") < F.col("last_seq"))
            & (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("file_seq") + 1)))


def snapshot_diff(files: DataFrame, p: DataFrame) -> DataFrame:
    """insert / update / delete per video between consecutive applied files.

    One pass over the presence rows: each row yields its own insert/update
    event (except in a channel's first file) and, when the video is missing
    from the next file, a delete event for that file.
    """
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("file_seq")
    prev = F.lag(F.struct("title", *COUNTER_COLUMNS)).over(by_video)
    changed = None
    for c in ("title", *COUNTER_COLUMNS):
        diff = ~F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
        changed = diff if changed is None else changed | diff
    consecutive = F.col("prev_seq") == F.col("file_seq") - 1
    own = F.when(F.col("file_seq") > 1, F.struct(
        F.col("file_seq").alias("seq"),
        F.when(consecutive, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(consecutive, changed).alias("changed")))
    gone = F.when(_leaving(), F.struct(
        (F.col("file_seq") + 1).alias("seq"), F.lit("delete").alias("action"),
        F.lit(None).cast("boolean").alias("changed")))
    events = (p.withColumn("_prev", prev)
              .select("channel_id", "video_id",
                      F.explode(F.filter(F.array(own, gone), lambda e: e.isNotNull())).alias("e"))
              .select("channel_id", "video_id", F.col("e.seq").alias("file_seq"), "e.action", "e.changed"))
    af = applied_files(files).select("channel_id", "file_seq", "file_name")
    return events.join(af, ["channel_id", "file_seq"]).select(
        "channel_id", "file_name", "video_id", "action", "changed")


def video_daily_deltas(p: DataFrame) -> DataFrame:
    c = consecutive_pairs(p)
    return c.select("channel_id", "video_id", "extraction_time",
                    hours_between("extraction_time", "prev_extraction_time").alias("hours"),
                    *[(F.col(col) - F.col(f"prev_{col}")).alias(name) for col, name in
                      zip(COUNTER_COLUMNS, ("view_delta", "like_delta", "comment_delta"))])


def channel_daily_totals(files: DataFrame, p: DataFrame) -> DataFrame:
    shorts = is_valid_duration("duration") & (duration_total_seconds("duration") < 60)
    agg = p.groupBy("channel_id", "file_seq").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("comment_count").alias("comments"),
        F.count_if(F.coalesce(shorts, F.lit(False))).alias("shorts"))
    af = applied_files(files)
    out = af.join(agg, ["channel_id", "file_seq"], "left")
    return out.select("channel_id", "channel_handle", "extraction_time",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("videos", "views", "likes", "comments", "shorts")])


def top_growth_videos(p: DataFrame, top: int = 10) -> DataFrame:
    """Per channel the ``top`` videos by view gain from first to last applied file."""
    first = p.where(F.col("file_seq") == 1).select(
        "channel_id", "video_id", F.col("view_count").alias("first_views"))
    last = p.where(F.col("file_seq") == F.col("last_seq")).select(
        "channel_id", "video_id", F.col("view_count").alias("last_views"), "title")
    gains = (first.join(last, ["channel_id", "video_id"])
             .where(F.col("first_views").isNotNull() & F.col("last_views").isNotNull())
             .withColumn("gain", F.col("last_views") - F.col("first_views")))
    rank = Window.partitionBy("channel_id").orderBy(F.desc("gain"), F.asc("video_id"))
    return (gains.withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= top)
            .select("channel_id", F.col("rank").cast("int"), "video_id", "gain", "title"))


def counter_regressions(p: DataFrame) -> DataFrame:
    c = consecutive_pairs(p)
    cells = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.col(f"prev_{col}").alias("before"),
                 F.col(col).alias("after")) for col in COUNTER_COLUMNS]))
    return (c.select("video_id", "extraction_time", cells.alias("x"))
            .select("video_id", "extraction_time", "x.column_name", "x.before", "x.after")
            .where(F.col("after") < F.col("before")))


def video_presence_spans(p: DataFrame) -> DataFrame:
    spans = p.groupBy("channel_id", "video_id", "run_id").agg(
        F.min("extraction_time").alias("first_seen"),
        F.max("extraction_time").alias("last_seen"),
        F.count(F.lit(1)).cast("int").alias("files"),
        F.max(F.col("file_seq") == F.col("last_seq")).alias("open"),
        F.min("file_seq").alias("_start"))
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("_start")
    return spans.select("channel_id", "video_id",
                        F.row_number().over(by_video).cast("int").alias("span_no"),
                        "first_seen", "last_seen", "files", "open")


def channel_daily_churn(files: DataFrame, p: DataFrame) -> DataFrame:
    """Inserted, returned, deleted and kept videos per applied file (one aggregate:
    deletions are emitted by the predecessor's rows for the following file)."""
    consecutive = F.col("prev_seq") == F.col("file_seq") - 1
    own = F.when(F.col("file_seq") > 1, F.struct(
        F.col("file_seq").alias("seq"),
        F.when(consecutive, "kept").when(F.col("prev_seq").isNotNull(), "returned")
        .otherwise("new").alias("kind")))
    gone = F.when(_leaving(), F.struct((F.col("file_seq") + 1).alias("seq"),
                                       F.lit("deleted").alias("kind")))
    events = p.select("channel_id", F.explode(F.filter(F.array(own, gone),
                                                       lambda e: e.isNotNull())).alias("e"))
    agg = events.groupBy("channel_id", F.col("e.seq").alias("file_seq")).agg(
        F.count_if(F.col("e.kind").isin("new", "returned")).alias("inserted"),
        F.count_if(F.col("e.kind") == "returned").alias("returned"),
        F.count_if(F.col("e.kind") == "deleted").alias("deleted"),
        F.count_if(F.col("e.kind") == "kept").alias("kept"))
    af = applied_files(files).where(F.col("file_seq") > 1)
    out = af.join(agg, ["channel_id", "file_seq"], "left")
    return out.select("channel_id", "extraction_time",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("inserted", "returned", "deleted", "kept")])


def title_change_log(p: DataFrame) -> DataFrame:
    c = consecutive_pairs(p)
    return (c.where(~F.col("title").eqNullSafe(F.col("prev_title")))
            .select("video_id", F.col("extraction_time").alias("changed_at"),
                    F.col("prev_title").alias("old_title"), F.col("title").alias("new_title")))


def frozen_duration_drift(p: DataFrame) -> DataFrame:
    live = p.where(F.col("file_seq") == F.col("last_seq"))
    return (live.where(~F.col("run_first.duration").eqNullSafe(F.col("duration")))
            .select("video_id", "channel_id", F.col("run_first.duration").alias("stored_duration"),
                    F.col("duration").alias("latest_duration")))


def deleted_videos_log(files: DataFrame, p: DataFrame) -> DataFrame:
    af = applied_files(files).select("channel_id", "file_seq",
                                     F.col("extraction_time").alias("deleted_at"))
    gone = p.where((F.col("file_seq") < F.col("last_seq"))
                   & (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("file_seq") + 1)))
    return (gone.select("channel_id", "video_id", (F.col("file_seq") + 1).alias("file_seq"),
                        F.col("title").alias("last_title"), F.col("view_count").alias("last_views"),
                        F.col("next_seq").isNotNull().alias("returned"))
            .join(af, ["channel_id", "file_seq"])
            .select("channel_id", "video_id", "deleted_at", "last_title", "last_views", "returned"))


def capture_lag(p: DataFrame) -> DataFrame:
    """Videos first listed after the channel's first applied file, with publish-to-capture lag."""
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("file_seq")
    first = p.withColumn("_rn", F.row_number().over(by_video)).where("_rn = 1")
    published = iso_to_ntz("published_at")
    return (first.where(F.col("file_seq") > 1)
            .withColumn("published_ts", published)
            .where(F.col("published_ts").isNotNull())
            .select("channel_id", "video_id", F.col("published_ts").alias("published_at"),
                    F.col("extraction_time").alias("first_seen"),
                    hours_between("extraction_time", "published_ts").alias("lag_hours")))


def counter_anomalies(p: DataFrame, k: float = 10.0) -> DataFrame:
    """View deltas far from the channel's median delta that day (robust z-score).

    Median and median absolute deviation are exact and distributed: each is
    read off ranks computed by a range-partitioned sort, so one channel-day
    holding most of the rows still spreads over many tasks.
    """
    # The deltas feed two median passes and the final filter; they come from
    # the replay's deterministic partitions, so keeping them (memory, then local
    # disk) is enough - a lost block recomputes to the same rows.
    c = (consecutive_pairs(p)
         .where(F.col("view_count").isNotNull() & F.col("prev_view_count").isNotNull())
         .select(F.concat_ws("|", "channel_id", F.col("file_seq").cast("string")).alias("grp"),
                 "video_id", "extraction_time",
                 (F.col("view_count") - F.col("prev_view_count")).alias("delta"))
         .persist(StorageLevel.MEMORY_AND_DISK))
    m = exact_group_median(c, "grp", "delta", "m")
    with_m = c.join(m, "grp").withColumn("dev", F.abs(F.col("delta") - F.col("m")))
    mad = exact_group_median(with_m, "grp", "dev", "mad")
    return (with_m.join(mad, "grp")
            .where((F.col("mad") > 0) & (F.col("dev") > F.lit(k) * F.col("mad")))
            .select("video_id", "extraction_time", "delta", F.col("m").cast("double"),
                    F.col("mad").cast("double")))


# ------------------------------------------------------------- file audit

def snapshot_file_audit(files: DataFrame, entries: DataFrame) -> DataFrame:
    c = classify_files(files)
    # Several distinct counts in one aggregate would copy every row once for each of them.
    has_id = F.col("video_id").isNotNull()
    places = entries.groupBy("file_name", "pos").agg(F.count(F.lit(1)).alias("_copies"), F.max(has_id).alias("_has_id"))
    sizes = places.groupBy("file_name").agg(
        F.sum("_copies").alias("entries"),
        F.count("pos").alias("distinct_entries"),
        F.count_if(F.col("pos").isNotNull() & F.col("_has_id")).alias("_with_id"))
    videos = (entries.where(has_id).select("file_name", "video_id").distinct()
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("videos")))
    stats = sizes.join(videos, "file_name", "left")
    earlier = Window.partitionBy("channel_id", "extraction_time").orderBy("modified_at", "file_name")
    usable = c.where("usable").withColumn("_rank", F.row_number().over(earlier)) \
        .select("file_name", (F.col("_rank") > 1).alias("_replay"))
    out = c.join(stats, "file_name", "left").join(usable, "file_name", "left")
    return out.select(
        "file_name", "usable",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
          for x in ("entries", "distinct_entries", "videos")],
        (F.coalesce(F.col("_with_id"), F.lit(0)) - F.coalesce(F.col("videos"), F.lit(0)))
        .cast("bigint").alias("superseded"),
        F.when(F.col("usable"), hours_between("modified_at", "extraction_time")).alias("delay_hours"),
        F.coalesce(F.col("_replay"), F.lit(False)).alias("replay"))


def missing_snapshot_days(files: DataFrame) -> DataFrame:
    days = usable_files(files).select("channel_id", F.to_date("extraction_time").alias("day"))
    bounds = days.groupBy("channel_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select("channel_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(days.distinct(), ["channel_id", "day"], "left_anti")


def channel_handle_history(files: DataFrame) -> DataFrame:
    return (usable_files(files).groupBy("channel_id", "channel_handle")
            .agg(F.min("extraction_time").alias("first_seen"),
                 F.max("extraction_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("files")))


def archive_envelopes(files: DataFrame, entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each usable file as one nested envelope with its entries in pos order.

    ``keep`` names further columns of ``files`` to carry along.
    """
    u = usable_files(files).select("file_name", "channel_handle", "channel_id",
                                   "extraction_date", "total_videos", *keep)
    # Copies of a (file, pos) are neighbours in the sorted array: no shuffle of their own.
    videos = (entries.groupBy("file_name")
              .agg(F.sort_array(F.collect_list(F.struct("pos", *ENTRY_FIELDS))).alias("videos"))
              .withColumn("videos", F.filter("videos", lambda v, i: (i == 0) | ~v["pos"].eqNullSafe(F.get("videos", i - 1)["pos"]))))
    return (u.join(videos, "file_name", "left")
            .select("file_name", "channel_handle", "channel_id", "extraction_date", "total_videos", *keep,
                    F.coalesce(F.col("videos"), F.array().cast(
                        "array<struct<pos:int,video_id:string,title:string,published_at:string,"
                        "duration:string,duration_readable:string,view_count:string,"
                        "like_count:string,comment_count:string>>")).alias("videos")))


# ------------------------------------------------------------ approximate

def approx_distinct_videos(files: DataFrame, entries: DataFrame, method: str = "exact",
                           rsd: float = 0.01) -> DataFrame:
    """Distinct videos per channel and extraction day.

    ``exact`` (default) is a two-stage distinct count: (channel, day, video) is
    deduplicated with a partial aggregate before the shuffle, so a large
    channel spreads over many tasks.  ``hll`` uses HyperLogLog++ sketches.
    """
    u = usable_files(files).select("file_name", "channel_id",
                                   F.to_date("extraction_time").alias("day"))
    e = entries.where(F.col("video_id").isNotNull()).select("file_name", "video_id")
    rows = e.join(u, "file_name")
    if method == "hll":
        est = rows.groupBy("channel_id", "day").agg(
            F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_estimate"))
        return est
    return (rows.select("channel_id", "day", "video_id").distinct()
            .groupBy("channel_id", "day")
            .agg(F.count(F.lit(1)).cast("double").alias("videos_estimate")))


def approx_view_quantiles(p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of views in each channel's newest snapshot (mergeable sketch)."""
    last = p.where((F.col("file_seq") == F.col("last_seq")) & F.col("view_count").isNotNull())
    q = F.percentile_approx("view_count", [0.5, 0.9, 0.99], accuracy)
    return (last.groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("channel_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def channel_weekly_growth(files: DataFrame, p: DataFrame) -> DataFrame:
    """Per channel and week (Monday of the extraction date): applied snapshots
    and the summed growth of views, likes and comments of videos listed in
    consecutive snapshots, attributed to the week of the newer snapshot."""
    deltas = video_daily_deltas(p).withColumn(
        "week", F.to_date(F.date_trunc("week", F.col("extraction_time"))))
    growth = deltas.groupBy("channel_id", "week").agg(
        F.sum("view_delta").alias("view_growth"),
        F.sum("like_delta").alias("like_growth"),
        F.sum("comment_delta").alias("comment_growth"))
    snaps = (applied_files(files)
             .withColumn("week", F.to_date(F.date_trunc("week", F.col("extraction_time"))))
             .groupBy("channel_id", "week").agg(F.count(F.lit(1)).alias("snapshots")))
    return (snaps.join(growth, ["channel_id", "week"], "left")
            .select("channel_id", "week", "snapshots",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("view_growth", "like_growth", "comment_growth")]))
