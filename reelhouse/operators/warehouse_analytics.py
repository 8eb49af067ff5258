"""Analytics over the warehouse dimension and statistics history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import normalized_title, title_tokens
from reelhouse.operators.views import STAT_COLUMNS, latest_per_key, latest_stats


def duration_distribution(videos: DataFrame) -> DataFrame:
    """Count and percentage of videos per stored label (null its own group)."""
    total = Window.partitionBy()
    counts = videos.groupBy("duration_label").agg(F.count(F.lit(1)).alias("videos"))
    # The window runs over one row per label, a handful of rows.
    return counts.withColumn(
        "pct", F.lit(100.0) * F.col("videos") / F.sum("videos").over(total))


def engagement_rates(videos: DataFrame, stats: DataFrame) -> DataFrame:
    ls = latest_stats(stats).select("video_id", *STAT_COLUMNS)
    ok = F.col("view_count") > 0
    return (videos.select("video_id", "channel_id").join(ls, "video_id", "inner")
            .select("video_id", "channel_id", "view_count",
                    F.when(ok, F.col("like_count") / F.col("view_count")).alias("like_rate"),
                    F.when(ok, F.col("comment_count") / F.col("view_count")).alias("comment_rate")))


def daily_stats_grid(stats: DataFrame, end_date) -> DataFrame:
    """Carry each video's counters forward onto every calendar day up to ``end_date``."""
    end = F.lit(end_date).cast("date") if not isinstance(end_date, Column) else end_date
    s = (stats.where(F.col("video_id").isNotNull() & (F.to_date("recorded_at") <= end))
         .withColumn("day", F.to_date("recorded_at")))
    per_day = latest_per_key(s, ["video_id", "day"], [F.desc("recorded_at"), F.desc("id")])
    first = s.groupBy("video_id").agg(F.min("day").alias("first_day"))
    grid = first.select("video_id", F.explode(F.sequence("first_day", end)).alias("day"))
    joined = grid.join(per_day.select("video_id", "day", *STAT_COLUMNS, "recorded_at"),
                       ["video_id", "day"], "left")
    carry = (Window.partitionBy("video_id").orderBy("day")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    src = F.last(F.when(F.col("recorded_at").isNotNull(),
                        F.struct(*STAT_COLUMNS, "recorded_at")), ignorenulls=True).over(carry)
    return (joined.withColumn("_src", src)
            .select("video_id", "day", *[F.col(f"_src.{c}").alias(c) for c in STAT_COLUMNS],
                    F.col("_src.recorded_at").alias("source_time")))


def history_replay_pairs(stats: DataFrame) -> DataFrame:
    return (stats.groupBy("video_id", "recorded_at")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.sort_array(F.collect_list("id")).alias("ids"),
                 (F.count_distinct(F.struct(*STAT_COLUMNS)) == 1).alias("identical"))
            .where(F.col("copies") >= 2))


def history_compaction(stats: DataFrame) -> DataFrame:
    """One row per (video_id, recorded_at): the most recently issued (highest id)."""
    w = Window.partitionBy("video_id", "recorded_at").orderBy(F.desc("id"))
    return stats.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def orphan_history(videos: DataFrame, stats: DataFrame) -> DataFrame:
    orphans = (stats.where(F.col("video_id").isNotNull())
               .join(videos.select("video_id"), "video_id", "left_anti"))
    return orphans.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
        F.max_by("view_count", F.struct("recorded_at", "id")).alias("last_views"))


def publish_cadence_weekly(videos: DataFrame) -> DataFrame:
    v = videos.where(F.col("published_at").isNotNull())
    return (v.groupBy("channel_id",
                      F.to_date(F.date_trunc("week", F.col("published_at"))).alias("week"))
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.count_if(F.col("duration_seconds") < 60).alias("shorts")))


def channel_view_rollup(videos: DataFrame, stats: DataFrame) -> DataFrame:
    ls = latest_stats(stats).select("video_id", "view_count")
    j = videos.select("video_id", "channel_id", "duration_label").join(ls, "video_id", "inner")
    r = (j.rollup("channel_id", "duration_label")
         .agg(F.count(F.lit(1)).alias("videos"),
              F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("views"),
              F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return r.select(level.cast("int").alias("level"), "channel_id", "duration_label", "videos",
                    "views")


def shorts_share_by_channel(videos: DataFrame) -> DataFrame:
    known = F.col("duration_seconds").isNotNull()
    rule = F.when(F.col("duration_seconds") < 60, "short").otherwise("long")
    agg = videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(known).alias("known"),
        F.count_if(F.col("duration_seconds") < 60).alias("shorts"),
        F.count_if(known & ~F.col("duration_label").eqNullSafe(rule)).alias("mislabeled"))
    return agg.select("channel_id", "videos", "known", "shorts",
                      F.when(F.col("known") > 0, F.col("shorts") / F.col("known")).alias("share"),
                      "mislabeled")


def duplicate_titles_in_channel(videos: DataFrame) -> DataFrame:
    v = (videos.where(F.col("title").isNotNull())
         .select("channel_id", "video_id", normalized_title("title").alias("norm_title")))
    return (v.groupBy("channel_id", "norm_title")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.sort_array(F.collect_list("video_id")).alias("video_ids"))
            .where(F.col("videos") >= 2))


def channel_summary(videos: DataFrame, stats: DataFrame) -> DataFrame:
    ls = latest_stats(stats).select("video_id", F.col("view_count").alias("_views"),
                                    F.lit(True).alias("_has"))
    j = videos.join(ls, "video_id", "left")
    return j.groupBy("channel_id").agg(
        F.max("channel_handle").alias("channel_handle"),
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("duration_label") == "short").alias("shorts"),
        F.max("published_at").alias("newest_published"),
        F.count_if(F.col("_has")).alias("with_stats"),
        F.coalesce(F.sum("_views"), F.lit(0)).cast("bigint").alias("views"))


def view_trend_slopes(stats: DataFrame, now) -> DataFrame:
    """OLS slope of views on days per video (``covar_pop / var_pop``, numerically stable)."""
    bound = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now
    s = stats.where(F.col("video_id").isNotNull() & F.col("view_count").isNotNull()
                    & (F.col("recorded_at") <= bound))
    s = latest_per_key(s, ["video_id", "recorded_at"], [F.desc("id")])
    x = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col("recorded_at")).cast("double") / F.lit(86400e6)
    s = s.withColumn("x", x).withColumn("y", F.col("view_count").cast("double"))
    return (s.groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("points"),
                 (F.covar_pop("x", "y") / F.var_pop("x")).alias("slope"))
            .where(F.col("points") >= 2))


def title_token_top(videos: DataFrame, top: int = 20) -> DataFrame:
    """Most frequent title words (NFKC, case-folded); exact counts, partial aggregation."""
    tokens = (videos.where(F.col("title").isNotNull())
              .select(F.explode(title_tokens("title")).alias("token")))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.orderBy(F.desc("count_estimate"), F.asc("token")).limit(top)


def export_handover_gaps(videos: DataFrame, applied: DataFrame, p: DataFrame) -> DataFrame:
    """Videos on one side only when the archive takes over from the export.

    ``applied`` is the applied-file listing (a channel whose first snapshot is
    empty still counts); ``p`` the applied snapshot rows.
    """
    first = (p.where(F.col("file_seq") == 1).select("channel_id", "video_id")
             .withColumn("_snap", F.lit(True)))
    channels = applied.select("channel_id").distinct()
    exported = (videos.select("channel_id", "video_id").distinct()
                .join(channels, "channel_id", "left_semi")
                .withColumn("_exp", F.lit(True)))
    exp_channels = videos.select("channel_id").distinct()
    first = first.join(exp_channels, "channel_id", "left_semi")
    j = exported.join(first, ["channel_id", "video_id"], "full_outer")
    return (j.where(F.col("_exp").isNull() | F.col("_snap").isNull())
            .select("channel_id", "video_id",
                    F.when(F.col("_snap").isNull(), F.lit("export_only"))
                    .otherwise(F.lit("snapshot_only")).alias("side")))
