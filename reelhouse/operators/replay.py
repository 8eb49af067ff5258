"""Replaying the snapshot archive into staging, dimension and history.

Folding snapshot after snapshot into the tables has a closed form, which is
what these operators compute in one pass of window functions:

* a channel's **last applied file** defines its live videos, their title,
  counters and extraction time (updates replace them);
* published_at, duration, duration_readable, the handle and ``created_at`` are
  **frozen** at the first file of the video's *current unbroken run* of files
  (a deletion ends a run; a returning video is inserted anew);
* history holds one row per file of each live video's current run (earlier
  runs were removed by the cascading delete);
* per applied file, videos absent from the predecessor are inserts, those in
  both are updates, those only in the predecessor are deletes.

Everything is partitioned by (channel_id, video_id); only the small file
listing is windowed per channel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counters import COUNTER_COLUMNS
from reelhouse.functions.durations import (duration_label, duration_total_seconds,
                                           seconds_to_interval)
from reelhouse.operators.snapshots import applied_snapshots, presence


def replay_presence(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Applied snapshot rows with run bookkeeping (see :func:`presence`)."""
    return presence(applied_snapshots(files, entries))


def staging_from_presence(p: DataFrame) -> DataFrame:
    """Final staging rows: one per video listed in its channel's last applied file."""
    return staged_rows(p.where(F.col("file_seq") == F.col("last_seq")))


def staged_rows(p: DataFrame) -> DataFrame:
    """The staging row of each presence row's video, as it stood after that file."""
    return p.select(*staged_columns())


def staged_columns() -> list[Column]:
    """The staging columns, from those of a presence row."""
    return [
        F.col("video_id"),
        F.col("title"),
        F.col("run_first.published_ts").alias("published_at"),
        F.col("run_first.duration").alias("duration"),
        F.col("run_first.duration_readable").alias("duration_readable"),
        *[F.col(c) for c in COUNTER_COLUMNS],
        F.col("channel_id"),
        F.col("run_first.channel_handle").alias("channel_handle"),
        F.col("extraction_time").alias("extraction_date"),
        F.col("run_first.created_ts").alias("created_at"),
    ]


def dimension_from_staging(staging: DataFrame, updated_at=None) -> DataFrame:
    """Dimension rows: staging metadata plus interval duration and short/long label.

    The interval comes from the frozen duration text; a null duration has a
    null interval and falls to 'long', as the label rule reads "under 60 s".
    """
    seconds = F.col("_seconds")  # a column of its own, so that a text is parsed once
    updated = F.col("extraction_date") if updated_at is None else updated_at
    return staging.withColumn("_seconds", duration_total_seconds("duration")).select(
        "video_id", "title", "published_at", "duration", "duration_readable",
        seconds_to_interval(seconds).alias("duration_seconds"),
        duration_label(seconds, null_label="long").alias("duration_label"),
        "channel_id", "channel_handle", "created_at",
        updated.alias("updated_at"),
    )


def history_from_presence(p: DataFrame) -> DataFrame:
    """History rows of each live video's current run, one per applied file."""
    return (p.where("in_final_run")
            .select("video_id", *COUNTER_COLUMNS,
                    F.col("extraction_time").alias("recorded_at")))


def staging_state(files: DataFrame, entries: DataFrame) -> DataFrame:
    return staging_from_presence(replay_presence(files, entries))


def dimension_state(files: DataFrame, entries: DataFrame) -> DataFrame:
    return dimension_from_staging(staging_state(files, entries))


def history_state(files: DataFrame, entries: DataFrame) -> DataFrame:
    return history_from_presence(replay_presence(files, entries))


def latest_stats_from_staging(staging: DataFrame) -> DataFrame:
    """The latest-stats view of a replayed warehouse: the newest history row of a
    live video is the one written at its channel's last applied file."""
    return staging.select("video_id", "title", "published_at", "duration_readable",
                          *COUNTER_COLUMNS, F.col("extraction_date").alias("stats_date"))


def live_video_latest_stats(files: DataFrame, entries: DataFrame) -> DataFrame:
    return latest_stats_from_staging(staging_state(files, entries))


def file_changes(listing: DataFrame, p: DataFrame) -> DataFrame:
    """Per applied file: snapshot videos, inserted, updated and deleted counts.

    One aggregation over the presence rows; deletions are counted on the
    predecessor (videos whose next listing is not the next file) and shifted
    onto the following file with a window over the small file listing.
    """
    counts = p.groupBy("channel_id", "file_seq").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("file_seq") - 1))
        .alias("inserted"),
        F.count_if(F.col("prev_seq") == F.col("file_seq") - 1).alias("updated"),
        F.count_if((F.col("file_seq") < F.col("last_seq"))
                   & (F.col("next_seq").isNull() | (F.col("next_seq") != F.col("file_seq") + 1)))
        .alias("leaving"),
    )
    by_channel = Window.partitionBy("channel_id").orderBy("file_seq")
    return (listing.join(counts, ["channel_id", "file_seq"], "left")
            .fillna(0, subset=["videos", "inserted", "updated", "leaving"])
            .withColumn("deleted", F.coalesce(F.lag("leaving").over(by_channel), F.lit(0)))
            .where(F.col("file_seq") >= 1)
            .select("file_name", "channel_id", F.col("extraction_time"),
                    F.col("videos").cast("bigint"), F.col("inserted").cast("bigint"),
                    F.col("updated").cast("bigint"), F.col("deleted").cast("bigint")))
