"""The snapshot archive as tables: usable files, applied files, file snapshots.

A snapshot file is a *full* state of one channel at its extraction time.  Most
jobs share three steps:

* **usable files** - the envelope names a channel, a handle and an extraction
  time that parses as a zoneless timestamp; other files are quarantined;
* **applied files** - per channel, one file per distinct extraction time (the
  greatest file name among equal times, i.e. a replayed copy counts once), in
  ascending extraction time, numbered by ``file_seq``;
* **file snapshot** - the entries of a file with a video id, the entry with the
  highest ``pos`` winning per video as a whole record.

Only the file listing is ranked per channel (one row per file, never per
video); entry work is keyed by (file, video) or (channel, video), so a very
large channel spreads over many tasks.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.counters import COUNTER_COLUMNS, counter_value
from reelhouse.functions.timestamps import iso_to_ntz

ENTRY_TEXT_COLUMNS = ("title", "published_at", "duration", "duration_readable",
                      "view_count", "like_count", "comment_count")


def classify_files(files: DataFrame) -> DataFrame:
    """Every file row plus ``extraction_time``, ``usable`` and ``quarantine_reason``."""
    extraction_time = iso_to_ntz(F.col("extraction_date"))
    reason = (F.when(F.col("channel_id").isNull(), F.lit("null channel_id"))
              .when(F.col("channel_handle").isNull(), F.lit("null channel_handle"))
              .when(F.col("extraction_date").isNull(), F.lit("null extraction_date"))
              .when(extraction_time.isNull(), F.lit("unparseable extraction_date")))
    return (files
            .withColumn("extraction_time", extraction_time)
            .withColumn("quarantine_reason", reason)
            .withColumn("usable", reason.isNull()))


def usable_files(files: DataFrame) -> DataFrame:
    return classify_files(files).where("usable").drop("usable", "quarantine_reason")


def quarantined_files(files: DataFrame) -> DataFrame:
    return (classify_files(files).where(~F.col("usable"))
            .select("file_name", "channel_id", "channel_handle", "extraction_date",
                    "modified_at", "quarantine_reason"))


def applied_files(files: DataFrame) -> DataFrame:
    """One file per (channel, extraction time), numbered per channel.

    Columns: file_name, channel_id, channel_handle, extraction_time, modified_at,
    total_videos, file_seq (1 = earliest), last_seq (the channel's newest),
    prev_time (previous applied file's extraction time, null for the first).
    """
    # One shuffle by channel serves both windows (files are one row per file).
    u = usable_files(files).repartition("channel_id")
    per_time = Window.partitionBy("channel_id", "extraction_time").orderBy(F.desc("file_name"))
    per_channel = Window.partitionBy("channel_id").orderBy("extraction_time")
    whole_channel = Window.partitionBy("channel_id")
    return (u.withColumn("_rank", F.row_number().over(per_time))
            .where("_rank = 1").drop("_rank")
            .withColumn("file_seq", F.row_number().over(per_channel))
            .withColumn("prev_time", F.lag("extraction_time").over(per_channel))
            .withColumn("last_seq", F.max("file_seq").over(whole_channel))
            .select("file_name", "channel_id", "channel_handle", "extraction_time",
                    "modified_at", "total_videos", "file_seq", "last_seq", "prev_time"))


def dedup_last(entries: DataFrame, keys=("file_name", "video_id"), order: str = "pos") -> DataFrame:
    """Keep, per key, the whole row with the highest ``order`` value.

    Rows whose keys contain a null are dropped.  Exact copies are equal, so any
    of them may be kept.  Spark plans ``row_number() == 1`` as a group limit
    that already trims duplicates before the shuffle.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc(order))
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (entries.where(cond)
            .withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def file_snapshots(entries: DataFrame) -> DataFrame:
    """Per file, one record per video: the entry with the highest pos wins."""
    return dedup_last(entries, ("file_name", "video_id"), "pos")


def typed_counters(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add lenient typed counters (null 0, digits value, other null) as ``<prefix><col>``."""
    return df.withColumns({f"{prefix}{c}": counter_value(c) for c in COUNTER_COLUMNS})


def snapshots_for(listing: DataFrame, entries: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """File snapshots of the files in ``listing``, with channel, sequence and types.

    ``listing`` has file_name, channel_id, channel_handle, extraction_time,
    file_seq and last_seq (see :func:`applied_files`).  Output columns: the
    listing's, video_id, pos, the entry's text fields (counter texts as
    ``raw_*``), typed counters, ``malformed`` (a counter text has no value), ``published_ts`` (zoneless),
    ``created_ts`` (the extraction time, i.e. when a first listing would be inserted) and ``last_title``:
    the title in a channel's last file; of earlier titles it only tells whether there is one.

    ``prior`` has rows that stand before the files, as file 0 of their channel: the columns above with
    counters as text, and their own ``published_ts`` and ``created_ts``.

    Plan: entries are joined to the (small) file listing where they are read,
    which also drops entries of unused files, then shuffled **once** by
    ``video_id`` and sorted **once** by (channel, video, file, pos).  That serves
    the last-copy window and every later window on (channel, video), so a task
    holds its rows in one sort; a channel with a large share of the rows still
    spreads over all partitions.  Texts are typed before the shuffle, so a job that
    needs only their values carries no texts through it and the windows.
    """
    cols = ["file_name", "channel_id", "channel_handle", "extraction_time", "file_seq", "last_seq"]
    cols += [c for c in ("prev_time", "next_time") if c in listing.columns]
    e = (entries.where(F.col("video_id").isNotNull())
         .join(listing.select(*cols), "file_name", "inner"))
    published, created = iso_to_ntz("published_at"), F.col("extraction_time")
    if prior is not None:
        e = e.unionByName(prior, allowMissingColumns=True)
        published = F.when(F.col("file_seq") == 0, F.col("published_ts")).otherwise(published)
        created = F.when(F.col("file_seq") == 0, F.col("created_ts")).otherwise(created)
    e = e.withColumnsRenamed({c: f"raw_{c}" for c in COUNTER_COLUMNS})
    e = e.withColumns({c: counter_value(f"raw_{c}") for c in COUNTER_COLUMNS})
    malformed = functools.reduce(operator.or_, [F.col(f"raw_{c}").isNotNull() & F.col(c).isNull() for c in COUNTER_COLUMNS])
    last_title = F.when(F.col("file_seq") < F.col("last_seq"), F.substring("title", 1, 0)).otherwise(F.col("title"))
    e = e.withColumns({"malformed": malformed, "last_title": last_title, "published_ts": published, "created_ts": created})
    return dedup_last(e.repartition("video_id"), ("channel_id", "video_id", "file_seq"), "pos")


def applied_snapshots(files: DataFrame, entries: DataFrame) -> DataFrame:
    """File snapshots of applied files (see :func:`snapshots_for`)."""
    return snapshots_for(applied_files(files), entries)


#: What the first row of a run fixes for all of it.
RUN_FIRST = ("file_seq", "file_name", "extraction_time", "channel_handle", "published_at", "published_ts",
             "created_ts", "duration", "duration_readable")


def presence(snap: DataFrame) -> DataFrame:
    """Add run bookkeeping to applied snapshot rows.

    For each (channel, video), the channel's applied files split into maximal
    runs of consecutive files listing the video.  Adds:

    * ``prev_seq`` / ``next_seq`` - the video's previous / next listing file;
    * ``run_id`` - constant within a run (file_seq minus the row number);
    * ``run_first`` - struct of the run's first row (the frozen fields), and
      ``run_start_seq`` its file_seq;
    * ``in_final_run`` - the row's run reaches the channel's last applied file.

    All of it is one sort of (channel, video, file_seq): the run's first row is
    the latest run start so far, and a row is in the final run when every later
    file lists the video (the rows after it count exactly the files left).
    """
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("file_seq")
    so_far = by_video.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ordered like the others, so that all counts come from one pass over a video's rows.
    whole = by_video.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s = (snap
         .withColumn("prev_seq", F.lag("file_seq").over(by_video))
         .withColumn("next_seq", F.lead("file_seq").over(by_video))
         .withColumn("run_id", F.col("file_seq") - F.row_number().over(by_video))
         .withColumn("_rest", F.count(F.lit(1)).over(whole) - F.row_number().over(by_video) + 1))
    starts = F.col("prev_seq").isNull() | (F.col("prev_seq") != F.col("file_seq") - 1)
    # A window column for each field: those that a job doesn't read are neither kept nor shuffled.
    s = s.withColumns({f"_first_{c}": F.last(F.when(starts, F.struct(c)), ignorenulls=True).over(so_far) for c in RUN_FIRST})
    return (s.withColumn("run_first", F.struct(*[F.col(f"_first_{c}.{c}").alias(c) for c in RUN_FIRST]))
            .drop(*[f"_first_{c}" for c in RUN_FIRST])
            .withColumn("run_start_seq", F.col("run_first.file_seq"))
            .withColumn("in_final_run", F.col("_rest") == F.col("last_seq") - F.col("file_seq") + 1)
            .drop("_rest"))


def live_current_runs(snap_with_presence: DataFrame) -> DataFrame:
    """Rows of each live video's current run (the run reaching the channel's last file)."""
    return snap_with_presence.where("in_final_run")


def in_last_file(df: DataFrame) -> Column:
    return F.col("file_seq") == F.col("last_seq")
