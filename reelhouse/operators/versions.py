"""A versioned dimension: what a video's title, duration and handle were at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.snapshots import applied_files, snapshots_for

VERSIONED = ("title", "duration", "channel_handle")


def dimension_versions(files: DataFrame, entries: DataFrame) -> DataFrame:
    """``channel_id, video_id, version_no``, the versioned attributes, ``valid_from, valid_to``.

    A version lasts over consecutive applied files of the channel that list the video with the same
    attributes (compared exactly, nulls are equal).  It ends, exclusively, with the next applied file;
    the channel's last file leaves it open.  A video that returns starts a new version.
    """
    next_file = Window.partitionBy("channel_id").orderBy("file_seq")
    listing = applied_files(files).withColumn("next_time", F.lead("extraction_time").over(next_file))
    rows = snapshots_for(listing, entries).select(
        "channel_id", "video_id", "file_seq", "extraction_time", "next_time", *VERSIONED)
    by_video = Window.partitionBy("channel_id", "video_id").orderBy("file_seq")
    before = F.lag(F.struct("file_seq", *VERSIONED)).over(by_video)
    same = F.coalesce(before["file_seq"] == F.col("file_seq") - 1, F.lit(False))
    for c in VERSIONED:
        same &= before[c].eqNullSafe(F.col(c))
    # All windows follow the order that the snapshots are in, so the rows are not sorted again.
    edges = (rows.withColumn("starts", ~same)
             .withColumn("ends", F.coalesce(F.lead("starts").over(by_video), F.lit(True)))
             .where("starts OR ends"))
    return (edges.withColumn("version_no", F.count_if("starts").over(
                by_video.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
            .withColumn("valid_to", F.when(F.col("ends"), F.col("next_time")).otherwise(F.lead("next_time").over(by_video)))
            .where("starts")
            .select("channel_id", "video_id", "version_no", *VERSIONED, F.col("extraction_time").alias("valid_from"), "valid_to"))
