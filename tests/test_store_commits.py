import os

from pyspark.sql import functions as F

from reelhouse.operators.snapshots import presence


def test_presence_counts_without_a_frame_to_the_end(spark):
    text = ("channel_handle", "published_at", "duration", "duration_readable", "extraction_time", "published_ts", "created_ts", "file_name")
    rows = spark.range(5).select(F.lit("c").alias("channel_id"), F.lit("v").alias("video_id"), (F.col("id") + F.when(F.col("id") > 1, 2).otherwise(1)).alias("file_seq"),
                                 F.lit(6).alias("last_seq"), *[F.lit("x").alias(c) for c in text])
    found = presence(rows)
    assert [r.in_final_run for r in found.orderBy("file_seq").collect()] == [False, False, True, True, True]
    assert "currentrow$(), unboundedfollowing$()" not in found._jdf.queryExecution().executedPlan().toString()
