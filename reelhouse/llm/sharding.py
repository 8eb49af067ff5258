"""Contiguous shards of nearly equal bytes, cut from global prefix sums.

The documents are range-partitioned by id.  Each partition's byte and row totals give the offset
at which the next one starts; a running sum inside the partition completes every document's
global byte position, and the position alone decides the shard.  Only ids and sizes are shuffled,
never texts, and no task sees more than one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty and has the checksum
    of the empty text.  Shards hold consecutive ids (null ids first) and differ from an equal
    share by less than one document; ``slot`` numbers a shard's documents from 0.  Rows with the
    same id keep a place each.  An empty table gives no rows; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    rows = (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .repartitionByRange(*order)
            .withColumn("part", F.spark_partition_id())
            .checkpoint())
    # One row per partition, so a single task may add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select("part",
                            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(everything).alias("all_bytes"))
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumn("upto", F.sum("size").over(inside))
              .withColumn("nth", F.count(F.lit(1)).over(inside))
              .join(F.broadcast(offsets), "part")
              .withColumn("start", F.col("bytes_before") + F.col("upto") - F.col("size"))
              .withColumn("row", F.col("rows_before") + F.col("nth") - 1)
              .withColumn("shard", F.floor(F.col("start").cast("decimal(38,0)") * shards
                                           / F.col("all_bytes")).cast("int")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # a row per shard
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row") - F.col("first_row")).alias("slot")))
