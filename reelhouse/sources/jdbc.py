"""Bulk exchange with a relational database over JDBC.

Reads are split into ``num_partitions`` ranges of a numeric column; writes are
batched per partition.  Interval columns have no portable JDBC type, so they
are exported as whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType


def intervals_as_seconds(df: DataFrame) -> DataFrame:
    """Replace every day-time interval column by its whole seconds (bigint)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DayTimeIntervalType):
            cols.append(F.floor(F.col(f.name).cast("decimal(18,6)")).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10000, num_partitions: int | None = None,
               mode: str = "append") -> None:
    out = intervals_as_seconds(df)
    if num_partitions:
        out = out.coalesce(num_partitions)
    (out.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(properties or {}))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()
