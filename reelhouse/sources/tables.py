"""Read the raw input tables (one Parquet dataset each) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and keeps column pruning and filter
    push-down available to Catalyst.
    """
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(root, name))


class InputTables:
    """Lazy accessors for the raw inputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
