"""Stored intermediate tables, and joins that broadcast a side only once its size is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import job_folder

#: Up to so many rows of a few short columns are broadcast (some tens of MB).
BROADCAST_ROWS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Unlike a checkpoint this also forgets what the optimizer has derived about the rows, which
    would pile up in loops.
    """
    folder = job_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_or_shuffled(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` stored and counted: marked for broadcast up to ``rows`` rows, else joined by shuffle."""
    table = stored(df)
    return F.broadcast(table) if table.count() <= rows else table
