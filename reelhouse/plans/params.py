"""Defaults for time parameters, derived from the data when not given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def midnight_after_latest(df: DataFrame, column: str) -> dt.datetime | None:
    """Start of the day after the greatest value of ``column``.

    Used as the default "now" of a check or an as-of query: the end of the day
    of the table's newest load.  One aggregate value reaches the driver.
    """
    row = df.agg(F.max(column).alias("m")).first()
    if row is None or row["m"] is None:
        return None
    latest = row["m"]
    return dt.datetime(latest.year, latest.month, latest.day) + dt.timedelta(days=1)


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
