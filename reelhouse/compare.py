"""Compare a Spark job's rows with rows from another engine (used by the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

INPUT_TABLE_NAMES = ("snapshot_files", "snapshot_entries", "channel_responses", "playlist_pages",
                     "detail_batches", "warehouse_videos", "warehouse_stats")


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # Significant digits: equal up to floating-point summation order.
        return float(f"{value:.{digits + 3}g}")
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.timedelta):
        return round(value.total_seconds(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalize_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_connection(root: str):
    import duckdb
    con = duckdb.connect()
    for t in INPUT_TABLE_NAMES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def diff_rows(spark_rows, other_rows, digits: int = 6):
    a = normalize_rows(spark_rows, digits)
    b = normalize_rows(other_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {"spark_count": len(a), "other_count": len(b),
            "only_spark": sorted(sa - sb, key=str)[:5], "only_other": sorted(sb - sa, key=str)[:5]}
