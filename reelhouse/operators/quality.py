"""Declarative data-quality checks evaluated as Spark aggregates.

A check is a value; a suite is a list of checks per table.  Evaluating a table
runs **one aggregate** for all row-level metrics (row count, missing, length,
pattern, minimum, allowed values, failing-row predicates, freshness), plus one
grouped count per duplicate check and one anti join per reference check.  Only
the one-row results reach the driver.

Result rows: ``check_id, table_name, kind, column_name, value, outcome``.
``value`` counts failing rows (passing at 0) except: row_count (rows, passes
above 0), freshness (whole seconds from the newest timestamp to ``now``,
passing under the limit, null and failing when there is none) and duplicates
(key values occurring more than once).  Only missing checks count nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.timestamps import seconds_between


@dataclass(frozen=True)
class Check:
    check_id: str
    kind: str                      # row_count, missing, length, regex, valid_min,
    column: str | None = None      # valid_values, failed_rows, duplicates, freshness, reference
    params: dict = field(default_factory=dict)


def row_count(cid):
    return Check(cid, "row_count")


def missing(cid, col):
    return Check(cid, "missing", col)


def length_exact(cid, col, n):
    return Check(cid, "length", col, {"min": n, "max": n})


def length_between(cid, col, lo, hi):
    return Check(cid, "length", col, {"min": lo, "max": hi})


def regex(cid, col, pattern):
    return Check(cid, "regex", col, {"pattern": pattern})


def valid_min(cid, col, lo):
    return Check(cid, "valid_min", col, {"min": lo})


def valid_values(cid, col, values):
    return Check(cid, "valid_values", col, {"values": tuple(values)})


def failed_rows(cid, predicate):
    """``predicate(df, now) -> Column``: true marks a failing row; null is no failure."""
    return Check(cid, "failed_rows", None, {"predicate": predicate})


def duplicates(cid, col):
    return Check(cid, "duplicates", col)


def freshness(cid, col, max_age_seconds=86400):
    return Check(cid, "freshness", col, {"max_age": max_age_seconds})


def reference(cid, col, parent_col=None):
    return Check(cid, "reference", col, {"parent_col": parent_col or col})


def _metric(check: Check, df: DataFrame, now: Column) -> Column:
    c = F.col(check.column) if check.column else None
    k = check.kind
    if k == "row_count":
        return F.count(F.lit(1))
    if k == "missing":
        return F.count_if(c.isNull())
    if k == "length":
        n = F.length(c)
        return F.count_if((n < check.params["min"]) | (n > check.params["max"]))
    if k == "regex":
        return F.count_if(~c.rlike(check.params["pattern"]))
    if k == "valid_min":
        return F.count_if(c < check.params["min"])
    if k == "valid_values":
        return F.count_if(~c.isin(*check.params["values"]))
    if k == "failed_rows":
        return F.count_if(check.params["predicate"](df, now))
    if k == "freshness":
        return seconds_between(now, F.max(c))
    raise ValueError(f"not an aggregate check: {k}")


def _outcome(kind: str, value: Column, params: dict) -> Column:
    if kind == "row_count":
        ok = value > 0
    elif kind == "freshness":
        ok = value < params["max_age"]
    else:
        ok = value == 0
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("pass")).otherwise(F.lit("fail"))


def _result_column(c: Check) -> Column:
    return F.lit(None).cast("string") if c.kind in ("row_count", "failed_rows") else F.lit(c.column)


def evaluate(df: DataFrame, table_name: str, checks: list[Check], now,
             parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check, in check order."""
    now_col = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now
    parents = parents or {}
    scan_checks = [c for c in checks if c.kind not in ("duplicates", "reference")]
    parts = []
    if scan_checks:
        metrics = df.agg(*[_metric(c, df, now_col).cast("bigint").alias(f"m{i}")
                           for i, c in enumerate(scan_checks)])
        rows = F.inline(F.array(*[
            F.struct(F.lit(c.check_id).alias("check_id"), F.lit(table_name).alias("table_name"),
                     F.lit(c.kind).alias("kind"), _result_column(c).alias("column_name"),
                     F.col(f"m{i}").alias("value"),
                     _outcome(c.kind, F.col(f"m{i}"), c.params).alias("outcome"))
            for i, c in enumerate(scan_checks)]))
        parts.append(metrics.select(rows))
    for c in checks:
        if c.kind == "duplicates":
            value = (df.where(F.col(c.column).isNotNull()).groupBy(c.column).count()
                     .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("value")))
        elif c.kind == "reference":
            parent = parents[c.check_id].select(F.col(c.params["parent_col"]).alias(c.column))
            value = (df.where(F.col(c.column).isNotNull()).join(parent, c.column, "left_anti")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("value")))
        else:
            continue
        parts.append(value.select(
            F.lit(c.check_id).alias("check_id"), F.lit(table_name).alias("table_name"),
            F.lit(c.kind).alias("kind"), F.lit(c.column).alias("column_name"), "value",
            _outcome(c.kind, F.col("value"), c.params).alias("outcome")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failing_rows(df: DataFrame, check: Check, now) -> DataFrame:
    """The rows a failed_rows check flags (for quarantine)."""
    now_col = F.lit(now).cast("timestamp_ntz") if not isinstance(now, Column) else now
    return df.where(F.coalesce(check.params["predicate"](df, now_col), F.lit(False)))
