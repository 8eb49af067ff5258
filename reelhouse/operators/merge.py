"""Set-based table maintenance: partial upserts, scoped deletes, cascades.

These are the building blocks of a snapshot load expressed as joins over
whole tables (the archive replay composes the same rules in closed form):

* :func:`upsert` - insert new keys; on a match replace **only** the listed
  columns (an incoming null overwrites), keep the rest as first written;
* :func:`delete_missing` - remove target rows absent from the source,
  optionally only within the scopes (e.g. channels) the source covers;
* :func:`delete_orphans` - keep child rows whose key exists in the parent;
* :func:`cascade_delete` - drop all child rows of deleted keys;
* :func:`append_history` - append rows, skipping (key, time) pairs present;
* :func:`fill_defaults` - fill *omitted* columns, never explicit nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def diff_keys(current: DataFrame, incoming: DataFrame, keys) -> DataFrame:
    """Classify every key as insert (new only), update (both) or delete (old only)."""
    k = _keys(keys)
    old = current.select(*k).distinct().withColumn("_old", F.lit(True))
    new = incoming.select(*k).distinct().withColumn("_new", F.lit(True))
    j = old.join(new, k, "full_outer")
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .otherwise("update"))
    return j.select(*k, action.alias("action"))


def upsert(target: DataFrame, source: DataFrame, keys, update_cols,
           extra_on_insert: dict[str, Column] | None = None,
           extra_on_update: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` with a partial update.

    Matched rows take ``update_cols`` from the source (nulls included) and
    keep every other column; new keys are inserted whole.  ``extra_on_insert``
    / ``extra_on_update`` set columns such as audit times.  ``source`` must
    hold one row per key (deduplicate it first).
    """
    k = _keys(keys)
    cols = [c for c in target.columns]
    t = target.select(*k, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    s = source.select(*k, F.struct(*[F.col(c) for c in source.columns]).alias("_s"))
    j = t.join(s, k, "full_outer")
    out = []
    for c in cols:
        if c in k:
            out.append(F.col(c))
            continue
        from_source = F.col(f"_s.{c}") if c in source.columns else F.lit(None)
        if extra_on_insert and c in extra_on_insert:
            inserted = extra_on_insert[c]
        else:
            inserted = from_source
        if extra_on_update and c in extra_on_update:
            updated = extra_on_update[c]
        elif c in update_cols:
            updated = from_source
        else:
            updated = F.col(f"_t.{c}")
        value = (F.when(F.col("_t").isNull(), inserted)
                 .when(F.col("_s").isNull(), F.col(f"_t.{c}"))
                 .otherwise(updated))
        out.append(value.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def delete_missing(target: DataFrame, source: DataFrame, keys, scope: str | None = None,
                   scopes: DataFrame | None = None) -> DataFrame:
    """Remove target rows whose key is not in ``source``.

    With ``scope`` (a column such as channel_id) only rows whose scope value
    appears in ``scopes`` (default: the source's scope values) are candidates;
    rows of other scopes are untouched.
    """
    k = _keys(keys)
    present = source.select(*k).distinct()
    if scope is None:
        return target.join(present, k, "left_semi")
    in_scope = (scopes if scopes is not None else source).select(scope).distinct() \
        .withColumn("_in_scope", F.lit(True))
    marked = target.join(in_scope, scope, "left").join(
        present.withColumn("_present", F.lit(True)), k, "left")
    return (marked.where(F.col("_in_scope").isNull() | F.col("_present").isNotNull())
            .drop("_in_scope", "_present").select(*target.columns))


def delete_orphans(child: DataFrame, parent: DataFrame, keys) -> DataFrame:
    """Child rows whose key exists in the parent (keys are never null here)."""
    k = _keys(keys)
    return child.join(parent.select(*k).distinct(), k, "left_semi")


def orphans(child: DataFrame, parent: DataFrame, keys) -> DataFrame:
    k = _keys(keys)
    return child.join(parent.select(*k).distinct(), k, "left_anti")


def cascade_delete(history: DataFrame, deleted_keys: DataFrame, keys) -> DataFrame:
    """Drop every history row of a deleted key."""
    k = _keys(keys)
    return history.join(deleted_keys.select(*k).distinct(), k, "left_anti")


def append_history(history: DataFrame, rows: DataFrame, keys, time_col: str,
                   skip_existing: bool = True) -> DataFrame:
    """Append ``rows``; with ``skip_existing`` a (key, time) pair already present
    is not appended again, so replaying a snapshot adds nothing."""
    k = _keys(keys) + [time_col]
    new = rows.join(history.select(*k).distinct(), k, "left_anti") if skip_existing else rows
    return history.unionByName(new.select(*history.columns))


def fill_defaults(df: DataFrame, defaults: dict[str, Column], columns: list[str]) -> DataFrame:
    """Add omitted columns from ``defaults`` and order as ``columns``.

    Only columns missing from ``df`` get their default; an explicit null in a
    present column stays null.
    """
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing).select(*columns)
