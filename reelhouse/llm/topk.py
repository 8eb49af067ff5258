"""Exact top-k search by inner product with a uniform threshold.

A score is the sum of partial scores over slices of the dimensions.  The search has three phases:

1. Every block of candidates lists, for each query, the best entries of each slice with their full
   scores.  The k-th best score over all lists is a safe cutoff: k candidates reach it.
2. With the cutoff, a block collects the entries that have at least ``cutoff / slices`` in some
   slice.  Any candidate that reaches the cutoff is among them.
3. The full scores of these entries are computed exactly, and the k best over all blocks remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.vectors import is_finite, matrix, paired_products
from reelhouse.session import ensure_checkpoint_dir

SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two integer matrices in the fastest type in which all sums of products are exact."""
    bound = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return a.astype(kind), b.astype(kind)


def _best(queries: np.ndarray, ids: np.ndarray, at: np.ndarray, entry: np.ndarray, scores: np.ndarray, k: int) -> pa.Table:
    """The k best of the entries (row ``at`` of queries, column ``entry`` of ids); ties to smaller ids."""
    order = np.lexsort((ids[entry], -scores, at))
    at, entry, scores = at[order], entry[order], scores[order]
    first = np.searchsorted(at, at)
    keep = np.arange(len(at)) - first < k
    return pa.table([queries[at[keep]], ids[entry[keep]], scores[keep]], schema=SCORES)


def _search(k: int, slices: int):
    def search(rows: pa.Table) -> pa.Table:
        queries, candidates = rows.filter(rows["is_query"]), rows.filter(pa.compute.invert(rows["is_query"]))
        if not len(queries) or not len(candidates):
            return SCORES.empty_table()
        names, ids = (t["vec_id"].to_numpy() for t in (queries, candidates))
        q, c = _exact(matrix(queries["vector"]), matrix(candidates["vector"]))
        own = names[:, None] == ids[None, :]
        parts = np.array_split(np.arange(q.shape[1]), min(slices, q.shape[1]))
        chosen = np.zeros(own.shape, bool)
        cutoffs = queries["cutoff"].to_numpy() if "cutoff" in queries.column_names else None
        for part in parts:
            scores = q[:, part] @ c[:, part].T
            if cutoffs is None:
                scores[own] = scores.min()
                top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, :k + 1]
                np.put_along_axis(chosen, top, True, axis=1)
            else:
                least = np.ceil(cutoffs / len(parts) - 1e-6).astype(scores.dtype)
                chosen |= scores >= least[:, None]
        at, entry = np.nonzero(chosen & ~own)
        full = paired_products(q, c, at, entry).astype(np.int64)
        if cutoffs is not None:
            reached = full >= cutoffs[at]
            at, entry, full = at[reached], entry[reached], full[reached]
        return _best(names, ids, at, entry, full, k)

    return search


def top_scores(vectors: DataFrame, query_ids: Column, k: int = 5, slices: int = 4, scale: int = 256,
               query_block: int = 1024, block: int = 4096) -> DataFrame:
    """The k best ``query_id, rank, vec_id, score`` for each row of ``vectors`` (``vec_id, embedding``)
    that meets ``query_ids``, among all other rows.

    Components become ``floor(scale * x)``; the score is the integer inner product, ties go to the
    smaller id.  Null ids and vectors that are null, empty or hold null or non-finite components
    take no part; only vectors of equal length are compared; rows that repeat an id count once,
    with the smallest vector.  Queries with fewer than k candidates return them all.

    Queries and candidates meet in pairs of blocks of bounded size.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), query_ids.alias("asked"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked"))
            .withColumn("length", F.size("vector")).checkpoint())
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    groups, query_groups = -(-total // block) or 1, -(-asked // query_block) or 1
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["length", "query_group", "group"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("length", every(query_groups).alias("query_group"), number(groups).alias("group"), "vec_id", "vector",
                             F.lit(False).alias("is_query"))
    queries = rows.where("asked").select("length", number(query_groups).alias("query_group"), every(groups).alias("group"), "vec_id", "vector",
                                         F.lit(True).alias("is_query"))
    search = lambda df: (df.unionByName(candidates, allowMissingColumns=True).groupBy(*keys)
                         .applyInArrow(_search(k, slices), "query_id long, vec_id long, score long"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = search(queries).withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
    cutoffs = lists.groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count(F.lit(1)).alias("n"))
    cutoffs = cutoffs.select(F.col("query_id").alias("vec_id"), F.when(F.col("n") == k, F.col("cutoff")).alias("cutoff")).checkpoint()
    lowest = F.lit(-2**62)
    return (search(queries.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)))
            .withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))
