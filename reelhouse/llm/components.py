"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.joins import stored

BLOCK = 2_000_000  # links that one task joins at once


def smallest_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and the smallest node that each reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, further := root[root]):
            root = further
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    return nodes, nodes[root]


def _stars(block: int):
    """Links of the same groups, from each node straight to the smallest of its block."""
    def joined(links: list[list[np.ndarray]]) -> pa.RecordBatch:
        nodes, roots = smallest_roots(*(np.concatenate([x[i] for x in links]) for i in (0, 1)))
        apart = nodes != roots
        return pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], ["node", "root"])

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            waiting.append([c.to_numpy() for c in batch.columns])
            count += len(batch)
            if count >= block:
                yield joined(waiting)
                waiting, count = [], 0
        if waiting:
            yield joined(waiting)

    return stars


def smallest_reachable(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``: longs, in either order).

    ``component`` is the smallest node that can be reached.  In each round, tasks join the links of
    one block each, after which a node has at most one root per block.  A node's other roots are
    then linked to its smallest one, and nodes whose root has a root of its own move on to that.
    The rounds end when nothing moves; a table of one block needs one.  Loops, repeated links and
    links with a null are allowed; no links, no rows.
    """
    given = stored(links.where("a is not null and b is not null").select("a", "b"))
    rest = given.where("a <> b")
    while True:
        blocks = -(-rest.count() // block) or 1
        stars = rest.repartition(blocks).mapInArrow(_stars(block), "node long, root long")
        least = F.min("root").over(Window.partitionBy("node"))
        near = (stars.withColumn("least", least)
                .select(F.explode(F.array(F.struct("node", F.col("least").alias("root"), F.lit(False).alias("moved")),
                                          F.struct(F.col("root").alias("node"), F.col("least").alias("root"), F.lit(True).alias("moved")))).alias("link"))
                .select("link.*").where("node <> root").groupBy("node", "root").agg(F.max("moved").alias("moved")))
        near = stored(near)
        above = near.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        found = stored(near.join(above, "root", "left").select(
            F.col("node").alias("a"), F.coalesce("above", "root").alias("b"), (F.col("moved") | F.col("above").isNotNull()).alias("moved")))
        rest = found.select("a", "b")
        if found.where("moved").isEmpty():
            break
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return nodes.join(rest.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
