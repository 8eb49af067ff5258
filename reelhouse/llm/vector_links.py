"""Near-duplicate vectors by binary codes.

A seeded random rotation spreads a vector's length evenly over its dimensions; the signs of the
rotated components are its code.  With the stored cosine ``c`` between vector and code, the inner
product of another vector with the code, divided by ``c``, is an unbiased estimate of the two
vectors' cosine ``s``.  Its error is at most ``sqrt(1 - c^2) / c * sqrt(1 - s^2)``, so a pair whose
estimate is too low for ``s`` to reach the threshold is left out for certain; the others are
computed again from the vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import smallest_reachable
from reelhouse.llm.joins import small_or_shuffled, stored
from reelhouse.llm.vectors import is_finite, matrix, paired_products

LINKS = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("leader", pa.int64())])


@lru_cache(maxsize=8)
def rotation(length: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(20).standard_normal((length, length)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``code`` (packed signs) and ``factor`` (the cosine between vector and code)."""
    for batch in batches:
        codes, factors = [], []
        for vector in batch.column(2):
            turned = _unit(np.array([vector.as_py()], float)) @ rotation(len(vector))
            codes.append(np.packbits(turned[0] > 0).tobytes())
            factors.append(float(np.abs(turned).sum() / np.sqrt(turned.shape[1])))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary()), pa.array(factors, pa.float64())],
                                         ["vec_id", "label", "embedding", "code", "factor"])


def _link_tile(least: float):
    def tile(rows: pa.Table) -> pa.Table:
        """Links between two blocks (or inside one): how many each vector has, and the smallest id
        that they reach inside the tile, which stands for all of them."""
        sides = np.asarray(rows["side"].to_numpy())
        left, right = (rows.filter(pa.array((sides & bit) > 0)) for bit in (1, 2))
        if not len(left) or not len(right):
            return LINKS.empty_table()
        a, b = (_unit(matrix(t["embedding"])) for t in (left, right))
        length = a.shape[1]
        signs = np.unpackbits(np.frombuffer(b"".join(right["code"].to_pylist()), np.uint8).reshape(len(right), -1), axis=1)[:, :length]
        factor = right["factor"].to_numpy()
        estimate = (a @ rotation(length)).astype(np.float32) @ (signs * np.float32(2) - 1).T
        estimate /= (factor * np.sqrt(length)).astype(np.float32)
        spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor * np.sqrt(1 - least**2)
        i, j = np.nonzero(estimate >= (least - spread - 1e-4).astype(np.float32))
        ids = [t["vec_id"].to_numpy() for t in (left, right)]
        other = ids[0][i] != ids[1][j]
        i, j = i[other], j[other]
        near = paired_products(a, b, i, j) >= least
        if not near.any():
            return LINKS.empty_table()
        (left_rows, i), (right_rows, j) = (np.unique(x[near], return_inverse=True) for x in (i, j))
        ids = [ids[0][left_rows], ids[1][right_rows]]
        linked = np.zeros((len(left_rows), len(right_rows)), bool)
        linked[i, j] = True
        leaders, far = [x.copy() for x in ids], np.iinfo(np.int64).max
        while True:
            before = [x.copy() for x in leaders]
            leaders[0] = np.minimum(leaders[0], np.where(linked, leaders[1][None, :], far).min(axis=1))
            leaders[1] = np.minimum(leaders[1], np.where(linked, leaders[0][:, None], far).min(axis=0))
            if all(np.array_equal(x, y) for x, y in zip(before, leaders)):
                break
        both = [linked.sum(axis=1), linked.sum(axis=0)]
        sides = range(1 if (sides == 3).any() else 2)  # a block met itself: both sides say the same
        found = pa.concat_tables(pa.table([ids[s], both[s].astype(np.int64), leaders[s]], schema=LINKS) for s in sides)
        return found.filter(pa.compute.greater(found["links"], 0))

    return tile


def link_vectors(vectors: DataFrame, least: float = 0.93, block: int = 2048) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every id of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and not null and their cosine is at least
    ``least`` (0 to 1).  ``component_id`` is the smallest id that links reach and ``kept`` marks it.
    Vectors that are null, empty, zero or hold null or non-finite components, and vectors of other
    lengths, are linked with nothing.  Rows that repeat an id count once, with the smallest label
    and vector; null ids are left out.

    A label's vectors are dealt into blocks of bounded size and every two blocks meet in one task,
    which returns a row per linked vector, never the pairs.
    """
    rows = stored(vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", "embedding").alias("row"))
                  .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    usable = rows.where(is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    kind = ["label", "length"]
    coded = usable.mapInArrow(_encode, "vec_id long, label string, embedding array<double>, code binary, factor double")
    coded = coded.withColumn("length", F.size("embedding"))
    blocks = usable.groupBy("label", F.size("embedding").alias("length")).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own, other = F.col("own"), F.col("other")
    tiles = (coded.join(small_or_shuffled(blocks), kind)
             .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*kind, F.least(own, other).alias("first"), F.greatest(own, other).alias("second"),
                     F.when(own == other, 3).when(own < other, 1).otherwise(2).alias("side"), "vec_id", "embedding", "code", "factor"))
    links = stored(tiles.groupBy(*kind, "first", "second").applyInArrow(_link_tile(least), "vec_id long, links long, leader long"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = smallest_reachable(links.select(F.col("vec_id").alias("a"), F.col("leader").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
