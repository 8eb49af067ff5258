"""Vectors as columns and as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def paired_products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, pairs: int = 50_000) -> np.ndarray:
    """The inner products of the rows ``i`` of ``a`` with the rows ``j`` of ``b``, pair by pair and so many at once."""
    parts = [np.einsum("nd,nd->n", a[i[at:at + pairs]], b[j[at:at + pairs]]) for at in range(0, len(i), pairs)]
    return np.concatenate([np.zeros(0, a.dtype), *parts])
