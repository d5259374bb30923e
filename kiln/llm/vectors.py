"""Embedding columns as numpy matrices, and bounded samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not NULL, not all zero, and
    without NULL or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that extreme components do not overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def by_length(column: pa.Array) -> dict[int, pa.Array]:
    """The positions of the vectors of each length."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return {int(n): pa.array(np.flatnonzero(lengths == n)) for n in np.unique(lengths)}


def samples(vectors: DataFrame, vector: str, rows: int) -> dict[int, np.ndarray]:
    """At most ``rows`` vectors, those with the smallest hashes, by their length."""
    known = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(rows).toArrow()[vector].combine_chunks()
    return {n: matrix(known.take(at)) for n, at in by_length(known).items()}
