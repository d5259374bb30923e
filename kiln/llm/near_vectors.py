"""Find near-duplicate embeddings through an index of pivot permutations.

Each vector is described by its nearest reference points (pivots), in order. Vectors
that are close see the same pivots first. Inverted lists hold the vectors of each
pivot; within a list, two vectors are compared only if they share enough pivots, and
only in the list of the first pivot they share, so no pair counts twice. The exact
cosine decides.

Equal vectors of one label are one node with a count, so a large pile of copies costs
one row. Long lists are dealt in blocks whose pairs are groups of their own. The number
of pivots grows with the table, so that lists grow much more slowly than it does.

Defined cases: vectors without a label or without a direction (NULL, zero, NULL or
non-finite components) link with nothing, nor do vectors of different lengths with each other; rows
with equal ids are separate vectors; a row without an id links like any other and never
names a component that has ids; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.components import components
from kiln.llm.vector_search import cosines
from kiln.llm.vectors import by_length, matrix, samples, unit, usable
from kiln.sources.workspace import freeze

LIST_BLOCK = 2048


def shared_pivots(a: np.ndarray, b: np.ndarray, n_pivots: int) -> np.ndarray:
    """How many pivots each two rows of ``a`` and ``b`` share."""
    sees = np.zeros((n_pivots, len(b)), np.uint8)
    sees[b.T, np.arange(len(b))] = 1
    counts = np.zeros((len(a), len(b)), np.uint8)
    for pivots in a.T:
        counts += sees[pivots]
    return counts


def groups_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches by the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new, new[new])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_links(
    vectors: DataFrame, least: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    pivots: tuple[int, int] = (128, 8192), described_by: int = 12, share: int = 2,
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``. As many vectors as
    the square root of their number, within the bounds ``pivots``, serve as reference
    points. Each vector is described by its nearest ``described_by`` and compared with
    those that share ``share`` of them."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("v"), F.col(label).alias("label"))
    rows = rows.withColumn("node", F.when(usable("v") & F.col("label").isNotNull(), F.xxhash64("label", "v")))
    held = rows.where("node is not null")
    nodes = held.groupBy("node").agg(F.first("label").alias("label"), F.first("v").alias("v"), F.count("*").alias("copies"))
    n_pivots = min(max(int(held.count() ** 0.5), pivots[0]), pivots[1])
    # Vectors of a length that the sample lacks are few; they share one list.
    points = {wide: unit(np.unique(known, axis=0)) for wide, known in samples(held, "v", n_pivots).items()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wide, at in by_length(batch.column(2)).items():
                part = batch.take(at)
                seen = points.get(wide, np.zeros((1, wide)))
                take = min(described_by, len(seen))
                order = np.argsort(-unit(matrix(part.column(2))) @ seen.T, axis=1, kind="stable")[:, :take]
                offsets = np.arange(0, order.size + 1, take, dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, order.reshape(-1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=["node", "label", "v", "copies", "pivots"])

    kinds = dict(rows.dtypes)
    described = freeze(nodes.mapInArrow(describe, f"node long, label {kinds['label']}, v {kinds['v']}, copies long, pivots array<int>"), "pivot-order")
    entries = described.withColumns({"wide": F.size("v"), "pivot": F.explode("pivots")})
    sizes = entries.groupBy("label", "wide", "pivot").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    entries = entries.join(sizes, ["label", "wide", "pivot"]).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "wide", "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "v", "copies", "pivots"
    )

    def compare(table: pa.Table) -> pa.Table:
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        pivot, i, j = (table[c][0].as_py() for c in ("pivot", "i", "j"))
        v, order = matrix(table["v"]), matrix(table["pivots"]).astype(np.int64)
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        total = int(order.max()) + 1
        near = shared_pivots(order[left], order[right], total) >= min(share, order.shape[1])
        close = (unit(v[left]).astype(np.float32) @ unit(v[right]).astype(np.float32).T) >= least - 1e-4
        a, b = np.nonzero(near & close)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        # The list of the first shared pivot, and no other, answers for a pair.
        first = np.where((order[a][:, :, None] == order[b][:, None, :]).any(axis=2), order[a], total).min(axis=1) if len(a) else a
        a, b = a[first == pivot], b[first == pivot]
        linked = cosines(v[a], v[b]) >= least
        a, b = a[linked], b[linked]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "root": node[groups_of(len(node), a, b)][some], "links": links[some].astype(np.int64)})

    found = freeze(entries.groupBy("label", "wide", "pivot", "i", "j").applyInArrow(compare, "node long, root long, links long"), "near-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    merged = described.select("node", "copies").join(counts, "node", "left").join(components(found.select("node", "root")), "node", "left")
    merged = merged.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("root"))
    placed = rows.select("id", "node").join(merged, "node", "left")
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    component = F.coalesce("lowest", "id")
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(vec_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links, component and whether it stays, for every embedding."""
    return near_links(vectors)
