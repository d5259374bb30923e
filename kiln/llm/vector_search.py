"""Nearest vectors by an adaptive scan of dimensions within inverted lists.

Vectors lie in lists around centroids fitted on a bounded sample. A query visits its
nearest lists. There, rotated vectors are read a block of columns at a time: after
a random rotation the distance over the first columns predicts the whole distance,
and a candidate is abandoned as soon as a test says that it is almost surely farther
than the k-th best so far. Candidates that survive all blocks get their exact cosine.
The nearest list is searched first; its k-th best is the limit in all others.

Defined cases: vectors without a direction (NULL, zero, NULL or non-finite components)
take no part, neither as queries nor as candidates; vectors of each length are
searched on their own; ties go to the smaller id, a NULL id first; rows without an id
are found like others; queries equal in id and vector count once; an empty table gives an empty result; a list that holds a large
share of all vectors is dealt in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.vectors import by_length, matrix, samples, unit, usable
from kiln.sources.workspace import freeze

COLUMNS = 16
LIST_BLOCK = 8192
#: Stands for a NULL id within a task.
NO_ID = int(np.iinfo(np.int64).min)


def centroids(vectors: np.ndarray, n: int, seed: int = 0, rounds: int = 8) -> np.ndarray:
    """``n`` directions that the vectors gather around."""
    vectors, random = unit(vectors), np.random.default_rng(seed)
    centres = vectors[random.permutation(len(vectors))[:n]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        moved = np.abs(sums).max(axis=1) > 1e-9
        centres[moved] = unit(sums[moved])
    return centres


@lru_cache(maxsize=8)
def rotation(wide: int, seed: int) -> np.ndarray:
    """A random rotation of vectors with ``wide`` components."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, wide)))[0]


def scan_list(queries: np.ndarray, known: np.ndarray, vectors: np.ndarray, k: int, doubt: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) index pairs that survive the scan of one list. ``known`` holds
    each query's k-th best cosine so far, or -1. ``doubt`` is the number of deviations a
    partial distance must lie beyond the limit."""
    rotated = rotation(vectors.shape[1], seed)
    turned, among = (unit(queries) @ rotated).astype(np.float32), (unit(vectors) @ rotated).astype(np.float32)
    wide = among.shape[1]
    far = np.zeros((len(turned), len(among)), np.float32)
    if len(among) <= k + 1:
        return np.nonzero(far == 0)
    first = 2 - 2 * turned @ among[: max(64, 4 * k)].T
    # One more than k, since the query itself may be among them.
    limit = np.partition(first, min(k, first.shape[1] - 1), axis=1)[:, min(k, first.shape[1] - 1)][:, None] + 1e-5
    limit = np.minimum(limit, (2 - 2 * known[:, None] + 1e-5).astype(np.float32))
    rows, places = None, None
    for low in range(0, wide, COLUMNS):
        high = min(low + COLUMNS, wide)
        a, b = turned[:, low:high], among[:, low:high]
        bound = limit * (1 if high == wide else (high / wide) * (1 + doubt / np.sqrt(high)) ** 2)
        if rows is None:
            far += (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T
            rows, places = np.nonzero(far <= bound)
            left = far[rows, places]
        else:
            left = left + ((a[rows] - b[places]) ** 2).sum(axis=1)
            near = left <= bound[rows, 0]
            rows, places, left = rows[near], places[near], left[near]
    return rows, places


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, in double precision. Rows are first scaled by powers of two, which
    is exact and keeps very large and very small components within range."""
    dot = lambda x, y: (x * y).sum(axis=1)
    a, b = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, initial=0))[1][:, None]) for x in (a, b))
    return dot(a, b) / (np.sqrt(dot(a, a)) * np.sqrt(dot(b, b)))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    sample_rows: int = 20_000, probe: float = 0.85, doubt: float = 2.6, seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest vectors (largest cosine) of each row that ``is_query``
    marks, against all other rows: query_id, rank, vec_id, score. Each query visits
    the share ``probe`` of all lists."""
    rows = vectors.where(usable(vector)).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    known = samples(rows, "v", sample_rows)
    n_lists, n_known = min(1024, max(1, int(rows.count() ** 0.5 / 2))), sum(map(len, known.values()))
    # Per length of vectors: the number of its first list, and the centres of its lists.
    # Vectors of a length that the sample lacks are few; they share one list.
    lists: dict[int, tuple[int, np.ndarray]] = {}
    for wide, some in known.items():
        first = sum(len(centres) for _, centres in lists.values())
        lists[wide] = first, centroids(some, max(1, round(n_lists * len(some) / n_known)), seed)

    def place(share: float):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for wide, at in by_length(batch.column(1)).items():
                    part = batch.take(at)
                    first, centres = lists.get(wide, (-wide, np.zeros((1, wide))))
                    near, take = unit(matrix(part.column(1))) @ centres.T, max(1, int(np.ceil(len(centres) * share)))
                    visits = near.argmax(axis=1)[:, None] if take == 1 else np.argsort(-near, axis=1)[:, :take]
                    offsets = np.arange(0, visits.size + 1, take, dtype=np.int32)
                    visits = pa.ListArray.from_arrays(offsets, (first + visits).reshape(-1).astype(np.int32))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), visits], names=["id", "v", "lists"])

        return assign

    schema = f"id long, v {dict(rows.dtypes)['v']}, lists array<int>"
    held = freeze(rows.select("id", "v").mapInArrow(place(0), schema).select("id", "v", F.col("lists")[0].alias("list")), "vector-lists")
    blocks = held.groupBy("list").agg(F.ceil(F.count("*") / LIST_BLOCK).alias("blocks"))
    dealt = held.join(blocks, "list").select("id", "v", "list", F.pmod(F.xxhash64("id", "v"), "blocks").alias("block"))
    asked = rows.where("q").select("id", "v").distinct().mapInArrow(place(probe), schema).withColumn("query", F.xxhash64("id", "v"))

    def search(mine: pa.Table, table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        ids, own = (pc.fill_null(t["id"], NO_ID).to_numpy() for t in (table, mine))
        among, queries, known = matrix(table["v"]), matrix(mine["v"]), mine["least"].to_numpy()
        for low in range(0, len(own) if len(ids) else 0, 256):
            a, b = scan_list(queries[low : low + 256], known[low : low + 256], among, k, doubt, seed)
            a = a + low
            other = own[a] != ids[b]
            a, b = a[other], b[other]
            score = cosines(queries[a], among[b])
            order = np.lexsort((ids[b], -score, a))
            turn = np.arange(len(order)) - np.searchsorted(a[order], a[order])
            best = order[turn < k]
            found.append((a[best], ids[b[best]], score[best]))
        at, vec, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": mine["query"].to_numpy()[at], "query_id": mine["id"].take(pa.array(at)), "vec_id": pa.array(vec, mask=vec == NO_ID), "score": score})

    def visit(queries: DataFrame) -> DataFrame:
        queries = queries.join(blocks, "list").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        pairs = queries.groupBy("list", "block").cogroup(dealt.groupBy("list", "block"))
        return best(pairs.applyInArrow(search, "query long, query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = freeze(visit(asked.select("query", "id", "v", F.col("lists")[0].alias("list"), F.lit(-1.0).alias("least"))), "nearest-lists")
    limits = near.where(F.col("rank") == k).select("query", F.col("score").alias("least"))
    others = asked.join(limits, "query", "left").withColumn("list", F.explode(F.slice("lists", 2, F.size("lists"))))
    others = visit(others.select("query", "id", "v", "list", F.coalesce("least", F.lit(-1.0)).alias("least")))
    return best(near.drop("rank").union(others.drop("rank"))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(vectors, F.col("vec_id") % 50 == 0)
