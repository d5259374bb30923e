"""Find near-duplicate texts: BagMinHash signatures, bands, and exact overlap.

Texts are nodes by the hash of their shingles with counts, so exact copies are one
node from the start. Nodes that agree in a band of their signatures fall into one
loose cluster. Within a cluster the overlaps of shingles are counted exactly, and
texts of the wanted similarity are linked. A class is all texts that links reach.
Large clusters are dealt in blocks, and each pair of blocks is a group of its own.

Defined cases: words are what white space separates; a text of fewer words than a
shingle has one shingle of all its words; NULL, empty and blank texts are alone in
their class; rows with equal ids keep their own text's class; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.arrays import group_sums, mix64, ragged, text_slices
from kiln.llm.bag_minhash import shingles, signatures
from kiln.llm.columns import fresh
from kiln.operators.components import components
from kiln.sources.workspace import freeze

#: What a block of a large cluster holds at most, on average: texts, and bytes of their shingles.
BLOCK_TEXTS, BLOCK_BYTES = 4096, 16 << 20


def sketch(docs: DataFrame, key: str, text: str, words: int = 5, bands: int = 26, rows: int = 5) -> DataFrame:
    """Per row: ``key``, its node (NULL without words), the hashes of its bands, and
    its shingles as sorted 32-bit hashes, a repeated shingle once per occurrence."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                owner, gram, count = shingles(data, offsets, words)
                points = signatures(owner, gram, count, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                mixed = mix64((points * np.arange(1, 2 * rows, 2, dtype=np.uint64)).sum(axis=2) + np.arange(bands, dtype=np.uint64)).view(np.int64)
                bounds = np.searchsorted(owner, np.arange(n + 1))
                node = mix64(group_sums(mix64(gram + (count.astype(np.uint64) << np.uint64(40))), bounds)).view(np.int64)
                turn = ragged(np.zeros(len(count), np.int64), count).astype(np.uint64)
                each = np.sort(np.repeat(owner, count).astype(np.uint64) << np.uint64(32) | mix64(np.repeat(gram, count) + (turn << np.uint64(40))) >> np.uint64(32))
                ends = np.concatenate([[0], np.cumsum(group_sums(count, bounds))]) * 4
                full = bounds[1:] > bounds[:-1]
                blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(each.astype(np.uint32))])
                lists = pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), mixed.reshape(-1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(node, mask=~full), lists, blobs.cast(pa.binary())], names=["key", "node", "bands", "grams"]
                )

    rows_in = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows_in.mapInArrow(describe, f"key {docs.schema[key].dataType.simpleString()}, node long, bands array<long>, grams binary")


def linked(bounds: np.ndarray, grams: np.ndarray, least: float) -> np.ndarray:
    """The group of each text (its first member): texts are linked if they share
    ``least`` of their shingles. Each text is compared once with all texts that no
    group has yet, through an index of these texts' shingles."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    keys, owners = grams[order], owner[order]
    group, waiting = np.full(n, -1), n
    indexed = n
    for first in range(n):
        if group[first] >= 0:
            continue
        group[first], queue = first, [first]
        waiting -= 1
        while queue and waiting:
            if waiting < indexed / 2:
                still = group[owners] < 0
                keys, owners, indexed = keys[still], owners[still], waiting
            text = queue.pop()
            own = grams[bounds[text] : bounds[text + 1]]
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            shared = np.bincount(owners[ragged(low, high - low)], minlength=n)
            found = np.flatnonzero((group < 0) & (shared >= least * (sizes[text] + sizes - shared) - 1e-9) & (shared > 0))
            group[found] = first
            waiting -= len(found)
            queue.extend(found.tolist())
    return group


def near_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8, words: int = 5) -> DataFrame:
    """Per row: ``key``, its ``node`` and ``class_id``, the smallest key of all texts that links reach."""
    sketches = freeze(sketch(docs, key, text, words), "sketches")
    held = sketches.where(F.col("node").isNotNull())
    members = held.select(F.explode("bands").alias("band"), "node")
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    loose = components(members.join(hubs.select("band", "hub"), "band").select("node", "hub"))
    lengths = held.groupBy("node").agg(F.max(F.octet_length("grams")).alias("n_bytes"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES))
    sizes = loose.join(lengths, "node").groupBy("root").agg(blocks.cast("int").alias("blocks"))
    placed = loose.join(sizes, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = held.groupBy("node").agg(F.first("grams").alias("grams")).join(placed, "node")
    # A group holds two blocks (or one), so every two texts of a cluster meet.
    texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "grams"
    )

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        grams = [np.frombuffer(g, np.uint32) for g in table["grams"].to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(g) for g in grams])])
        group = linked(bounds, np.concatenate(grams), least)
        return pa.table({"node": nodes, "first": nodes[group]})

    links = texts.groupBy("root", "i", "j").applyInArrow(link, "node long, first long")
    classes = components(links)
    rows = sketches.select("key", "node").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rows.where("root is not null").groupBy("root").agg(F.min("key").alias("class_id"), F.count("*").alias("members"))
    return rows.join(smallest, "root", "left").select(
        F.col("key").alias(key), "node", F.coalesce("class_id", "key").alias("class_id"), F.coalesce("members", F.lit(1)).cast("long").alias("members")
    )


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Per document: its class, the number of documents in it, and whether it stays."""
    return near_classes(docs.select("doc_id", "text")).select("doc_id", "class_id", "members", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: of each class the row with the smallest key,
    NULL last, and of rows with that key the one with the smallest text hash. Only
    rows that repeat both key and text count as one row."""
    row, turn = fresh(docs, "row", "turn")
    own = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    classes = near_classes(docs.select(own.alias("row"), F.col(text).alias("text")), "row")
    kept = classes.where(F.col("row").eqNullSafe(F.col("class_id"))).select(F.col("row").alias(row)).distinct()
    rows = docs.withColumn(row, own).join(kept, row, "left_semi")
    again = Window.partitionBy(row).orderBy(row)
    return rows.withColumn(turn, F.row_number().over(again)).where(F.col(turn) == 1).select(*docs.columns)
