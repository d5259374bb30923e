"""Remove long passages that occurred before, anywhere in the collection.

A byte goes if it lies in a string of ``width`` bytes that also starts earlier: in
a document with a smaller id, or before in the same document. All strings count as
they stand in the input.

The suffixes of all texts are never in one place. In every string of ``width``
bytes the q-gram with the smallest hash is its anchor, so equal strings have equal
anchors. Suffixes whose anchor occurs once are done. The others meet by anchor,
with the bytes around it, and are sorted there by bucket-pointer refinement:
suffixes start in buckets of equal short q-grams, and a bucket is split by sorting
on the buckets of later offsets; the finer buckets serve the next step at once.
Strings left in one bucket are equal, and all but the earliest are repeats.

Texts are dealt in chunks and anchors in buckets, both of bounded size whatever the
table's size. Equal surroundings leave a chunk only once, so a passage that many
documents share sends a row per chunk, not per document. At the edges of such a
passage the surroundings differ in every document. An anchor that occurs too often
for one sort is therefore split: each string around it goes by its own hash, once
per chunk, to any bucket.

Defined cases: a NULL text is empty; a NULL id comes before all others; rows with
equal ids are documents of their own, in the order of their texts, and are numbered
in that order first, so that they spread over all chunks; texts shorter
than ``width`` stay whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.arrays import SLICE_BYTES, SpanHasher, ragged, run_hashes, text_buffers
from kiln.sources.workspace import freeze

GRAM = 40
PLACE_BITS = np.uint64(24)
CHUNK_BYTES = 12 << 20
#: The bytes around one anchor, over all chunks, that are sorted in one place at most.
ANCHOR_BYTES = SLICE_BYTES


def window_slices(offsets: np.ndarray, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first byte, last byte, text numbers, text starts) of slices in which each
    window of ``width`` bytes of a text lies exactly once."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1, row + 1)
        first, last = int(offsets[row]), int(offsets[end])
        if last - first <= SLICE_BYTES:
            yield first, last, np.arange(row, end), offsets[row:end]
        else:
            for at in range(first, max(last - width + 1, first + 1), SLICE_BYTES):
                yield at, min(last, at + SLICE_BYTES + width - 1), np.array([row]), np.array([at])
        row = end


def anchors(data: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, hash of the anchor) of each run of windows that
    share an anchor; ``texts`` are the starts of the texts in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return none, none, none.astype(np.uint64)
    hashes = SpanHasher(data).windows(GRAM)
    span, reach = width - GRAM + 1, 1
    least = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
    place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    # Windows that reach into the next text are no strings of any text.
    ends = np.append(texts[1:], len(data))
    tails = np.maximum(ends - width + 1, texts)
    new[texts[texts < len(new)]] = True
    new[tails[tails < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(place)) - 1
    inside = first + width <= ends[np.searchsorted(texts, first, "right") - 1]
    first, last = first[inside], last[inside]
    return first, last, hashes[place[first]]


def refine(data: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the bucket of the ``depth`` bytes from there: positions
    with equal strings share a bucket. ``data`` is followed by zeros."""
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    start = 4
    grams = sum(padded[k : len(data) + k].astype(np.uint64) << np.uint64(8 * k) for k in range(start))
    bucket = np.zeros(len(data) + depth, np.int64)
    bucket[: len(data)] = np.unique(grams, return_inverse=True)[1]
    open_places = np.arange(len(data))
    known = start
    while known < depth and len(open_places):
        step = min(known, depth - known)
        keys = bucket[open_places] << 32 | bucket[open_places + step]
        order = np.argsort(keys)
        places, keys = open_places[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(keys)))
        top = int(bucket.max()) + 1
        if top + len(heads) >= 1 << 31:
            bucket = np.unique(bucket, return_inverse=True)[1]
            top = int(bucket.max()) + 1
        bucket[places] = np.repeat(top + np.arange(len(heads)), sizes)
        open_places = places[np.repeat(sizes > 1, sizes)]
        known += step
    return bucket[: len(data)]


def first_of(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Whether each item is the first of its key by ``order`` (most significant first)."""
    rank = np.lexsort((*order[::-1], keys))
    first = np.ones(len(keys), bool)
    first[rank[1:]] = keys[rank][1:] != keys[rank][:-1]
    return first


class Chunk:
    """The texts of one chunk in document order."""

    def __init__(self, table: pa.Table) -> None:
        table = table.combine_chunks().sort_by("place") if table.num_rows else table
        self.ids = table["id"]
        self.keys = table["place"].to_numpy()
        self.data, self.offsets = text_buffers(table["text"])

    def runs(self, width: int) -> tuple[np.ndarray, ...]:
        """All anchor runs of the chunk: (text, start, end of the bytes, hash)."""
        parts = []
        for low, high, numbers, starts in window_slices(self.offsets, width):
            first, last, hashes = anchors(self.data[low:high], starts - low, width)
            text = numbers[np.searchsorted(starts - low, first, "right") - 1]
            parts.append((text, first + low, last + low + width, hashes))
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def joined_windows(owner: np.ndarray, offset: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first window, end of the last) of each run of windows that
    follow each other in one owner."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)
    lows = np.flatnonzero(new)
    return lows, offset[np.append(lows[1:], len(owner))[: len(lows)] - 1] + width


def lone_windows(chunk: Chunk, text: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of some runs of a chunk, each on its own: the repeated ones as
    (text, start, end), and of the others the hashes and (hash, id, text, start)."""
    run = np.repeat(np.arange(len(text)), end - start - width + 1)
    at, hashes = ragged(start, end - start - width + 1), np.zeros(len(run), np.uint64)
    for low, high, _, _ in window_slices(chunk.offsets, width):
        a, b = np.searchsorted(at, [low, high - width + 1])
        if a < b:
            hashes[a:b] = SpanHasher(chunk.data[low:high]).spans(at[a:b] - low, at[a:b] - low + width)
    first, owner = first_of(hashes, at), text[run]
    inner = at - chunk.offsets[owner]
    lows, ends = joined_windows(owner[~first], inner[~first], width)
    again = np.stack([owner[~first][lows], inner[~first][lows], ends], axis=1).astype(np.int64)
    hashes, owner, inner = hashes[first], owner[first], inner[first]
    return again, hashes, np.stack([hashes.view(np.int64), chunk.keys[owner], owner, inner], axis=1)


def repeated_spans(meta: np.ndarray, data: np.ndarray, width: int) -> np.ndarray:
    """Of runs (id, chunk, text, start in text, bytes, anchor) with their bytes one
    after another, the repeated strings as (chunk, text, start, end)."""
    key, chunk, text, start, size, anchor = meta.T
    begins = np.cumsum(size) - size
    whole = run_hashes(data, np.append(begins, len(data)))
    first = first_of(whole, key, text, start)
    spans = [np.stack([chunk, text, start, start + size], axis=1)[~first]]
    # Different surroundings of one anchor may still share strings.
    _, group, members = np.unique(anchor[first], return_inverse=True, return_counts=True)
    left = np.flatnonzero(first)[members[group] > 1]
    if len(left):
        # The suffixes are sorted in parts of bounded size that hold whole anchors.
        left = left[np.argsort(anchor[left], kind="stable")]
        heads = np.flatnonzero(np.diff(anchor[left], prepend=anchor[left][0] + 1))
        part = (np.cumsum(size[left]) - size[left])[heads] // SLICE_BYTES
        cuts = np.append(heads[np.flatnonzero(np.diff(part, prepend=-1))], len(left))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = left[a:b]
            joined = data[ragged(begins[own], size[own])]
            bucket = refine(joined, width)
            windows = size[own] - width + 1
            at = np.cumsum(size[own]) - size[own]
            places, run = ragged(at, windows), np.repeat(own, windows)
            offset = places - np.repeat(at, windows) + start[run]
            again = ~first_of(bucket[places], key[run], text[run], offset)
            run, offset = run[again], offset[again]
            lows, ends = joined_windows(run, offset, width)
            spans.append(np.stack([chunk[run[lows]], text[run[lows]], offset[lows], ends], axis=1))
    return np.concatenate(spans)


def in_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, a number that differs for all rows and grows with id
    and text: the id itself or, if ids repeat, a number from a distributed sort."""
    placed = rows.withColumn("place", F.coalesce("id", F.lit(-(1 << 63))))
    if placed.groupBy("place").count().where("count > 1").isEmpty():
        return placed
    ranges = rows.repartitionByRange("id", F.substring("text", 1, 200)).sortWithinPartitions("id", "text")
    return freeze(ranges.withColumn("place", F.monotonically_increasing_id()), "ordered-texts")


def find_repeats(docs: DataFrame, doc_id: str, text: str, width: int) -> tuple[DataFrame, DataFrame]:
    """(the texts in chunks, the repeated spans of each chunk)."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = buckets = size // CHUNK_BYTES + 1
    rows = in_order(rows).withColumn("chunk", F.pmod(F.xxhash64("place"), F.lit(chunks)).cast("int"))
    often = ANCHOR_BYTES // (2 * width - GRAM)

    def by_bucket(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (hashes >> np.uint64(16)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        for i in np.flatnonzero(np.diff(ends)).tolist():
            yield i, order[ends[i] : ends[i + 1]]

    def list_anchors(table: pa.Table) -> pa.Table:
        hashes, counts = np.unique(Chunk(table).runs(width)[3], return_counts=True)
        out = [(i, table["chunk"][0].as_py(), hashes[at].tobytes(), counts[at].astype(np.int32).tobytes()) for i, at in by_bucket(hashes)]
        kinds = {"bucket": pa.int32(), "chunk": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}
        return pa.table({name: pa.array([x[k] for x in out], kind) for k, (name, kind) in enumerate(kinds.items())})

    def shared_anchors(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        values, inverse, chunks_with = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        total = np.bincount(inverse, np.concatenate([np.frombuffer(x, np.int32) for x in table["counts"].to_pylist()]), len(values))
        parts = {"shared": values[chunks_with > 1], "common": values[total > often]}
        return pa.table({"chunk": table["chunk"]} | {k: pa.array([np.intersect1d(x, v, assume_unique=True).tobytes() for x in lists], pa.binary()) for k, v in parts.items()})

    def surroundings(table: pa.Table, shared: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if table.num_rows:
            chunk, number = Chunk(table), table["chunk"][0].as_py()
            text, start, end, anchor = chunk.runs(width)
            values, inverse, counts = np.unique(anchor, return_inverse=True, return_counts=True)
            elsewhere, common = (np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in shared[c].to_pylist()]]) for c in ("shared", "common"))
            chosen = ((counts > 1) | np.isin(values, elsewhere))[inverse]
            text, start, end, anchor = (x[chosen] for x in (text, start, end, anchor))
            whole = np.zeros(len(text), np.uint64)
            for low, high, numbers, _ in window_slices(chunk.offsets, width):
                a, b = np.searchsorted(start, [low, high - width + 1])
                whole[a:b] = SpanHasher(chunk.data[low:high]).spans(start[a:b] - low, end[a:b] - low)
            first = first_of(whole, text, start)
            inner = start - chunk.offsets[text]
            again = np.stack([text, inner, inner + end - start], axis=1)[~first].astype(np.int64)
            if len(again):
                out.append((number % buckets, number, again.tobytes(), None, None))
            text, start, end, anchor, inner = (x[first] for x in (text, start, end, anchor, inner))
            split = np.isin(anchor, common)
            if split.any():
                again, hashes, windows = lone_windows(chunk, text[split], start[split], end[split], width)
                out.append((number % buckets, number, again.tobytes(), None, None))
                out += [(i, number, None, None, windows[at].tobytes()) for i, at in by_bucket(hashes)]
                text, start, end, anchor, inner = (x[~split] for x in (text, start, end, anchor, inner))
            meta = np.stack([chunk.keys[text], np.full(len(text), number), text, inner, end - start, anchor.view(np.int64)], axis=1)
            for i, at in by_bucket(anchor):
                out.append((i, None, meta[at].tobytes(), chunk.data[ragged(start[at], (end - start)[at])].tobytes(), None))
        columns = list(zip(*out)) or [[]] * 5
        kinds = {"bucket": pa.int32(), "chunk": pa.int32(), "meta": pa.binary(), "data": pa.binary(), "windows": pa.binary()}
        return pa.table({name: pa.array(list(c), kind) for (name, kind), c in zip(kinds.items(), columns)})

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [(r["chunk"], r["meta"]) for r in rows if r["data"] is None and r["meta"] is not None]
        held = [r for r in rows if r["data"] is not None]
        lone = [(r["chunk"], np.frombuffer(r["windows"], np.int64).reshape(-1, 4)) for r in rows if r["windows"] is not None]
        if lone:
            hashes, key, _, _ = np.concatenate([w for _, w in lone]).T
            again = np.split(~first_of(hashes, key), np.cumsum([len(w) for _, w in lone])[:-1])
            for (number, w), gone in zip(lone, again):
                text, low = w[gone, 2:].T
                out.append((number, np.stack([text, low, low + width], axis=1).tobytes()))
        if held:
            meta = np.concatenate([np.frombuffer(r["meta"], np.int64).reshape(-1, 6) for r in held])
            spans = repeated_spans(meta, np.concatenate([np.frombuffer(r["data"], np.uint8) for r in held]), width)
            spans = spans[np.argsort(spans[:, 0], kind="stable")]
            heads = np.flatnonzero(np.diff(spans[:, 0], prepend=-1))
            out += [(int(part[0, 0]), part[:, 1:].tobytes()) for part in np.split(spans, heads[1:]) if len(part)]
        return pa.table({"chunk": pa.array([x[0] for x in out], pa.int32()), "spans": pa.array([x[1] for x in out], pa.binary())})

    listed = rows.groupBy("chunk").applyInArrow(list_anchors, "bucket int, chunk int, hashes binary, counts binary")
    shared = listed.groupBy("bucket").applyInArrow(shared_anchors, "chunk int, shared binary, common binary")
    around = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(surroundings, "bucket int, chunk int, meta binary, data binary, windows binary")
    return rows, around.groupBy("bucket").applyInArrow(compare, "chunk int, spans binary")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 100, with_text: bool = True) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` of the bytes that stay and, if ``with_text``, these bytes
    as ``kept`` (binary, since a cut may fall within a character)."""
    rows, spans = find_repeats(docs, doc_id, text, width)

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        n, total = len(chunk.offsets) - 1, len(chunk.data)
        edges = np.zeros(total + 1, np.int32)
        for blob in repeats["spans"].to_pylist():
            text, low, high = np.frombuffer(blob, np.int64).reshape(-1, 3).T
            np.add.at(edges, chunk.offsets[text] + low, 1)
            np.add.at(edges, chunk.offsets[text] + high, -1)
        gone = np.cumsum(edges[:-1], dtype=np.int32) > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        heads = chunk.offsets[:-1][chunk.offsets[:-1] < total]
        starts[heads] = gone[heads]
        sums = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[chunk.offsets])
        kept = [chunk.data[a:b][~gone[a:b]].tobytes() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:])]
        out = {"doc_id": chunk.ids, "n_bytes": np.diff(chunk.offsets), "n_removed": sums(gone), "n_spans": sums(starts), "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        return pa.table(out | ({"kept": pa.array(kept, pa.binary())} if with_text else {})) if n else pa.table(out).slice(0, 0)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return rows.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(cut, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document, what goes as repeated text and a digest of what stays."""
    return remove_repeats(docs, with_text=False)
