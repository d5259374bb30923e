"""Document quality from a linear-chain conditional random field over lines.

Every line of a text gets the probability of being good from its own shape and
that of its neighbours, and from the labels of the lines around it. The
line probabilities, weighted by line length, give the document's score. The
model is fitted on a bounded sample of labelled documents (``max_rows`` of
them, the smallest hashes of the text) and then scores whole texts.

Defined cases: a NULL or empty text has one empty line and gets the score the
model gives to such a line; repeated rows get equal scores; an empty table
gives an empty result; columns other than the text do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.arrays import SpanHasher, group_sums, text_slices
from kiln.llm.columns import fresh

OWN_FEATURES = 11


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bounds of all lines, first line of each text): texts are cut after each LF."""
    n = len(data)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([offsets[:-1], breaks[~np.isin(breaks, offsets)]])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks[~np.isin(breaks, offsets)], "right") - 1])
    order = np.lexsort((starts, owner))
    first = np.searchsorted(owner[order], np.arange(len(offsets)))
    return np.append(starts[order], n), first


def _byte_kinds() -> np.ndarray:
    """For each byte value, a one in the field of its kind; a word of 64 bits
    holds two 32-bit fields, so that one running sum counts two kinds."""
    value = np.arange(256)
    upper, lower = (value >= 65) & (value <= 90), (value >= 97) & (value <= 122)
    digit, high = (value >= 48) & (value <= 57), value >= 128
    stop = np.isin(value, list(b".,';:?"))
    space = (value == 32) | ((value >= 9) & (value <= 13))
    other = ~(space | upper | lower | digit | high | stop)
    pairs = ((upper, lower), (digit, high), (stop, other))
    return np.stack([a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64) for a, b in pairs])


KINDS = _byte_kinds()
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def line_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Shares of character kinds and of repeated words in each line."""
    length = np.maximum(np.diff(bounds), 1).astype(np.float64)
    shares = []
    for kinds in KINDS:
        sums = group_sums(kinds[data], bounds)
        shares += [(sums >> np.uint64(32)) / length, (sums & np.uint64(0xFFFFFFFF)) / length]
    upper, lower, digit, high, stop, other = shares
    space = np.concatenate([[True], SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = np.searchsorted(starts, bounds)
    n_words = np.maximum(np.diff(words), 1)
    hashes = SpanHasher(data).spans(starts, ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    line = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(words))
    keys = np.sort((hashes >> np.uint64(24)) | line << np.uint64(40))
    again = np.zeros(len(hashes), bool)
    again[1:] = keys[1:] == keys[:-1]
    return np.stack(
        [
            np.log1p(length) / 8, upper, lower, digit, high, stop, other, np.minimum(other * 10, 1),
            group_sums(same, words) / n_words, group_sums(again, words) / n_words, np.minimum(length / n_words, 40) / 10,
        ],
        axis=1,
    )


def observations(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line with those of its neighbours, first lines, line lengths)."""
    bounds, first = line_bounds(data, offsets)
    own = line_features(data, bounds)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), first, np.maximum(np.diff(bounds), 1)


def _forward(emit: np.ndarray, links: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Normalised forward messages of all chains at once: products of 2x2
    matrices doubled in span until the longest chain is covered."""
    steps = (links[:, :, None] * emit.T[None]).reshape(4, -1)
    heads = first[:-1]
    steps[:, heads] = np.tile(emit[heads].T, (2, 1))  # a chain's first line forgets what lies before
    span, longest = 1, int(np.diff(first).max(initial=1))
    while span < longest:
        (a, b, c, d), (p, q, r, s) = steps[:, :-span], steps[:, span:]
        joined = np.stack([a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s])
        steps = np.concatenate([steps[:, :span], joined / joined.max(axis=0)], axis=1)
        span *= 2
    return (steps[:2] / (steps[0] + steps[1])).T


def marginals(scores: np.ndarray, links: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(probability that each line is good, forward, backward messages)."""
    scores = np.clip(scores, -30, 30)
    emit = np.stack([np.exp(-scores / 2), np.exp(scores / 2)], axis=1)
    ahead = _forward(emit, links, first)
    back = _forward(emit[::-1], links.T, (first[-1] - first)[::-1])[::-1]
    both = ahead * back / emit
    return both[:, 1] / both.sum(axis=1), ahead, back


@dataclass(frozen=True)
class LineField:
    """A fitted field: line weights, label transitions, and the map from the
    length-weighted mean probability to a document's score."""

    weights: np.ndarray
    links: np.ndarray
    slope: float
    shift: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        x, first, length = observations(data, offsets)
        good, _, _ = marginals(x @ self.weights, np.exp(self.links), first)
        mean = group_sums(good * length, first) / group_sums(length, first)
        return 1 / (1 + np.exp(-(self.slope * (mean - 0.5) + self.shift)))


def fit_field(texts: pa.Array, labels: np.ndarray, rounds: int = 120, rate: float = 0.2) -> LineField:
    """Fit by gradient ascent on the field's log-likelihood; each line of a
    labelled text carries the text's label. One class only, or no texts,
    gives a constant score."""
    wide = 3 * OWN_FEATURES + 1
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LineField(np.zeros(wide), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    parts = [observations(data, offsets) for _, data, offsets in text_slices(texts)]
    x, length = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    chain = np.repeat(np.arange(len(labels)), np.diff(first))
    y = labels[chain].astype(np.float64)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    inner = np.setdiff1d(np.arange(1, len(x)), first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[inner - 1].astype(int), y[inner].astype(int)), 1)
    theta, links = np.zeros(wide), np.zeros((2, 2))
    m, v = np.zeros(wide + 4), np.zeros(wide + 4)
    for step in range(1, rounds + 1):
        scores = x @ theta
        good, ahead, back = marginals(scores, np.exp(links), first)
        pair = ahead[inner - 1][:, :, None] * np.exp(links)[None] * back[inner][:, None, :]
        pair /= pair.sum(axis=(1, 2), keepdims=True)
        grad = np.concatenate(
            [x.T @ ((y - good) * weight) / len(x) - 1e-4 * theta, ((seen - pair.sum(axis=0)) / len(x) - 1e-2 * links).ravel()]
        )
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        theta, links = theta + move[:wide], links + move[wide:].reshape(2, 2)
    good, _, _ = marginals(x @ theta, np.exp(links), first)
    mean = group_sums(good * length, first) / group_sums(length, first) - 0.5
    slope, shift = 4.0, 0.0
    for _ in range(300):
        gap = labels - 1 / (1 + np.exp(-(slope * mean + shift)))
        slope, shift = slope + 2 * float((gap * mean).mean()) - 1e-3 * (slope - 4), shift + 0.5 * float(gap.mean())
    return LineField(theta, links, slope, shift)


def fit_sample(texts: DataFrame, known: DataFrame, text: str = "text", max_rows: int = 3000, max_chars: int = 20_000_000) -> LineField:
    """Fit on distinct labelled texts, those with the smallest hashes: of each of the
    two labels at most half of ``max_rows`` texts and half of ``max_chars``
    characters. The text that goes beyond these characters gives its beginning, and
    later ones are left out. ``known`` has the label ``y``, the hash ``h`` and the length
    ``n`` of each labelled text. The sample is chosen from it alone; only then are the
    few chosen texts looked up in ``texts``."""
    turn = Window.partitionBy("y").orderBy("h")
    known = known.where("y IS NOT NULL AND h IS NOT NULL AND n IS NOT NULL")
    first = known.select("y", "h", "n").distinct().withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= max_rows // 2)
    before = F.coalesce(F.sum("n").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = first.select("y", "h", (max_chars // 2 - before).alias("room")).where("room > 0")
    rows = texts.select(F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    # At most ``max_rows`` rows of three numbers.
    sample = rows.join(F.broadcast(chosen), "h").select("y", "h", F.left("t", F.col("room").cast("int")).alias("t")).dropDuplicates(["y", "h"])
    sample = sample.toArrow().sort_by([("h", "ascending"), ("y", "ascending")])
    return fit_field(sample["t"].combine_chunks(), sample["y"].to_numpy())


def _known(docs: DataFrame, text: str, *columns: str | Column) -> DataFrame:
    return docs.where(F.col(text).isNotNull()).select(*columns, F.xxhash64(text).alias("h"), F.length(text).alias("n"))


def train_quality(labelled: DataFrame, text: str = "text", label: str = "label", **limits: int) -> LineField:
    """Fit on a table of texts with their labels (see ``fit_sample``). Rows without a
    label or text are no examples."""
    labelled = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    return fit_sample(labelled, _known(labelled, text, F.col(label).cast("int").alias("y")), text, **limits)


def score_quality(docs: DataFrame, field: LineField, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in column ``into`` (which
    replaces a column of that name)."""
    docs = docs.drop(into) if into != text else docs
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [field.score(data, offsets) for _, data, offsets in text_slices(batch.column(at))]
            values = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=[*batch.schema.names, into])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))


def _learnt(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fitted on the documents that have a label; their texts take no part in the join."""
    known = _known(docs, "text", "doc_id").join(labels.select("doc_id", F.col("quality").cast("int").alias("y")), "doc_id")
    return fit_sample(docs, known)


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: score and prediction, learnt from the labelled
    documents outside the held-out third (crc32 of the id, modulo 3, is 1)."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_quality(docs.select("doc_id", "text"), _learnt(docs.where(~held), labels))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents scored ``least`` or more, with their own columns."""
    (into,) = fresh(docs, "quality_score")
    return score_quality(docs, _learnt(docs, labels), into=into).where(F.col(into) >= least).select(*docs.columns)
