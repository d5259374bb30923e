"""Ranked lexical search: the best documents for each of a set of query texts.

A document's score is the sum of its impacts over the query's distinct terms. An
impact is a whole number made of the term's rarity and of its frequency in the
document, damped by the document's length. Two passes read the documents:

1. Every text becomes a row of counts of the terms that some query asks for. The
   number of documents, their terms and the documents per term follow from these rows.
2. Blocks of those rows become small indexes. Besides the largest impact of each
   term, an index knows the largest joint impact of pairs of terms, found by
   intersecting their lists. A query's terms are taken from the rarest on. Once the
   remaining terms cannot lift an unseen document among the best, only documents seen
   so far are followed, and those that cannot reach the best any more are dropped.
   What remaining terms can add is the sum of their pairs' joint maxima, which is
   less than the sum of their single maxima wherever the two seldom peak together.

Each task keeps the best documents per query; a last ranking joins those lists. No
document is left out unless its score provably cannot reach the best.

Queries are taken in blocks of a bounded number of letters, each against all documents.

Defined cases: texts that are NULL, empty or without terms match nothing and are not
counted; a query without terms has no results; query rows equal in id and text
count once; equal scores rank by ascending id, a NULL id first; an empty table gives
an empty result; other columns do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.arrays import spans_array, text_slices
from kiln.sources.workspace import freeze

_CODES = np.arange(256)
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
#: Bytes of terms: digits, letters and everything that is not ASCII.
IN_TERM = _UPPER | (_CODES >= 128) | ((_CODES >= ord("0")) & (_CODES <= ord("9"))) | ((_CODES >= ord("a")) & (_CODES <= ord("z")))
LOWER = np.where(_UPPER, _CODES + 32, _CODES).astype(np.uint8)

SCALE, SATURATION, LENGTH_PERCENT = 1_000_000_000, 20, 50
#: Letters of query text that are searched for at a time.
QUERY_LETTERS = 4_000_000
NO_ID = np.iinfo(np.int64).min


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """(all terms of many texts, the text that each is from)."""
    inside = IN_TERM[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    letters = np.cumsum(inside)
    bounds = np.append(letters[starts] - 1, letters[-1] if len(data) else 0)
    return spans_array(LOWER[data[inside]], bounds), np.searchsorted(offsets, starts, "right") - 1


def distinct_terms(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with the distinct terms of each text, as bytes, in place of the text."""
    at, kept = texts.columns.index(text), [c for c in texts.columns if c != text]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(at)):
                terms, owner = split_terms(data, offsets)
                bounds = np.searchsorted(owner, np.arange(len(offsets)))
                lists = pa.array([terms[a:b].unique().to_pylist() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.binary()))
                part = batch.slice(row, len(lists))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], lists], names=[*kept, "terms"])

    return texts.mapInArrow(split, texts.select(*kept).schema.add("terms", T.ArrayType(T.BinaryType())))


def count_terms(docs: DataFrame, doc_id: str, text: str, wanted: pa.Array) -> DataFrame:
    """Per document: its id, its number of terms, and which of the ``wanted`` terms it
    holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                terms, owner = split_terms(data, offsets)
                n = len(offsets) - 1
                found = pc.fill_null(pc.index_in(terms, value_set=wanted), -1).to_numpy().astype(np.int64)
                keys, counts = np.unique((owner * len(wanted) + found)[found >= 0], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(n + 1) * len(wanted)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (keys % max(len(wanted), 1), counts)]
                sizes = pa.array(np.bincount(owner, minlength=n))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), sizes, *lists], names=["doc_id", "size", "terms", "counts"])

    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return ids.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>")


class BlockIndex:
    """Lists of documents and impacts of one block, by term, with their largest
    impacts and the largest joint impacts of the given pairs of terms."""

    def __init__(self, sizes: np.ndarray, held: np.ndarray, terms: np.ndarray, counts: np.ndarray, rarity: np.ndarray, mean: tuple[int, int], pairs: np.ndarray) -> None:
        """``held``: the number of different wanted terms of each document; ``mean``:
        documents and terms of the whole collection."""
        n_docs, n_terms = mean
        damp = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * sizes * n_docs) // max(n_terms, 1)
        doc = np.repeat(np.arange(len(sizes)), held)
        counts = counts.astype(np.int64)
        impact = rarity[terms] * ((SCALE * counts) // (1000 * counts + SATURATION * damp[doc]))
        order = np.argsort(terms, kind="stable")
        self.n, self.docs, self.impacts = len(sizes), doc[order], impact[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(rarity) + 1))
        self.most = np.zeros(len(rarity), np.int64)
        np.maximum.at(self.most, terms, impact)
        self.joint = self._joint_maxima(pairs)

    def list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.bounds[term], self.bounds[term + 1]
        return self.docs[a:b], self.impacts[a:b]

    def _joint_maxima(self, pairs: np.ndarray) -> dict[tuple[int, int], int]:
        """The most that a document can get from each pair; ``pairs`` are sorted."""
        out, first, seen = {}, -1, np.zeros(self.n, np.int64)
        for a, b in pairs.tolist():
            if a != first:
                seen[:] = 0
                docs, impacts = self.list(a)
                seen[docs], first = impacts, a
            docs, impacts = self.list(b)
            both = seen[docs]
            out[a, b] = max(int(self.most[a]), int(self.most[b]), int((both + impacts)[both > 0].max(initial=0)))
        return out

    def best(self, terms: list[int], pairs: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the block that are among its ``k`` best and score
        ``least`` or more. ``terms`` come rarest first; ``pairs`` joins them from the end."""
        n = len(terms)
        rest = [0] * (n + 1)
        for i in range(n - 1, -1, -1):
            rest[i] = int(self.most[terms[i]]) + rest[i + 1]
            if (n - i) % 2 == 0:
                rest[i] = min(rest[i], self.joint[pairs[(n - i) // 2 - 1]] + rest[i + 2])
        total, done = np.zeros(self.n, np.int64), 0
        while done < n and rest[done] >= max(least, 1):
            docs, impacts = self.list(terms[done])
            total[docs] += impacts
            done += 1
            if done % 4 == 0 and self.n > k:
                least = max(least, int(np.partition(total, -k)[-k]))
        found = np.flatnonzero(total >= max(1, least - rest[done]))
        for i in range(done, n):
            docs, impacts = self.list(terms[i])
            if len(docs) and len(found):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, impacts[at], 0)
            found = found[total[found] >= least - rest[i + 1]]
        return found, total[found]


def _search(counted: DataFrame, queries: list[list[int]], rarity: np.ndarray, mean: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query: query, doc_id, score."""
    ordered = [sorted(q, key=lambda t: (-rarity[t], t)) for q in queries]
    paired = [[tuple(sorted(q[i - 2 : i])) for i in range(len(q), 1, -2)] for q in ordered]
    pairs = np.array(sorted({p for q in paired for p in q}), np.int64).reshape(-1, 2)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = ([np.zeros(0, np.int64) for _ in ordered] for _ in range(2))
        for batch in batches:
            own = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy()
            terms, counts = (batch.column(c) for c in ("terms", "counts"))
            block = BlockIndex(
                batch.column("size").to_numpy(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(), counts.flatten().to_numpy(), rarity, mean, pairs
            )
            for q, query in enumerate(ordered):
                least = int(scores[q][k - 1]) if len(scores[q]) >= k else 0
                docs, found = block.best(query, paired[q], k, least)
                if len(docs):
                    i, s = np.concatenate([ids[q], own[docs]]), np.concatenate([scores[q], found])
                    best = np.lexsort((i, -s))[:k]
                    ids[q], scores[q] = i[best], s[best]
        query = np.repeat(np.arange(len(ordered)), [len(i) for i in ids])
        all_ids = np.concatenate([np.zeros(0, np.int64), *ids])
        named = pa.array(all_ids, mask=all_ids == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(query), named, pa.array(np.concatenate([np.zeros(0, np.int64), *scores]))], names=["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each query text: item_id, rank (from 1), doc_id
    and score, all scores above 0."""
    asked = items.select(F.col(item_id).alias("item_id"), F.col(query).alias("text")).distinct()
    letters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + letters // QUERY_LETTERS
    results = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        # A block of queries, bounded by its letters: its distinct terms go to every task.
        named = distinct_terms(part, "text").toArrow()
        lists = named["terms"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        bounds, codes = lists.offsets.to_numpy(), coded.indices.to_numpy()
        queries = [codes[a:b].tolist() for a, b in zip(bounds - bounds[0], bounds[1:] - bounds[0])]
        counted = freeze(count_terms(docs, doc_id, text, coded.dictionary), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        holders = np.zeros(len(coded.dictionary), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        rarity = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        found = _search(counted, queries, rarity, (n_docs, n_terms), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame(pa.table({"query": np.arange(len(queries)), "item_id": named["item_id"]}))
        results.append(ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)
