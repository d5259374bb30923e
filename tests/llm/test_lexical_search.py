"""Ranked search against scoring every document by the same formula. Texts are made up."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from kiln.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k):
    bags = [(i, collections.Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_terms = len(bags), sum(b.total() for _, b in bags)
    holders = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            damp = 50 + 50 * bag.total() * n_docs // n_terms
            rarity = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in bag}
            score = sum(rarity[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * damp)) for t in set(terms(text)) if t in bag)
            if score:
                scores.append((-score, i is not None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("letters", [lexical_search.QUERY_LETTERS, 300])
def test_ranking_equals_that_of_a_full_scan(spark, monkeypatch, letters):
    monkeypatch.setattr(lexical_search, "QUERY_LETTERS", letters)
    r = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Été", "漢字", "x9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    say = lambda n: " ".join(w.upper() if r.random() < 0.2 else w for w in r.choices(words, weights, k=n)) + r.choice([".", "!", "_", "\n"])
    docs = [(i, say(r.randrange(1, 60))) for i in range(700)]
    docs += [(800 + i, docs[i % 3][1]) for i in range(60)] + [(None, docs[5][1]), (900, None), (901, ""), (902, " .,- "), (903, say(30_000))]
    items = [(i, say(r.randrange(1, 25))) for i in range(30)] + [(3, docs[0][1]), (50, None), (51, "?"), (52, "unheard"), (53, "w0"), (53, "w0")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, size int, terms int").repartition(3)
        asked = spark.createDataFrame(items, "item_id long, text string")
        for k in (50, 3):
            got = lexical_search.ranked_search(table, asked, k).collect()
            assert sorted(map(tuple, got), key=str) == plain_ranking(docs, items, k)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_tables_rank_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_search(docs, items).count() == 0
    assert lexical_search.ranked_search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
