"""Operators on documents against plain versions of the same rules. All texts,
credentials among them, are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest

from kiln.llm import mixing, near_texts, quality, repeated_text, secrets, sentence_pieces, token_files
from kiln.llm.huffman import Codebook, code_lengths

WORDS = "river stone light cloud winter garden silver morning bridge shadow market window letter engine forest".split()


def prose(random_, n):
    return " ".join(random_.choice(WORDS) + random_.choice(["", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    r = random.Random(5)
    base = [prose(r, 80) for _ in range(4)]
    rows = [(i, prose(r, r.randrange(1, 60)), f"s{i % 4}") for i in range(40)]
    rows += [(100 + i, base[i % 4] + " " + prose(r, i % 7), "s0") for i in range(24)]
    rows += [(200, None, "s1"), (201, "", None), (202, " \t\n ", None), (203, "ab" * 3000, "s2"), (204, "é漢😀 " * 300, None)]
    return rows + [(205, base[0], "s3"), (205, base[0], "s3"), (206, "\n  two  words\n", "s1")]


def test_mix_meets_targets_and_takes_real_words(docs, odd_rows):
    table = docs(odd_rows)
    got = mixing.mixture_shares(table).collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, size(t)) for i, t, _ in odd_rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    taken, target, sizes = collections.Counter(), {}, collections.Counter()
    source = {i: s for i, _, s in odd_rows}
    for r in got:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        sizes[source[r.doc_id]] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    want, open_ = {}, set(order)
    left = 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            want[s] = 2 * sizes[s] if full else level * weight[s]
        left -= sum(want[s] for s in full)
        open_ -= full or open_
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    assert sorted(got) == sorted(mixing.mixture_shares(table).collect())
    texts = {}
    for i, t, _ in odd_rows:
        texts.setdefault(i, t)
    pieces = mixing.mixed_texts(table)
    assert pieces.columns == table.columns
    rows = pieces.collect()
    assert all(r.text in texts[r.doc_id] for r in rows) and sum(size(r.text) for r in rows) == sum(taken.values())


def test_shards_draw_their_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_CHUNK", 500)
    want = {"a": 6000, "b": 3000, "c": 999, "d": 1}
    got = mixing.draw_sources(spark.createDataFrame(list(want.items()), "src string, slots long"), 3).collect()
    assert sorted(r.at for r in got) == list(range(10_000))
    assert sorted((r.src, r.nth) for r in got) == [(s, i) for s in want for i in range(want[s])]
    # Counts per shard scatter as independent draws do, around the source's share.
    shards = np.bincount([r.at // 100 for r in got if r.src == "a"])[:90]
    assert abs(shards.mean() - 60) < 2 and 3.5 < shards.std() < 6.5


def test_a_mix_keeps_the_columns_of_the_caller(spark, odd_rows):
    names = ["shard", "slot", "words_before", "piece_text", "src", "o_src", "doc", "size", "at"]
    rows = [(i, text, source, *[f"{n}{i}" for n in names]) for i, text, source in odd_rows]
    table = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    got = mixing.mixed_texts(table)
    assert got.columns == table.columns
    assert all(tuple(r)[3:] == tuple(f"{n}{r.doc_id}" for n in names) for r in got.collect())


def without_repeats(rows):
    """What a plain search over ``rows`` in document order removes, per row."""
    seen, want = set(), []
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want.append((i, len(raw), sum(gone), len(re.findall(b"\x01+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return want


def test_repeated_strings_go_as_in_a_plain_search(docs, odd_rows):
    rows = [r for r in odd_rows if r[0] != 205] + [(205, odd_rows[40][1][:150] + "!", "s3"), (300, "x" * 260, "s0")]
    got = repeated_text.repeated_passages(docs(rows)).collect()
    assert sorted(map(tuple, got)) == without_repeats(rows)


@pytest.mark.parametrize("named", [True, False])
def test_a_passage_in_many_documents_is_never_sorted_in_one_place(docs, monkeypatch, named):
    r = random.Random(9)
    passage, sort = prose(r, 40), repeated_text.repeated_spans
    rows = [(i if named or i % 3 == 0 else None, f"{prose(r, 12)} {passage} {prose(r, r.randrange(20))}", "s") for i in range(300)]
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "ANCHOR_BYTES", 6_000, raising=False)

    def bounded(meta, data, width):
        _, group = np.unique(meta[:, 5], return_inverse=True)
        assert np.bincount(group, meta[:, 4]).max() <= 6_000
        return sort(meta, data, width)

    def even(table):
        assert table.num_rows <= 100
        return chunk(table)

    chunk = repeated_text.Chunk
    monkeypatch.setattr(repeated_text, "repeated_spans", bounded)
    monkeypatch.setattr(repeated_text, "Chunk", even)
    got = map(tuple, repeated_text.repeated_passages(docs(rows)).collect())
    assert sorted(got, key=str) == sorted(without_repeats(rows), key=str)


def test_buckets_are_those_of_equal_strings():
    data = np.frombuffer(("abcab" * 30 + "xyz" + "abcab" * 30).encode(), np.uint8)
    bucket, raw = repeated_text.refine(data, 25), data.tobytes() + bytes(25)
    strings = [raw[i : i + 25] for i in range(len(data))]
    assert len({*zip(strings, bucket.tolist())}) == len({*strings}) == len({*bucket.tolist()})


def test_near_copies_share_a_class(docs, odd_rows):
    def bag(text):
        words = (text or "").split()
        return collections.Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None

    bags = [(i, bag(t)) for i, t, _ in odd_rows]
    root = list(range(len(bags)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for x, (_, a) in enumerate(bags):
        for y, (_, b) in enumerate(bags[:x]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                root[max(top(x), top(y))] = min(top(x), top(y))
    lowest = collections.defaultdict(lambda: 10**9)
    for x, (i, _) in enumerate(bags):
        lowest[top(x)] = min(lowest[top(x)], i)
    got = near_texts.near_duplicate_texts(docs(odd_rows)).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == sorted((i, lowest[top(x)]) for x, (i, _) in enumerate(bags))
    kept = [r.doc_id for r in near_texts.without_near_copies(docs(odd_rows)).collect()]
    assert sorted(kept) == sorted(set(lowest[top(x)] for x in range(len(bags))))


def test_only_copies_go_whatever_their_ids(docs):
    r = random.Random(8)
    a, b, c, d, e = (prose(r, 60) for _ in range(5))
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (None, None, "s"), (None, "", "s"), (1, c, "s"), (1, d, "s"), (2, d, "s"), (2, e, "s"), (3, a, "s"), (4, "", "s"), (4, "", "s")]
    kept = [(x.doc_id, x.text) for x in near_texts.without_near_copies(docs(rows)).collect()]
    want = [(3, a), (None, b), (None, None), (None, ""), (1, c), (1, d), (2, e), (4, "")]
    assert sorted(kept, key=str) == sorted(want, key=str)


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def test_secrets_match_plain_patterns_and_owners_decide(docs):
    live, copied = "Zx9-" + "q7Tr2Lm8Wc4" * 2, "Example-0123456789abcdEFGH"
    rows = [
        (1, f'API_KEY = "abc123def" and é secret: x, password=token:abcdef12', "a"), (2, "AKIA" + "B2C3" * 5 + " 😀 " + "0af9" * 7, "a"),
        (3, f"use {live} here", "a"), (4, f"see {copied}", "a"), (5, f"see {copied}", "b"), (6, f"see {copied} too", "c"), (7, None, None), (8, "", "a"),
        (8, "", "a"), (9, "plain words only", "b"),
    ]
    want = {}
    for i, text, _ in rows:
        spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 24]
        want[i] = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
    got = secrets.secret_spans(docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.base_sha256 == hashlib.sha256(want[r.doc_id].encode()).hexdigest()
        assert r.spans == (want[r.doc_id] or (f"owned:4:{4 + len(live)}" if r.doc_id == 3 else ""))
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs(rows)).collect()}
    assert masked[3] == "use [SECRET] here" and masked[4] == rows[3][1] and masked[9] == rows[9][1] and masked[7] is None
    assert masked[1].startswith('[SECRET]" and é secret: x, ')


def test_a_text_full_of_secrets_takes_time_in_step_with_them(spark):
    r = random.Random(11)
    hexes = ["".join(r.choice("0123456789abcdef") for _ in range(32)) for _ in range(40_000)]
    text = "é ".join(hexes)
    table = spark.createDataFrame([(1, text, "a", "x", "y")], "doc_id long, text string, source string, s_hash string, secret_spans string")
    began = time.perf_counter()
    got = secrets.secret_spans(table).first()
    masked = secrets.mask_secrets(table).first()
    assert time.perf_counter() - began < 60
    want = ",".join(f"hex:{34 * i}:{34 * i + 32}" for i in range(len(hexes)))
    assert got.n_hex == len(hexes) and got.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert masked.text == "é ".join(["[SECRET]"] * len(hexes)) and masked.s_hash == "x" and masked.secret_spans == "y"


def test_quality_learns_from_lines_of_labelled_texts(spark, docs):
    r = random.Random(3)
    good = lambda: "\n".join(prose(r, 12) for _ in range(r.randrange(1, 6)))
    bad = lambda: "\n".join(" ".join([r.choice(WORDS).upper() + "!!"] * 9) for _ in range(r.randrange(1, 6)))
    rows = [(i, good() if i % 3 else bad(), "a") for i in range(240)] + [(900, None, "a"), (901, "", "a"), (902, "one long line " * 4000, "a")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(5000, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.document_quality(docs(rows), labels).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items())
    held = [i for i, r in got.items() if r.held_out and i < 240]
    assert sum(got[i].predicted == int(i % 3 > 0) for i in held) >= 0.95 * len(held)


def test_long_and_repeated_texts_leave_examples_of_both_labels(spark):
    r = random.Random(4)
    good, bad = lambda n: "\n".join(prose(r, 12) for _ in range(n)), lambda n: "\n".join("STONE!! " * 9 + str(r.random()) for _ in range(n))
    table = lambda rows: spark.createDataFrame(rows, "text string, label int")
    long = [(good(1000), 1) for _ in range(4)] + [(bad(1000), 0) for _ in range(4)]
    copies = [(text, 0) for text in [bad(3) for _ in range(40)] for _ in range(40)] + [(good(3), 1) for _ in range(5)]
    for rows, limits in ((long, {}), (long, {"max_chars": 50_000}), (copies, {"max_rows": 12})):
        field = quality.train_quality(table(rows), **limits)
        scores = [field.score(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0] for t in (good(3), bad(3))]
        assert scores[0] > 0.5 > scores[1]


def test_line_marginals_equal_those_summed_over_all_labelings():
    r = np.random.default_rng(1)
    scores, links, first = r.normal(size=7), np.exp(r.normal(size=(2, 2))), np.array([0, 4, 7])
    got, _, _ = quality.marginals(scores, links, first)
    for low, high in ((0, 4), (4, 7)):
        total, good = 0.0, np.zeros(high - low)
        for bits in np.ndindex(*[2] * (high - low)):
            p = np.prod([np.exp((b - 0.5) * s) for b, s in zip(bits, scores[low:high])]) * np.prod([links[a, b] for a, b in zip(bits, bits[1:])])
            total, good = total + p, good + p * np.array(bits)
        assert got[low:high] == pytest.approx(good / total)


def test_token_files_hold_the_ids_of_the_library(docs, odd_rows, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    library, start, want = Tokenizer.from_file(path), 0, []
    end = "<|endoftext|>"
    marked = [f"end of text{end} next", f"a  {end}  b\n{end}\nc{end}{end}'s <|endof{end}text|>", end]
    rows = odd_rows + [(400 + i, text, "s0") for i, text in enumerate(marked)]
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.store_token_ids(docs(rows), path).collect())) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_words_with_equal_hashes_keep_their_own_ids(docs, tokenizers, name):
    """Words whose letters follow the Thue-Morse sequence and its mirror have equal polynomial hashes."""
    signs = [bin(i).count("1") % 2 for i in range(1024)]
    rows = [(i, "x " + "".join("ab"[s ^ i] for s in signs), "s") for i in range(2)]
    path = f"{tokenizers}/{name}"
    if name.endswith("json"):
        from tokenizers import Tokenizer

        want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids + [0] for _, t, _ in rows]
        got = [r.ids_crc32 for r in token_files.store_token_ids(docs(rows), path).sort("doc_id").collect()]
        assert got == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in want]
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        got = sentence_pieces.encode_texts(docs(rows), sentence_pieces.model_file(path)).sort("doc_id").collect()
        assert [r.piece_ids for r in got] == [library.encode(t) for _, t, _ in rows]


def test_codes_are_short_and_decodable():
    r = np.random.default_rng(2)
    for ids in (np.minimum(r.geometric(0.02, 5000), 700), np.zeros(300, int), np.array([5]), np.zeros(0, int)):
        counts = np.bincount(ids, minlength=8)
        lengths = code_lengths(counts, 12)
        assert lengths.max(initial=0) <= 12 and (lengths[counts > 0] > 0).all()
        assert (2.0 ** -lengths[counts > 0].astype(float)).sum() <= 1
        book = Codebook(lengths)
        words, checkpoints = book.encode(ids)
        assert (book.decode(words, checkpoints, len(ids)) == ids).all()


def test_pieces_equal_the_library_and_decode(docs, odd_rows, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    table = docs(odd_rows)
    model = sentence_pieces.model_file(path)
    encoded = sentence_pieces.encode_texts(table, model)
    texts = collections.defaultdict(set)
    for i, text, _ in odd_rows:
        texts[i].add(text or "")
    assert all(r.piece_ids in [library.encode(t) for t in texts[r.doc_id]] for r in encoded.collect())
    assert all(r.text in texts[r.doc_id] for r in sentence_pieces.decode_texts(encoded, model).collect())
    assert all(r.restored for r in sentence_pieces.piece_round_trip(table, path).collect())


def test_best_path_of_a_unigram_model():
    pieces, scores = ["<unk>", "▁", "a", "b", "ab", "▁a", "ba", "bab", "▁ab"], [0, -1.5, -2.1, -2.2, -2.5, -2.4, -3.3, -3.1, -4.05]
    model, r = sentence_pieces.PieceModel(pieces, scores, {}, 0, list(range(1, 9)), False), random.Random(4)

    def best(word):
        if not word:
            return 0.0, []
        options = [(s + (scores[i] if i else model.floor), ids + [i]) for n in range(1, len(word) + 1) for i in [model.by_text.get(word[-n:], 0)] if i or n == 1 for s, ids in [best(word[:-n])]]
        return max(options, key=lambda o: o[0])

    words = ["▁" + "".join(r.choice("abc") for _ in range(r.randrange(1, 8))) for _ in range(60)]
    assert [list(x) for x in model.encode_words(words)] == [best(w)[1] for w in words]


@pytest.mark.parametrize("operator", [mixing.mixture_shares, mixing.mixed_texts, repeated_text.repeated_passages, near_texts.near_duplicate_texts, secrets.secret_spans, token_files.store_token_ids, sentence_pieces.piece_round_trip])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs([])).count() == 0
