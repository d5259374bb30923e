"""SentencePiece encoding and decoding in numpy, many words at a time.

Words of equal length advance together. Hashes of their substrings are looked up
in the sorted hashes of all pieces, and vectorised maxima choose what to do next:

* a unigram model takes, for each end position, the best-scoring last piece and
  keeps a pointer back to its start (Viterbi);
* a byte-pair model has no path to maximise. Its words join, step by step, the
  neighbouring pair that forms the best-scoring piece, the leftmost if equal.

Characters without a piece become byte pieces, or the unknown piece where a model
has none. Results equal those of the sentencepiece library for models without
text normalisation.

Defined cases: a NULL or empty text has no pieces and decodes to an empty text; a
literal U+2581 decodes to a space, as in the library; rows keep their columns.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kiln.llm.arrays import _BASE, _BASE_INVERSE, mix64, ragged, text_slices
from kiln.llm.wordpieces import WordEncoder, shifted

SPACE = "▁"
NEVER = -np.inf
#: Words beyond this many characters join their pairs one by one from a heap.
LONG_WORD = 64


class PieceModel:
    """A SentencePiece vocabulary: pieces with scores, and how words are cut."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], unknown: int, plain: list[int], pairs: bool) -> None:
        """``plain``: ids of ordinary pieces; ``byte_ids``: byte value to id;
        ``pairs``: a byte-pair model, else unigram."""
        self.pieces, self.byte_ids, self.unknown, self.pairs = pieces, byte_ids, unknown, pairs
        self.longest = max((len(pieces[i]) for i in plain), default=1)
        self.up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(1 << 12, _BASE, np.uint64)]))
        self.down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(1 << 12, _BASE_INVERSE, np.uint64)]))
        self.by_text = {pieces[i]: i for i in plain}
        keys = np.array([self._key(pieces[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(plain, np.int64)[order]
        self.scores = np.array(scores, np.float64)
        self.floor = float(self.scores[plain].min()) - 10 if plain else -10.0
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.by_text)
        lines = any("\n" in p and len(p) > 1 for p in self.by_text)
        self.cut_spaces, self.cut_lines = not crossing, not lines
        blobs = [b""] * len(pieces)
        for i in plain:
            blobs[i] = pieces[i].replace(SPACE, " ").encode()
        for value, i in byte_ids.items():
            blobs[i] = bytes([value])
        blobs[unknown] = " ⁇ ".encode()
        self.blob = np.frombuffer(b"".join(blobs), np.uint8)
        self.sizes = np.array([len(b) for b in blobs], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def load(cls, model: bytes) -> PieceModel:
        """Read a model file's bytes."""
        import sentencepiece

        if b"\x08identity" not in model:
            raise ValueError("only models without text normalisation are supported")
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        pieces, scores = [lib.id_to_piece(i) for i in ids], [lib.get_score(i) for i in ids]
        byte_ids = {int(pieces[i][3:5], 16): i for i in ids if lib.is_byte(i)}
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        # Byte-pair models score pieces by the order of their joins: whole numbers.
        return cls(pieces, scores, byte_ids, lib.unk_id(), plain, all(float(scores[i]).is_integer() for i in plain))

    def _key(self, piece: str) -> np.uint64:
        codes = np.array([ord(c) + 1 for c in piece], np.uint64)
        return mix64(np.array([(codes * self.up[: len(codes)]).sum(dtype=np.uint64)]))[0]

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where no piece can cross: before spaces after other characters, and around line ends."""
        before = shifted(data, 1)
        marker = (before == 0x81) & (shifted(data, 2) == 0x96)
        cut = (data == 32) & (before != 32) & ~marker if self.cut_spaces else np.zeros(len(data), bool)
        return cut | (data == 10) | (before == 10) if self.cut_lines else cut

    def encode_words(self, words: list[str]) -> list:
        """The ids of each word."""
        words = [w.replace(" ", SPACE) for w in words]
        out: list = [None] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == n)
            if n > LONG_WORD:
                for i in at.tolist():
                    out[i] = self._long_word(words[i])
                continue
            for part in np.array_split(at, len(at) // 50_000 + 1):
                batch = [words[i] for i in part.tolist()]
                codes = np.frombuffer("".join(batch).encode("utf-32-le"), np.uint32).reshape(len(batch), n)
                starts = self._join_pairs(codes) if self.pairs else self._best_path(codes)
                for i, ids in zip(part.tolist(), self._ids(batch, codes, starts)):
                    out[i] = ids
        return out

    def _sums(self, codes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * self.up[: codes.shape[1]], axis=1, out=sums[:, 1:])
        return sums

    def _find(self, sums: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The piece of each substring, or -1."""
        keys = mix64((sums[rows, ends] - sums[rows, starts]) * self.down[starts])
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ids[at], -1)

    def _score(self, sums: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = self._find(sums, rows, starts, ends)
        return np.where(found >= 0, self.scores[found], NEVER)

    def _join_pairs(self, codes: np.ndarray) -> np.ndarray:
        """Where the pieces of each word start, as a mask."""
        n_words, n = codes.shape
        alive = np.ones((n_words, n), bool)
        if n == 1:
            return alive
        sums, rows = self._sums(codes), np.arange(n_words)
        after = np.tile(np.arange(1, n + 2), (n_words, 1))  # where the piece at a start ends
        before = np.tile(np.arange(-1, n), (n_words, 1))
        pair = np.full((n_words, n + 1), NEVER)
        grid_rows, grid = np.repeat(rows, n - 1), np.tile(np.arange(n - 1), n_words)
        pair[:, : n - 1] = self._score(sums, grid_rows, grid, grid + 2).reshape(n_words, n - 1)
        while len(rows):
            left = pair[rows].argmax(axis=1)
            going = pair[rows, left] > NEVER
            rows, left = rows[going], left[going]
            middle = after[rows, left]
            end = after[rows, middle]
            alive[rows, middle], pair[rows, middle] = False, NEVER
            after[rows, left], before[rows, end] = end, left
            inner = end < n
            pair[rows, left] = NEVER
            r, a = rows[inner], left[inner]
            pair[r, a] = self._score(sums, r, a, after[r, end[inner]])
            back = before[rows, left]
            inner = back >= 0
            r, b = rows[inner], back[inner]
            pair[r, b] = self._score(sums, r, b, end[inner])
        return alive

    def _best_path(self, codes: np.ndarray) -> np.ndarray:
        n_words, n = codes.shape
        sums, rows = self._sums(codes), np.arange(n_words)
        best, back = np.full((n_words, n + 1), NEVER), np.zeros((n_words, n + 1), np.int64)
        best[:, 0] = 0
        for end in range(1, n + 1):
            starts = np.arange(max(0, end - self.longest), end)
            grid_rows, grid = np.repeat(rows, len(starts)), np.tile(starts, n_words)
            score = self._score(sums, grid_rows, grid, np.full(len(grid), end)).reshape(n_words, -1)
            score[:, -1] = np.where(score[:, -1] == NEVER, self.floor, score[:, -1])
            total = best[:, starts] + score
            choice = total.argmax(axis=1)
            best[:, end], back[:, end] = total[rows, choice], starts[choice]
        starts, at = np.zeros((n_words, n), bool), np.full(n_words, n)
        while (at > 0).any():
            at = np.where(at > 0, back[rows, at], 0)
            starts[rows, at] = True
        return starts

    def _ids(self, words: list[str], codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        rows, begins = np.nonzero(starts)
        ends = np.append(begins[1:], 0)
        ends[ends == 0] = codes.shape[1]
        ids = self._find(self._sums(codes), rows, begins, ends)
        missing = np.flatnonzero(ids < 0)
        bounds = np.searchsorted(rows, np.arange(len(words) + 1))
        gaps = set(rows[missing].tolist())
        for i in range(len(words)):
            own = ids[bounds[i] : bounds[i + 1]]
            if i in gaps:
                chars = [words[i][b] for b in begins[bounds[i] : bounds[i + 1]].tolist()]
                own = np.array([x for piece, c in zip(own.tolist(), chars) for x in ([piece] if piece >= 0 else self._spelt(c))])
            yield own

    def _spelt(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]

    def _long_word(self, word: str) -> list[int]:
        n = len(word)
        if not self.pairs:
            best, back = [0.0] + [NEVER] * n, [0] * (n + 1)
            for end in range(1, n + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = self.by_text.get(word[start:end])
                    score = best[start] + (self.scores[piece] if piece is not None else self.floor if end - start == 1 else NEVER)
                    if score > best[end]:
                        best[end], back[end] = score, start
            cuts = [n]
            while cuts[-1]:
                cuts.append(back[cuts[-1]])
            spans = list(zip(cuts[:0:-1], cuts[-2::-1]))
        else:
            after, before, heap = list(range(1, n + 1)), list(range(-1, n)), []

            def offer(left: int) -> None:
                if left >= 0 and after[left] < n:
                    piece = self.by_text.get(word[left : after[after[left]]]) if after[after[left]] - left <= self.longest else None
                    if piece is not None:
                        heapq.heappush(heap, (-self.scores[piece], left, after[left], after[after[left]]))

            for i in range(n - 1):
                offer(i)
            while heap:
                _, left, middle, end = heapq.heappop(heap)
                if after[left] != middle or after[middle] != end:
                    continue
                after[left], after[middle], before[end] = end, -1, left
                offer(before[left])
                offer(left)
            spans, at = [], 0
            while at < n:
                spans.append((at, after[at]))
                at = after[at]
        return [x for a, b in spans for x in ([self.by_text[word[a:b]]] if word[a:b] in self.by_text else self._spelt(word[a]))]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all texts, offsets), without the space put before each text."""
        sizes = self.sizes[ids]
        data = self.blob[ragged(self.starts[ids], sizes)]
        total = np.concatenate([[0], np.cumsum(sizes)])
        offsets = total[np.concatenate([[0], np.cumsum(counts)])]
        keep = np.ones(len(data), bool)
        keep[offsets[:-1][counts > 0]] = False
        return data[keep], offsets - np.concatenate([[0], np.cumsum(counts > 0)])


_models: dict[int, tuple[PieceModel, WordEncoder]] = {}


def loaded(model: bytes) -> tuple[PieceModel, WordEncoder]:
    """This worker's model and word memory; one model stays loaded."""
    key = hash(model)
    if key not in _models:
        pieces = PieceModel.load(model)
        _models.clear()
        _models[key] = pieces, WordEncoder(pieces.cuts, pieces.encode_words)
    return _models[key]


def encode_slice(encode: WordEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their numbers per text; each text that is not empty gets a space in front."""
    filled = np.diff(offsets) > 0
    moved = offsets + np.concatenate([[0], np.cumsum(filled)])
    spaced = np.full(len(data) + int(filled.sum()), 32, np.uint8)
    spaced[ragged(moved[:-1] + filled, np.diff(offsets))] = data
    return encode(spaced, moved)


def model_file(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text in place of the text."""
    at, kept = docs.columns.index(text), [c for c in docs.columns if c not in (text, into)]
    schema = docs.select(*kept).schema.add(into, T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = loaded(model)[1]
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(at)):
                ids, counts = encode_slice(words, data, offsets)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids.astype(np.int32))
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], lists], names=[*kept, into])

    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "piece_ids", into: str = "text") -> DataFrame:
    """``encoded`` with the text of each row's piece ids in place of the ids."""
    at, kept = encoded.columns.index(ids), [c for c in encoded.columns if c not in (ids, into)]
    schema = encoded.select(*kept).schema.add(into, T.StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model)[0]
        for batch in batches:
            lists = batch.column(at).fill_null([]) if batch.column(at).null_count else batch.column(at)
            data, offsets = pieces.decode(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()))
            texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], texts], names=[*kept, into])

    return encoded.mapInArrow(decode, schema)


def piece_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: number of pieces, crc32 of their ids as little-endian 32-bit
    integers, and whether decoding them gives the text back."""
    model = model_file(path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, words = loaded(model)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids, counts = encode_slice(words, data, offsets)
                back, places = pieces.decode(ids, counts)
                raw, ends = memoryview(ids.astype("<i4").tobytes()), np.cumsum(counts)
                same = [a == b and data[s:e].tobytes() == back[a2:b2].tobytes() for a, b, s, e, a2, b2 in zip(np.diff(offsets), np.diff(places), offsets[:-1], offsets[1:], places[:-1], places[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column(0).slice(row, len(counts)),
                        "n_pieces": counts,
                        "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())], pa.int64()),
                        "restored": pa.array(same, pa.bool_()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(check, "doc_id long, n_pieces long, ids_crc32 long, restored boolean")


def piece_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The documents with piece ids in place of their texts."""
    return encode_texts(docs, model_file(path))
