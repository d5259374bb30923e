"""Encode texts word by word, each distinct word once.

Texts repeat their words, and a tokenizer treats a word alike wherever it stands.
``WordEncoder`` cuts whole batches of texts at places where no token can cross,
has each new word encoded once, and puts the ids of all words together. Known
words stay with the Python worker, as they are and not as hashes, so that no word
gets another one's ids; at about ``limit`` bytes the memory starts anew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from kiln.llm.arrays import ragged, spans_array

ASCII_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shifted(values: np.ndarray, by: int) -> np.ndarray:
    """``values`` moved ``by`` places to the right, zeros first."""
    out = np.zeros_like(values)
    out[by:] = values[:-by] if len(values) > by else values[:0]
    return out


class WordEncoder:
    """``cuts`` marks the bytes where a word starts; ``encode`` gives the ids of
    each of a list of words."""

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], list], limit: int = 64 << 20) -> None:
        self.cuts, self.encode, self.limit = cuts, encode, limit
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.starts, self.lengths = np.zeros(1 << 12, np.int64), np.zeros(1 << 12, np.int32)

    def _learn(self, words: list[bytes]) -> None:
        found = self.encode([w.decode() for w in words])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        n, total = len(self.known), int(lengths.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(found) > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
            self.lengths = np.concatenate([self.lengths, np.zeros_like(self.lengths)])
        if total:
            self.ids[self.used : self.used + total] = np.concatenate([np.asarray(x, np.int32) for x in found])
        self.starts[n : n + len(found)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[n : n + len(found)] = lengths
        self.used += total
        self.known.update(zip(words, range(n, n + len(found))))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text)."""
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        cut = self.cuts(data)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        coded = spans_array(data, np.append(starts, len(data))).dictionary_encode()
        words = coded.dictionary.to_pylist()
        # A word and its ids take about 150 bytes besides its letters.
        weight = lambda words: sum(map(len, words)) + 150 * len(words)
        new = [w for w in words if w not in self.known]
        if self.size + weight(new) > self.limit:
            self.clear()
            new = words
        if new:
            self.size += weight(new)
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        lengths = self.lengths[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        bounds = total[np.searchsorted(starts, offsets)]
        return self.ids[ragged(self.starts[at], lengths)], np.diff(bounds)
