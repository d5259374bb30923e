"""Canonical, length-limited Huffman codes for token ids, in numpy.

A bit stream carries checkpoints: the bit offset of every ``STRIDE``-th id. The
decoder starts at all checkpoints at once and reads one id from each per step
by looking up the next ``limit`` bits in a table.
"""

from __future__ import annotations

import numpy as np

STRIDE = 256
_64 = np.uint64(64)


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The best code length of each id, none above ``limit``, by merging packages
    level by level; ids that never occur get 0."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    n, weights = len(used), counts[used].astype(np.float64)
    if n < 2:
        lengths[used] = 1
        return lengths
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    level, leaves = weights, [np.ones(n, bool)]
    for _ in range(limit - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        level = both[order]
        leaves.append(order < n)
    need, depth = 2 * n - 2, np.zeros(n, np.uint8)
    for leaf in reversed(leaves):
        taken = int(leaf[:need].sum())
        depth[:taken] += 1
        need = 2 * (need - taken)
    lengths[used] = depth
    return lengths


class Codebook:
    """The canonical code with the given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        self.limit = int(lengths.max(initial=1))
        room = np.int64(1) << (self.limit - lengths[used].astype(np.int64))
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = first.astype(np.uint64) << np.uint64(64 - self.limit)  # left-aligned
        self.table = np.zeros(1 << self.limit, np.int32)
        filled = np.repeat(used, room)
        self.table[: len(filled)] = filled
        self.widths = lengths[self.table].astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(the bit stream as 64-bit words, the checkpoints)."""
        if len(ids) == 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        width, code = self.lengths[ids].astype(np.int64), self.codes[ids]
        end = np.cumsum(width)
        at = end - width
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        out = np.zeros((int(end[-1]) >> 6) + 2, np.uint64)
        starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
        out[word[starts]] = np.bitwise_or.reduceat(code >> shift, starts)
        over = np.flatnonzero((at & 63) + width > 64)
        out[word[over] + 1] |= code[over] << (_64 - shift[over])
        return out, at[::STRIDE].astype(np.uint64)

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a stream."""
        at, last = checkpoints.astype(np.int64), (len(words) - 1) * 64 - 1
        out = np.zeros((STRIDE, len(at)), np.int32)
        keep = np.uint64(64 - self.limit)
        for step in range(STRIDE if n else 0):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            bits = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            key = (bits >> keep).astype(np.int64)
            out[step] = self.table[key]
            at = np.minimum(at + self.widths[key], last)
        return out.T.reshape(-1)[:n]
