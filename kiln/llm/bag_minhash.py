"""Signatures of word shingles with multiplicities (BagMinHash), in numpy.

Two texts' signatures agree in a component with the probability of their weighted
Jaccard similarity: shingles shared, counted as often as both have them, over
shingles of either. A shingle's count is a weight on a line cut into ranges of
doubling length. Each (shingle, range) has its own stream of random points,
a Poisson process in time whose points lie anywhere in the range; a point belongs
to every text whose count reaches it. The earliest point of each component is the
signature. Points later than all of a text's current ones are never drawn, so
most shingles cost one or two points, whatever the number of components.
"""

from __future__ import annotations

import numpy as np

from kiln.llm.arrays import SpanHasher, mix64
from kiln.llm.wordpieces import ASCII_SPACE

GRAM_BITS = np.uint64(40)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNIT = 2.0**-53


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of every distinct run of ``words`` words, by text
    and shingle. A text with fewer words has one shingle of them all; without
    words it has none."""
    space = ASCII_SPACE[data]
    before = np.concatenate([[True], space[:-1]]) if len(data) else space
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(~space & before)
    after = np.concatenate([space[1:], [True]]) if len(data) else space
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    hashes = SpanHasher(data).spans(starts, ends)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    gram, place = np.zeros(len(hashes), np.uint64), np.arange(len(hashes)) - np.repeat(first[:-1], n_words)
    room = np.repeat(n_words, n_words) - place
    for k in range(words):
        have = room[: len(hashes) - k] > k
        gram[: len(hashes) - k] += np.where(have, hashes[k:] * np.uint64(pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64)), np.uint64(0))
    full = (room >= words) | (place == 0)
    keys = np.sort(text[full] << GRAM_BITS | mix64(gram[full]) >> np.uint64(64 - 40))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    return (keys[at] >> GRAM_BITS).astype(np.int64), keys[at] & np.uint64((1 << 40) - 1), counts


def signatures(text: np.ndarray, gram: np.ndarray, count: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """The signature of each text: for each component the time of its first point
    (infinite for a text without shingles)."""
    out = np.full((n_texts, size), np.inf)
    flat = out.reshape(-1)
    parts = [(text, gram, np.zeros(len(text)), np.ones(len(text)), count)]
    low = 1
    while (more := count > low).any():
        n = int(more.sum())
        parts.append((text[more], gram[more] + np.uint64(low * 0x9E3779B97F4A7C15 % (1 << 64)), np.full(n, float(low)), np.full(n, float(low)), count[more]))
        low *= 2
    owner, seed, start, length, count = (np.concatenate(x) for x in zip(*parts))
    time, seed = np.zeros(len(owner)), mix64(seed)
    while len(owner):
        seed = seed + _STEP
        draw = mix64(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * _UNIT) / length
        other = mix64(draw)
        component = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        reached = start + (other >> np.uint64(32)).astype(np.float64) * 2.0**-32 * length < count
        np.minimum.at(flat, owner[reached] * size + component[reached], time[reached])
        busy = np.zeros(n_texts, bool)
        busy[owner] = True
        latest = np.full(n_texts, np.inf)
        latest[busy] = out[busy].max(axis=1)
        going = time < latest[owner]
        owner, seed, start, length, count, time = (x[going] for x in (owner, seed, start, length, count, time))
    return out
