"""Array helpers shared by the operators that work on whole Arrow batches.

A batch of texts is seen as one byte array plus the offsets of its rows, so
numpy handles many texts at once. ``text_slices`` keeps each such array small,
whatever the batch size, so a task's memory does not grow with its input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
#: Texts that are worked on together where their arrays are many times as large.
TEXT_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Powers that stay with the Python worker; longer tables are made for one text and dropped.
KEPT_POWERS = SLICE_BYTES + (1 << 12)
_powers: dict[str, np.ndarray] = {}


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as (bytes, offsets); NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"" if "binary" in str(column.type) else "", column.type))
    _, offsets, data = column.buffers()
    kind = np.int64 if large else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(column: pa.Array, limit: int = TEXT_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding about ``limit``
    bytes; a longer text is a slice of its own."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = max(end, row + 1)
        part = offsets[row : end + 1]
        yield row, data[part[0] : part[-1]], part - part[0]
        row = end


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= KEPT_POWERS:
            _powers[name] = table
    return table[:n]


class SpanHasher:
    """64-bit hashes of any spans of one byte array, from one prefix sum."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, n), out=self.sums[1:])
        self.down = _power_table("down", _BASE_INVERSE, n + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of ``width`` bytes, by start."""
        if len(self.sums) <= width:
            return np.zeros(0, np.uint64)
        n = len(self.sums) - width
        return mix64((self.sums[width:] - self.sums[:n]) * self.down[:n])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many spans, one after another."""
    lengths = np.asarray(lengths, np.int64)
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, np.int64) - (ends - lengths), lengths)


def spans_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Consecutive spans of ``data``, cut at ``offsets``, as an Arrow array that shares its bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.result_type(values.dtype, np.int64))
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def run_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash of each of many consecutive runs, taken in slices."""
    parts, row = [np.zeros(0, np.uint64)], 0
    while row < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1, row + 1)
        bounds = offsets[row : end + 1] - offsets[row]
        parts.append(SpanHasher(data[offsets[row] : offsets[end]]).spans(bounds[:-1], bounds[1:]))
        row = end
    return np.concatenate(parts)
