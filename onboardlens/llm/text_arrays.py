"""Whole columns of text as flat numpy arrays: words, and hashes of any span in constant time.

Arrow hands a Python task its text column as one byte buffer plus row offsets.
The helpers here work on that buffer directly, so no string object is made
for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer single text is still taken whole.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batch: pa.RecordBatch, column: str | int, whole: bool = False,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about ``size`` bytes of text, or take it ``whole``.

    Yields the rows, their text bytes and the row offsets into these bytes
    (one more than there are rows).  A null text has no bytes.
    """
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = len(texts) if whole else min(max(end, start + 1), len(texts))
        yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
               offsets[start:end + 1] - offsets[start])
        start = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, up to ``size``."""
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class SpanHashes:
    """64-bit hashes of arbitrary spans of one array of small integers."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for spans of equal content, wherever they lie."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross a row's end.

    Returns the runs' starts and ends, and for each row the index of its first
    run (one more than there are rows).
    """
    if not len(inside):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def numbered(words: list[str]) -> tuple[np.ndarray, list[str]]:
    """The place of each word among the distinct ones, and these in order of appearance."""
    known = dict.fromkeys(words)
    known.update(zip(known, range(len(known))))
    return np.fromiter(map(known.__getitem__, words), np.int64, len(words)), list(known)


class HashTable:
    """Integer values by 64-bit key, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(4, int(len(keys) * 4 - 1).bit_length()) if len(keys) else 4
        size = 1 << self._bits
        self._keys, self._values = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        left = np.arange(len(keys))
        place = self._place(keys)
        while len(left):
            free = left[self._values[place[left]] < 0]
            slots, first = np.unique(place[free], return_index=True)
            self._keys[slots], self._values[slots] = keys[free[first]], values[free[first]]
            left = np.setdiff1d(left, free[first], assume_unique=True)
            place[left] = (place[left] + 1) & (size - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX_A) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        place = self._place(keys)
        found = self._values[place]
        out = np.where((self._keys[place] == keys), found, -1)
        left = np.flatnonzero((found >= 0) & (self._keys[place] != keys))
        while len(left):
            place[left] = (place[left] + 1) & (len(self._keys) - 1)
            at = place[left]
            found, same = self._values[at], self._keys[at] == keys[left]
            out[left[same]] = found[same]
            left = left[(found >= 0) & ~same]
        return out
