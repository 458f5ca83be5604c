"""Vectorised word work on Arrow columns of texts, shared by the text operators.

Texts are handled as UTF-8 bytes, many documents at a time. A word is a run of bytes
other than space and \\t..\\r, and every word and word sequence has a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
CODE_POINT = (_BYTES & 0xC0) != 0x80

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _grow(n: int) -> None:
    """Have the first ``n`` powers of the hash base and of its inverse ready."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, BLOCK_BYTES + 1)
        steps = np.full(n, _BASE, np.uint64)
        backs = np.full(n, pow(_BASE, -1, 1 << 64) & _MASK, np.uint64)
        steps[0] = backs[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(backs)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about a megabyte of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(batch):
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + BLOCK_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts (and the last one ends)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[at[0]: at[-1]], at - at[0]


class Words:
    """The words of many texts: byte ranges, the word range of each text, and hashes."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        self.data, self.at = data, at
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = SPACE[data]
        word = ~gap[1:-1]
        self.starts = np.flatnonzero(word & (gap[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(word & (gap[2:] | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, at)
        self.counts = np.diff(self.bounds)
        self._sums: np.ndarray | None = None

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """Hashes of byte ranges; without arguments, of the words."""
        if self._sums is None:
            _grow(len(self.data) + 1)
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_VALUES[self.data] * _powers[: len(self.data)], out=self._sums[1:])
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts])

    def sequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within one text, and each run's first word."""
        own = self.hashes()
        if len(own) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(len(own) - size + 1, np.uint64)
        for k in range(size):
            total = total * np.uint64(_BASE) + own[k: len(own) - size + 1 + k]
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(own))
        first = np.flatnonzero(left[: len(total)] >= size)
        return mix(total[first]), first


def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each range of consecutive bounds ``at``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    twice = twice[np.concatenate(([True], twice[1:] != twice[:-1]))]
    found = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[found] == keys
