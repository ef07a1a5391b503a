"""Vectorised hashing of words and byte strings over whole Arrow batches.

All texts of a slice lie in one byte buffer. A running sum of ``value[byte] * BASE**position``
gives the hash of any stretch of it from two entries, without a loop over words. Random 64-bit
values stand for the bytes, and arithmetic wraps at 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Text bytes that are hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of bounded text size: the rows, their bytes, and each text's
    start in the bytes with the end of the last. Column ``text`` must hold no nulls."""
    for batch in batches:
        column = batch.column(text)
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        ends = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(column):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield (batch.slice(start, stop - start), data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start])
            start = stop


class RollingHash:
    """Hashes of any stretches of a buffer."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER if lower else _VALUES)[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position on."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.back[:n])


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    hashes: np.ndarray
    #: Number of words per text, and the place of each text's first word.
    counts: np.ndarray
    first: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every run of ``n`` words that lies within one text."""
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        hashes = np.zeros(total - n + 1, np.uint64)
        for k in range(n):
            hashes = hashes * _BASE + self.hashes[k:total - n + 1 + k]
        stop = np.repeat(self.first + self.counts, self.counts)
        place = np.flatnonzero(np.arange(len(hashes)) + n <= stop[:len(hashes)])
        return place, mix(hashes[place])


def words(data: np.ndarray, starts: np.ndarray, lower: bool = False) -> Words:
    """Split texts at ASCII white space and hash each word; ``lower`` ignores the case of A-Z."""
    inside = np.append(~_SPACE[data], False)
    before = np.append(False, inside[:-1])
    heads = starts[:-1]
    begins = inside & ~before
    begins[heads] = inside[heads]
    stops = ~inside & before
    stops[starts] = before[starts]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(begin, starts)
    return Words(RollingHash(data, lower).of(begin, stop), np.diff(first), first[:-1])
