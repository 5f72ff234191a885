"""Words of whole Arrow columns, hashed in numpy without a Python object per word.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D. Hashes are polynomials modulo 2**64 taken from prefix sums, so a batch of
texts costs a few vector operations per byte, however long its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = {"byte": 0x9E3779B97F4A7C15, "word": 0xD6E8FEB86659FD93}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if kind not in _powers or len(_powers[kind][0]) < n:
        size = max(n, 1 << 16)
        base = _BASE[kind]
        both = []
        for x in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, x, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[kind] = (both[0], both[1])
    a, b = _powers[kind]
    return a[:n], b[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def ranges(values: np.ndarray, kind: str, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal content gives equal hashes."""
    up, down = powers(kind, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the offsets of its rows; a null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; one longer text is a range of its own."""
    if not len(texts):
        return
    _, offsets = buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi
        lo = hi


class Words:
    """The words of some texts: byte spans, owner rows and hashes.

    ``start`` and ``end`` are byte positions in ``data``; words of row r are
    those from ``first[r]`` up to ``first[r + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, offsets = buffers(texts)
        self.data = LOWER[data] if lower else data
        gap = np.ones(len(data) + 1, dtype=bool)
        np.take(SPACE, data, out=gap[:-1])
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = gap[:-1]
        before[offsets] = True
        after = gap.copy()
        after[offsets] = True
        self.offsets = offsets
        self.start = np.flatnonzero(before[:-1] & ~gap[:-1])
        self.end = np.flatnonzero(~gap[:-1] & after[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.start, self.end)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start up to its end."""
        return ranges(self.data.astype(np.uint64) + np.uint64(1), "byte", start, end)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of each run of ``length`` words inside one text."""
        left = self.first[1:] - length + 1
        at = spans(self.first[:-1], np.maximum(left, self.first[:-1]))
        return at, ranges(self.hashes, "word", at, at + length)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()


def hash_strings(values: list[str]) -> np.ndarray:
    """Hashes of whole strings, equal to those of the same bytes inside a text."""
    data, offsets = buffers(pa.array(values, pa.large_string()))
    return ranges(data.astype(np.uint64) + np.uint64(1), "byte", offsets[:-1], offsets[1:])


def spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, end), one range after the other."""
    size = end - start
    total = int(size.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(start - (np.cumsum(size) - size), size)
    return shift + np.arange(total, dtype=np.int64)
