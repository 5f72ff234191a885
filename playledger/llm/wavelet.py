"""Wavelet matrix: a sequence of small integers as bit planes with rank and select.

Plane by plane, from the highest bit down, the sequence is split into the values with
a zero bit and those with a one bit. The planes alone answer which value stands at a
position, how often a value occurs before it, and where its k-th occurrence is. All
methods take and return arrays, so many questions cost one pass over the planes.
"""

from __future__ import annotations

import numpy as np


class BitPlane:
    """Packed bits with the number of ones before each 64-bit word."""

    def __init__(self, packed: np.ndarray, size: int):
        padded = np.zeros(-(-(size + 1) // 64) * 8, dtype=np.uint8)
        padded[:len(packed)] = packed
        self.words = padded.view("<u8")
        self.size = size
        self.before = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])
        self.ones = int(self.before[-1])
        self.zeros = size - self.ones

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position; positions may equal the size."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def select(self, k: np.ndarray, bit: bool) -> np.ndarray:
        """Position of the k-th one or zero, counted from 0."""
        lo, hi = np.zeros_like(k), np.full_like(k, self.size)
        while np.any(lo < hi):
            mid = (lo + hi) >> 1
            ones = self.rank(mid + 1)
            enough = (ones if bit else mid + 1 - ones) > k
            hi = np.where(enough & (lo < hi), mid, hi)
            lo = np.where(~enough & (lo < hi), mid + 1, lo)
        return lo


class WaveletMatrix:
    """Planes of values below 2**levels."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size

    @staticmethod
    def pack(values: np.ndarray, levels: int) -> list[np.ndarray]:
        """The packed bits of each plane, highest bit first."""
        out = []
        for level in range(levels - 1, -1, -1):
            bit = (values >> values.dtype.type(level)) & values.dtype.type(1) == 1
            out.append(np.packbits(bit, bitorder="little"))
            values = np.concatenate([values[~bit], values[bit]])
        return out

    @classmethod
    def build(cls, values: np.ndarray, levels: int) -> WaveletMatrix:
        return cls([BitPlane(p, len(values)) for p in cls.pack(values, levels)], len(values))

    @staticmethod
    def unpack(packed: list[np.ndarray], size: int) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        values = np.zeros(size, dtype=np.uint16 if len(packed) <= 16 else np.uint32)
        for level, plane in enumerate(reversed(packed)):
            bit = np.unpackbits(plane, count=size, bitorder="little").view(bool)
            zeros = size - int(np.count_nonzero(bit))
            up = np.empty_like(values)
            up[~bit] = values[:zeros]
            up[bit] = values[zeros:] | values.dtype.type(1 << level)
            values = up
        return values

    def access(self, at: np.ndarray) -> np.ndarray:
        """The value at each position."""
        out = np.zeros(len(at), dtype=np.int64)
        for plane in self.planes:
            bit, ones = plane.get(at), plane.rank(at)
            out = (out << 1) | bit
            at = np.where(bit, plane.zeros + ones, at - ones)
        return out

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its position."""
        start = np.zeros_like(at)
        for level, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes, strict=True):
            bit = (value >> level) & 1 == 1
            a, b = plane.rank(start), plane.rank(at)
            start = np.where(bit, plane.zeros + a, start - a)
            at = np.where(bit, plane.zeros + b, at - b)
        return at - start

    def select(self, value: int, k: np.ndarray) -> np.ndarray:
        """Positions of the k-th occurrences of a value, counted from 0."""
        start = np.zeros(1, dtype=np.int64)
        for level, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes, strict=True):
            ones = plane.rank(start)
            start = plane.zeros + ones if (value >> level) & 1 else start - ones
        at = start + np.asarray(k, dtype=np.int64)
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool((value >> level) & 1)
            at = plane.select(at - plane.zeros if bit else at, bit)
        return at
