"""Hash tables in numpy and caches of encoded pieces of text.

Tokenizers cut a text at white space before they merge anything, so a piece between
cuts always gives the same ids. Looking pieces up by hash, a whole batch at a time,
leaves the tokenizer only the pieces that a worker has not met before.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class HashTable:
    """Open-addressed map from 64-bit hashes to integers, read and filled by arrays."""

    def __init__(self, size: int = 1 << 12):
        self.keys = np.zeros(size, dtype=np.uint64)
        self.values = np.full(size, -1, dtype=np.int32)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        mask = np.uint64(len(self.keys) - 1)
        at = (keys & mask).astype(np.int64)
        out = self.values[at]
        open_ = np.flatnonzero((self.keys[at] != keys) & (out >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & int(mask)
            here = at[open_]
            out[open_] = self.values[here]
            open_ = open_[(self.keys[here] != keys[open_]) & (self.values[here] >= 0)]
        return out

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store distinct keys that the table does not hold yet."""
        if 2 * (self.count + len(keys)) > len(self.keys):
            size = len(self.keys)
            while 2 * (self.count + len(keys)) > size:
                size *= 2
            old = self.values >= 0
            old_keys, old_values = self.keys[old], self.values[old]
            self.__init__(size)
            self.add(old_keys, old_values)
        self.count += len(keys)
        mask = len(self.keys) - 1
        at = (keys & np.uint64(mask)).astype(np.int64)
        while len(keys):
            free = self.values[at] < 0
            self.keys[at[free]] = keys[free]
            self.values[at[free]] = values[free]
            left = (self.keys[at] != keys) | (self.values[at] != values)
            keys, values, at = keys[left], values[left], (at[left] + 1) & mask


class PieceCache:
    """Ids of the pieces met so far; starts afresh beyond ``limit`` pieces."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = 1 << 21,
                 dtype: type = np.uint16):
        self.encode = encode
        self.dtype = dtype
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.table = HashTable(1 << 16)
        self.start = np.zeros(1 << 16, dtype=np.int64)
        self.size = np.zeros(1 << 16, dtype=np.int32)
        self.ids = np.zeros(1 << 18, dtype=self.dtype)
        self.used = 0

    def lookup(self, keys: np.ndarray, pieces: Callable[[np.ndarray], list]) -> np.ndarray:
        """Number of each piece. ``pieces`` gives the content at some positions of ``keys``."""
        found = self.table.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            if self.table.count + len(new) > self.limit and self.table.count:
                self._clear()
                return self.lookup(keys, pieces)
            sizes, ids = self.encode(pieces(missing[first]))
            found[missing] = self._store(new, sizes, ids)[back]
        return found

    def _store(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        n, count = len(keys), self.table.count
        self.start, self.size = _room(self.start, count + n), _room(self.size, count + n)
        self.ids = _room(self.ids, self.used + len(ids))
        self.size[count:count + n] = sizes
        self.start[count:count + n] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        numbers = np.arange(count, count + n, dtype=np.int32)
        self.table.add(keys, numbers)
        return numbers


def _room(values: np.ndarray, n: int) -> np.ndarray:
    if n <= len(values):
        return values
    out = np.zeros(max(n, 2 * len(values)), dtype=values.dtype)
    out[:len(values)] = values
    return out
