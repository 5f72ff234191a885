"""FM-index over words: how far a text agrees with any indexed passage.

The suffixes of the passages are sorted by their first DEPTH words, which is all that
backward search of patterns up to that length needs. The last column of that order is
kept as a wavelet matrix. Next to it stand the words that neighbours in the order have in
common. They tell where to go on when a match ends: to the rows that share a shorter
beginning of it.
"""

from __future__ import annotations

import numpy as np

from playledger.llm.wavelet import WaveletMatrix

DEPTH = 64


class FMIndex:
    """Index of passages given as word hashes in a row, each of a document.

    Words of passage i are those from ``first[i]`` up to ``first[i + 1]``. Matches are
    measured up to ``length`` words.
    """

    def __init__(self, hashes: np.ndarray, first: np.ndarray, docs: np.ndarray, length: int):
        if length >= DEPTH:
            raise ValueError(f"matches of {DEPTH} words or more need a greater DEPTH")
        self.length = length
        self.alphabet, codes = np.unique(hashes, return_inverse=True)
        sizes = np.diff(first)
        n = self.size = len(hashes) + len(sizes)
        text = np.zeros(n, dtype=np.int64)  # 0 stands between passages
        inside = np.ones(n, dtype=bool)
        inside[np.cumsum(sizes + 1) - 1] = False
        text[inside] = codes + 1
        order, ranks = _sort(text)
        levels = max(1, int(len(self.alphabet)).bit_length())
        self.matrix = WaveletMatrix.build(text[order - 1].astype(np.uint32), levels)
        counts = np.bincount(text, minlength=len(self.alphabet) + 1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.common = np.full(n + 1, -1, dtype=np.int8)
        self.common[1:n] = np.minimum(_common(order, ranks), length)
        self.wider = _wider(self.common, length)
        start = np.flatnonzero(self.common[:n] < length)
        self.block = np.cumsum(self.common[:n] < length) - 1
        self.block_start = np.append(start, n)
        self.block_doc = np.minimum.reduceat(np.repeat(docs, sizes + 1)[order], start)

    def match(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of texts, and the earliest document of each full match.

        For each word: how many words from there on, up to ``length``, some indexed passage
        has in a row; and the smallest document that has ``length`` of them, or the greatest
        integer. Texts are read from right to left, all of them side by side.
        """
        codes = np.searchsorted(self.alphabet, hashes)
        known = self.alphabet[np.minimum(codes, len(self.alphabet) - 1)] == hashes
        codes = np.where(known, codes + 1, 0)
        matched = np.zeros(len(hashes), dtype=np.int8)
        doc = np.full(len(hashes), np.iinfo(np.int64).max)
        at, stop = first[1:] - 1, first[:-1]
        lo, hi, size = np.zeros_like(at), np.full_like(at, self.size), np.zeros_like(at)
        while True:
            live = at >= stop
            if not live.all():
                at, stop, lo, hi, size = at[live], stop[live], lo[live], hi[live], size[live]
            if not len(at):
                return matched, doc
            word = codes[at]
            both = self.before[np.concatenate([word, word])] + self.matrix.rank(
                np.concatenate([word, word]), np.concatenate([lo, hi]))
            a, b = both[:len(at)], both[len(at):]
            longer = (a < b) & (word > 0)
            # One word more; a full match goes on from all rows with the same ``length`` words.
            size = np.where(longer, size + 1, size)
            full = longer & (size >= self.length)
            block = self.block[a[full]]
            doc[at[full]] = self.block_doc[block]
            a[full], b[full] = self.block_start[block], self.block_start[block + 1]
            size[full] = self.length
            matched[at[longer]] = size[longer]
            # No such word before the match: try a shorter one, or pass over the word.
            edge = np.where(self.common[lo] >= self.common[hi], lo, hi)
            skip = ~longer & ((size == 0) | (word == 0))
            shorter = ~longer & ~skip
            lo = np.where(longer, a, np.where(shorter, self.wider[0][edge], 0))
            hi = np.where(longer, b, np.where(shorter, self.wider[1][edge], self.size))
            size = np.where(longer, size, np.where(shorter, self.common[edge], 0))
            at = np.where(shorter, at, at - 1)


def _sort(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes by their first DEPTH values, and their ranks by the first 1, 2, 4 and so on."""
    n, width, rank, ranks = len(text), 1, text, []
    while True:
        ranks.append(np.append(rank, -1).astype(np.int32))
        following = np.zeros(n, dtype=np.int64)
        following[:max(n - width, 0)] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        if 2 * width >= DEPTH:
            return order, ranks
        ordered = key[order]
        new = np.zeros(n, dtype=np.int64)
        new[1:] = ordered[1:] != ordered[:-1]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(new)
        width *= 2


def _common(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many values each suffix shares with the one before it in the order, below DEPTH."""
    a, b = order[:-1], order[1:]
    total = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        total += (ranks[level][a + total] == ranks[level][b + total]).astype(np.int64) << level
    return total


def _wider(common: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place between neighbours, the rows around it that share as much as they do."""
    left, right = np.zeros(len(common), dtype=np.int32), np.zeros(len(common), dtype=np.int32)
    for size in range(length):
        here = np.flatnonzero(common == size)
        if len(here):
            edges = np.flatnonzero(common < size)
            place = np.searchsorted(edges, here)
            left[here], right[here] = edges[place - 1], edges[place]
    return left, right
