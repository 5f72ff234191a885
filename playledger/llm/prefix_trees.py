"""Sets of numbers in one global order, stored as a prefix tree and joined by similarity."""

from __future__ import annotations

import numpy as np

from playledger.llm.words import spans


class PrefixTree:
    """Some sets as paths from a common root, those with the same beginning sharing nodes.

    Numbers held by most sets come first on the paths, so similar sets share long
    beginnings. A number that only one set holds can't overlap with another and is left
    out; ``sizes`` are the sizes of the whole sets. A node stands for a run of numbers
    without a branch, and for the sets from ``low`` up to ``high`` in path order.
    """

    def __init__(self, values: np.ndarray, limits: np.ndarray, sizes: np.ndarray):
        found, at, counts = np.unique(values, return_inverse=True, return_counts=True)
        place = np.empty(len(found), dtype=np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(found))
        owner = np.repeat(np.arange(len(sizes)), np.diff(limits))
        common = counts[at] > 1
        tokens, owner = place[at[common]], owner[common]
        tokens = tokens[np.lexsort((tokens, owner))]
        ends = np.cumsum(np.bincount(owner, minlength=len(sizes)))
        paths = [tokens[lo:hi] for lo, hi in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        #: The set at each place of the path order.
        self.order = np.array(sorted(range(len(sizes)), key=lambda k: paths[k].astype(">u4").tobytes()), dtype=np.int64)
        self.paths = [paths[k] for k in self.order]
        self.sizes = sizes[self.order]
        self.held = np.zeros(len(found) + 1, dtype=bool)
        self._build()

    def _build(self) -> None:
        """Nodes from the lengths that neighbours in path order have in common."""
        paths, nodes = self.paths, []
        lengths = np.array([len(p) for p in paths], dtype=np.int64)
        shared = np.zeros(len(paths) + 1, dtype=np.int64)
        for k in range(1, len(paths)):
            n = min(lengths[k - 1], lengths[k])
            apart = paths[k - 1][:n] != paths[k][:n]
            shared[k] = np.argmax(apart) if apart.any() else n
        open_nodes = [[0, 0, -1]]  # depth, first set, own number
        children: list[tuple[int, int]] = []
        for k in range(len(paths)):
            last = (len(nodes), int(lengths[k]))
            nodes.append((k, k + 1, last[1]))
            while open_nodes[-1][0] > shared[k + 1]:
                depth, low, number = open_nodes.pop()
                children.append((number, last[0]))
                nodes[number] = (low, k + 1, depth)
                last = (number, depth)
            if open_nodes[-1][0] < shared[k + 1]:
                low = nodes[last[0]][0]
                open_nodes.append([int(shared[k + 1]), low, len(nodes)])
                nodes.append((low, low, 0))
            number = open_nodes[-1][2]
            children.append((number, last[0]))
        self.low, self.high, self.depth = (np.array(x, dtype=np.int64) for x in zip(*nodes, strict=True))
        above, below = np.array(children, dtype=np.int64).T
        by_parent = np.argsort(above, kind="stable")
        self.children = below[by_parent]
        self.first_child = np.searchsorted(above[by_parent], np.arange(-1, len(nodes) + 1))
        start = np.zeros(len(nodes), dtype=np.int64)
        start[below] = np.where(above < 0, 0, self.depth[above])
        # The run of numbers of each node, one after the other.
        runs = [paths[lo][a:b] for lo, a, b in zip(self.low.tolist(), start.tolist(), self.depth.tolist(), strict=True)]
        self.runs = np.concatenate(runs) if runs else np.zeros(0, dtype=np.int64)
        self.run_end = np.cumsum(self.depth - start)
        self.run_start = self.run_end - (self.depth - start)
        self.last = np.array([paths[lo][b - 1] if b else -1 for lo, b in zip(self.low.tolist(), self.depth.tolist(),
                                                                           strict=True)], dtype=np.int64)
        self.smallest = np.array([self.sizes[lo:hi].min() for lo, hi in zip(self.low, self.high, strict=True)])
        self.longest = np.array([lengths[lo:hi].max() for lo, hi in zip(self.low, self.high, strict=True)])

    def partners(self, k: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Places of the wanted sets whose overlap with set k is at least ``percent`` of the union.

        Going down, the overlap of a node with the set is counted once for all sets below
        it. A branch ends where it has no wanted set, or where the numbers left on either
        side can't make up the overlap that its smallest set would need.
        """
        path, size = self.paths[k], self.sizes[k]
        self.held[path] = True
        before = np.concatenate([[0], np.cumsum(wanted)])
        parents, overlap, found = np.array([-1]), np.zeros(1, dtype=np.int64), []
        while len(parents):
            lo, hi = self.first_child[parents + 1], self.first_child[parents + 2]
            nodes, overlap = self.children[spans(lo, hi)], np.repeat(overlap, hi - lo)
            some = before[self.high[nodes]] > before[self.low[nodes]]
            nodes, overlap = nodes[some], overlap[some]
            start, end = self.run_start[nodes], self.run_end[nodes]
            hits = np.concatenate([[0], np.cumsum(self.held[self.runs[spans(start, end)]])])
            ends = np.cumsum(end - start)
            overlap = overlap + hits[ends] - hits[ends - (end - start)]
            left = np.minimum(len(path) - np.searchsorted(path, self.last[nodes], side="right"),
                              self.longest[nodes] - self.depth[nodes])
            near = (100 + percent) * (overlap + left) >= percent * (size + self.smallest[nodes])
            parents, overlap = nodes[near], overlap[near]
            # A node without children is one set; nothing is left, so the bound was its exact test.
            found.append(self.low[parents[self.first_child[parents + 1] == self.first_child[parents + 2]]])
        self.held[path] = False
        return np.concatenate(found)


def linked_sets(values: np.ndarray, limits: np.ndarray, sizes: np.ndarray, apart: np.ndarray,
                percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as many as it takes to connect what similarity connects.

    Set k holds ``values[limits[k]:limits[k + 1]]``. Sets of the same ``apart`` are connected
    already and aren't compared.
    """
    tree = PrefixTree(values, limits, sizes)
    group, links = np.unique(apart[tree.order], return_inverse=True)[1], []
    places = np.arange(len(group))
    for k in range(len(group)):
        wanted = (group != group[k]) & (places > k)
        if not wanted.any():
            continue
        for b in tree.partners(k, wanted, percent).tolist():
            if group[b] != group[k]:
                links.append((int(tree.order[k]), int(tree.order[b])))
                group[group == group[b]] = group[k]
    return links
