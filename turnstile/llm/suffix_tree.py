"""Suffix trees of word sequences, and how far two of their suffixes agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive integers.

    An end mark 0, smaller than all others, closes the sequence, so every suffix
    has a leaf of its own. Time and memory grow with the length of the sequence.
    """

    def __init__(self, symbols: np.ndarray):
        self.length = len(symbols)
        self.width = int(symbols.max(initial=0)) + 1
        edges, self.depths, leaves = self._build([*symbols.tolist(), 0])
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.children = np.fromiter(edges.values(), np.int64, len(edges))
        self.parents, self.first_symbols = keys // self.width, keys % self.width
        self.suffix_of = np.full(len(self.depths), -1)
        self.suffix_of[leaves] = np.arange(len(leaves))
        self._prepare_agreement()

    def _build(self, text: list[int]) -> tuple[dict[int, int], np.ndarray, list[int]]:
        """The edges (parent and first symbol in one number, to the child), the inner nodes' depths, and the leaves by suffix."""
        width, stop = self.width, len(text)
        starts, ends, links, depths = [0], [0], [0], [0]
        edges: dict[int, int] = {}
        leaves: list[int] = []
        node = edge = along = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    parent = node
                else:
                    start = starts[child]
                    size = ends[child] - start
                    if along >= size:
                        node, edge, along = child, edge + size, along - size
                        continue
                    if text[start + along] == symbol:
                        along += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    parent = len(starts)
                    starts.append(start)
                    ends.append(start + along)
                    links.append(0)
                    depths.append(waiting - 1)
                    edges[key] = parent
                    starts[child] = start + along
                    edges[parent * width + text[start + along]] = child
                    key = parent * width + symbol
                edges[key] = len(starts)
                leaves.append(len(starts))
                starts.append(at)
                ends.append(stop)
                links.append(0)
                depths.append(0)
                if unlinked:
                    links[unlinked] = parent
                unlinked = parent if child is not None else 0
                waiting -= 1
                if node:
                    node = links[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1
        return edges, np.array(depths), leaves

    def _tour(self, rank_of_symbol: np.ndarray) -> np.ndarray:
        """All nodes but the root in depth-first order, children by the rank of their first symbol."""
        order = np.lexsort((-rank_of_symbol[self.first_symbols], self.parents))
        bounds = np.searchsorted(self.parents[order], np.arange(len(self.depths) + 1)).tolist()
        children = self.children[order].tolist()
        waiting, tour = children[:bounds[1]], []
        while waiting:
            node = waiting.pop()
            tour.append(node)
            first, last = bounds[node], bounds[node + 1]
            if first < last:
                waiting += children[first:last]
        return np.array(tour)

    def ranks(self, descending: bool = False) -> np.ndarray:
        """Each suffix's place in lexicographic order, or in that of the reversed alphabet; the end mark is smallest in both."""
        symbols = np.arange(self.width)
        tour = self._tour(np.where(symbols > 0, -symbols, -self.width) if descending else symbols)
        return self._places(tour)

    def _places(self, tour: np.ndarray) -> np.ndarray:
        suffixes = self.suffix_of[tour]
        places = np.empty(self.length + 1, np.int64)
        places[suffixes[suffixes >= 0]] = np.arange(self.length + 1)
        return places

    def _prepare_agreement(self) -> None:
        """Lowest depths of the Euler tour between neighbouring leaves, for stretches of 1, 2, 4, ... of them."""
        tour = self._tour(np.arange(self.width))
        self.leaf_places = self._places(tour)
        parent_of = np.zeros(len(self.depths), np.int64)
        parent_of[self.children] = self.parents
        leaf_ends = np.flatnonzero(self.suffix_of[tour] >= 0)
        # Before each node, the tour passes its parent again.
        lowest = np.minimum.reduceat(self.depths[parent_of[tour]], np.append(0, leaf_ends[:-1] + 1)).astype(np.int32)
        self.lowest = [lowest]
        while 2 << len(self.lowest) - 1 <= len(lowest):
            half, before = 1 << len(self.lowest) - 1, self.lowest[-1]
            self.lowest.append(np.minimum(before[:-half], before[half:]))

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and at ``b`` (different places) have in common from their start.

        That is the depth of their leaves' lowest common ancestor, the lowest point of the tour between them.
        """
        first, last = np.sort([self.leaf_places[a], self.leaf_places[b]], axis=0)
        level = np.frexp(last - first)[1] - 1
        result = np.empty(len(first), np.int64)
        for n in np.unique(level).tolist():
            here = level == n
            table = self.lowest[n]
            result[here] = np.minimum(table[first[here] + 1], table[last[here] - (1 << n) + 1])
        return result
