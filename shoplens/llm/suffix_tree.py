"""Suffix trees of number sequences, for the longest common extension of any two positions.

The tree is built online (Ukkonen). An Euler tour of it lists the string depth
of every leaf and of the node passed between two leaves, so the longest common
prefix of two suffixes is the least depth between their leaves. A sparse table
over the tour finds it in constant time, for whole arrays of pairs at once.
"""

from __future__ import annotations

import numpy as np


def _build(seq: list[int], width: int) -> tuple[dict[int, int], list[int], list[int], list[int]]:
    """``(children, first, stop, suffix)`` of the tree of ``seq``, which ends with a value of its own.

    ``children`` maps node * width + symbol to a node. The edge to a node reads
    ``seq[first:stop]``; ``suffix`` is where a leaf's suffix starts, -1 for inner nodes.
    """
    n = len(seq)
    children: dict[int, int] = {}
    first, stop, suffix, link = [0], [0], [-1], [0]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(seq):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + seq[edge]
            below = children.get(key)
            if below is None:
                children[key] = len(first)
                owner = node
            else:
                begin = first[below]
                span = stop[below] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if seq[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                owner = children[key] = len(first)
                first.append(begin)
                begin += length
                stop.append(begin)
                suffix.append(-1)
                link.append(0)
                first[below] = begin
                children[owner * width + seq[begin]] = below
                children[owner * width + symbol] = len(first)
            first.append(i)
            stop.append(n)
            suffix.append(i - waiting + 1)
            link.append(0)
            if unlinked:
                link[unlinked] = owner
            unlinked = owner if below is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return children, first, stop, suffix


class SuffixTree:
    """``rank`` is the order of the suffixes of ``codes`` (numbers from 0), the end counting as a last, greatest code."""

    def __init__(self, codes: np.ndarray):
        seq = [*codes.tolist(), int(codes.max(initial=0)) + 1]
        n, width = len(seq), seq[-1] + 1
        children, first, stop, suffix = _build(seq, width)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        below = np.fromiter(children.values(), np.int64, len(children))[order].tolist()
        bounds = np.searchsorted(keys[order], np.arange(len(first) + 1) * width).tolist()
        tour, place, leaves = [], [0] * n, []
        # A negative entry is the depth of the node that is passed on the way to its next child.
        todo, depths = [0], [0] * len(first)
        while todo:
            node = todo.pop()
            if node < 0:
                tour.append(~node)
            elif suffix[node] >= 0:
                place[suffix[node]] = len(tour)
                leaves.append(suffix[node])
                tour.append(n - suffix[node])
            else:
                depth = depths[node]
                for child in reversed(below[bounds[node]:bounds[node + 1]]):
                    depths[child] = depth + stop[child] - first[child]
                    todo += (child, ~depth)
                todo.pop()
        self.rank = np.empty(n, np.int64)
        self.rank[leaves] = np.arange(n)
        self.place = np.array(place)
        self.table = [np.array(tour, np.int32)]
        while (step := 1 << (len(self.table) - 1)) * 2 <= len(tour):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-step], last[step:]))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes the suffixes at ``i`` and at ``j`` have in common; no pair may be equal."""
        a, b = self.place[i], self.place[j]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k))])
        return out
