"""A signature tree over token sets, and a self-join by dual traversal.

Every set has a bitmap of its tokens. A node holds the union of the bitmaps below it and the range
of the sets' sizes. Two nodes are compared only if some pair of sets below them could still be
similar enough, judged by their sizes and by the largest overlap that their bitmaps allow.
"""

from __future__ import annotations

import numpy as np

LEAF = 16


class SignatureTree:
    """sets: tokens bounds[i] to bounds[i + 1] are set i, sorted and distinct, none empty."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray, percent: int) -> None:
        self.percent = percent
        sizes = np.diff(bounds)
        order = np.lexsort((tokens[bounds[:-1]], sizes))
        self.order, self.sizes = order, sizes[order]
        self.sets = [tokens[bounds[i] : bounds[i + 1]] for i in order]
        bits = 1 << min(16, max(6, int(2 * sizes.mean()).bit_length()))
        marks = np.zeros((len(sizes), bits), bool)
        marks[np.repeat(np.arange(len(sizes)), sizes), (tokens >> np.uint64(65 - bits.bit_length())).astype(np.int64)] = True
        self.bitmaps = np.packbits(marks[order], axis=1).view(np.uint64)
        self.hidden = self.sizes - np.bitwise_count(self.bitmaps).sum(1, dtype=np.int64)
        self.group = np.arange(len(sizes))
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int]] = {}

    def node(self, low: int, high: int) -> tuple[np.ndarray, int]:
        """The union of the bitmaps of sets low to high, and the most tokens of one that share bits."""
        if (low, high) not in self.nodes:
            if high - low <= LEAF:
                found = np.bitwise_or.reduce(self.bitmaps[low:high]), int(self.hidden[low:high].max())
            else:
                left, right = (self.node(*half) for half in self.halves(low, high))
                found = left[0] | right[0], max(left[1], right[1])
            self.nodes[low, high] = found
        return self.nodes[low, high]

    @staticmethod
    def halves(low: int, high: int) -> tuple[tuple[int, int], tuple[int, int]]:
        middle = (low + high) // 2
        return (low, middle), (middle, high)

    def settled(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """All sets of both nodes are in one group already."""
        one = self.group[a[0]]
        return bool((self.group[slice(*a)] == one).all() and (self.group[slice(*b)] == one).all())

    def apart(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """No set of one node can be similar to one of the other. Sizes rise from a to b."""
        if 100 * self.sizes[a[1] - 1] < self.percent * self.sizes[b[0]]:
            return True
        (left, left_hidden), (right, right_hidden) = self.node(*a), self.node(*b)
        overlap = int(np.bitwise_count(left & right).sum()) + min(left_hidden, right_hidden)
        return (100 + self.percent) * overlap < self.percent * int(self.sizes[a[0]] + self.sizes[b[0]])

    def compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Link the similar pairs between two leaves, unless their groups are joined already."""
        left, right = slice(*a), slice(*b)
        overlap = np.bitwise_count(self.bitmaps[left, None] & self.bitmaps[None, right]).sum(2, dtype=np.int64)
        overlap += np.minimum(self.hidden[left, None], self.hidden[None, right])
        both = self.sizes[left, None] + self.sizes[None, right]
        possible = ((100 + self.percent) * overlap >= self.percent * both) & (self.group[left, None] != self.group[None, right])
        for i, j in zip(*(x.tolist() for x in np.nonzero(possible)), strict=True):
            i, j = a[0] + i, b[0] + j
            if self.group[i] != self.group[j]:
                shared = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if 100 * shared >= self.percent * int(self.sizes[i] + self.sizes[j] - shared):
                    self.group[self.group == self.group[j]] = self.group[i]

    def groups(self) -> np.ndarray:
        """A number for each set, in the order given; similar sets, directly or by way of others, share it."""
        waiting = [((0, len(self.sizes)),) * 2]
        while waiting:
            a, b = waiting.pop()
            if self.settled(a, b) or (a != b and self.apart(a, b)):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                self.compare(a, b)
            elif a == b:
                left, right = self.halves(*a)
                waiting += [(left, right), (right, right), (left, left)]
            else:
                waiting += [(x, y) for x in (self.halves(*a) if a[1] - a[0] > LEAF else [a]) for y in (self.halves(*b) if b[1] - b[0] > LEAF else [b])]
        found = np.empty(len(self.sizes), np.int64)
        found[self.order] = self.group
        return found
