"""BK-trees over 64-bit fingerprints: each child is filed under its Hamming distance to its parent.

By the triangle inequality, a fingerprint within `radius` of a query at distance d from a node lies
below a child filed under a distance from d - radius to d + radius. Only those edges are followed.

Many trees are built and searched together, one for each block of fingerprints that share a key: every
step below is taken by all trees at once.
"""

from __future__ import annotations

import numpy as np

SPAN = 65
#: Pairs of a query and a node that are looked at together.
STEP = 1 << 20


class Forest:
    """blocks: a number for each fingerprint; those of one block make one tree."""

    def __init__(self, blocks: np.ndarray, fingerprints: np.ndarray) -> None:
        self.points = fingerprints
        n = len(fingerprints)
        self.root = np.zeros(n, np.int64)
        self.levels: list[np.ndarray] = []
        self.parent = np.full(n, -1)
        edges = [np.zeros((2, 0), np.int64)]
        rest, slot = np.arange(n), blocks.astype(np.int64)
        while len(rest):
            # Of the fingerprints that wait at one edge the first becomes a node; the others wait below it.
            order = np.argsort(slot, kind="stable")
            rest, slot = rest[order], slot[order]
            opens = np.append(True, slot[1:] != slot[:-1])
            node = rest[opens][np.cumsum(opens) - 1]
            if self.levels:
                self.parent[rest[opens]] = slot[opens] // SPAN
                edges.append(np.stack([slot[opens], rest[opens]]))
            else:
                self.root[rest] = node
            self.levels.append(rest[opens])
            rest, node = rest[~opens], node[~opens]
            slot = node * SPAN + np.bitwise_count(self.points[rest] ^ self.points[node])
        self.edges, self.child = np.concatenate(edges, axis=1)[:, np.argsort(np.concatenate(edges, axis=1)[0])]

    def _one_group(self, group: np.ndarray) -> np.ndarray:
        """For each node the group that all of its tree below belongs to, or -1."""
        found = group.copy()
        for level in self.levels[:0:-1]:
            other = level[found[level] != group[self.parent[level]]]
            found[self.parent[other]] = -1
        return found

    def within(self, queries: np.ndarray, radius: int, group: np.ndarray) -> np.ndarray:
        """Pairs of a query and a fingerprint of its tree that lie within the radius.

        Parts of a tree that are all in the query's group already are left out.
        """
        settled = self._one_group(group)
        found = [np.zeros((2, 0), np.int64)]
        waiting = [(queries, self.root[queries])]
        while waiting:
            query, node = waiting.pop()
            if len(query) > STEP:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            new = settled[node] != group[query]
            query, node = query[new], node[new]
            distance = np.bitwise_count(self.points[query] ^ self.points[node]).astype(np.int64)
            near = (distance <= radius) & (group[query] != group[node])
            found.append(np.stack([query[near], node[near]]))
            low = np.searchsorted(self.edges, node * SPAN + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.edges, node * SPAN + np.minimum(distance + radius, SPAN - 1), "right")
            count = high - low
            if total := int(count.sum()):
                at = np.arange(total) + np.repeat(low - np.cumsum(count) + count, count)
                waiting.append((np.repeat(query, count), self.child[at]))
        return np.concatenate(found, axis=1)

    def groups(self, radius: int) -> np.ndarray:
        """A number for each fingerprint, shared by those that steps within the radius connect.

        Few fingerprints are looked up at first and then ever more, so that in a dense block most of
        the tree is settled before most look-ups.
        """
        group = np.arange(len(self.points))
        sizes = np.bincount(self.root, minlength=len(group))
        queries = np.flatnonzero(sizes[self.root] > 1)
        queries = queries[np.argsort(np.argsort(self.root[queries], kind="stable") % 1009, kind="stable")]
        start, size = 0, 1024
        while start < len(queries):
            group = joined(group, self.within(queries[start : start + size], radius, group))
            start, size = start + size, 2 * size
        return group


def joined(group: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The groups after joining those of each pair. A group's number is its smallest member."""
    a, b = group[pairs]
    to = np.arange(len(group))
    while (apart := to[a] != to[b]).any():
        a, b = to[a[apart]], to[b[apart]]
        np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
        while (to[to] != to).any():
            to = to[to]
    return to[group]
