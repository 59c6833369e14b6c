"""An R-tree over count vectors that finds sets which may overlap enough.

A set's elements are hashed into groups; the numbers of elements by group are a point.
Two sets share at most the sum over the groups of the smaller of their two counts, and
a set shares at most as much with any set below a node as with the node's upper corner.
"""

from __future__ import annotations

import numpy as np

NODE = 16  # entries of a node
GROUPS = 512  # of a count vector


class CountTree:
    """Sets given by count vectors, sizes and classes; sets of one class need not be compared."""

    def __init__(self, counts: np.ndarray, classes: np.ndarray) -> None:
        sizes = counts.sum(axis=1)
        self.order = np.lexsort((sizes, classes))  # neighbours share a class or a size
        low = classes[self.order]
        self.levels = [(counts[self.order], sizes[self.order], low, low)]
        while len(self.levels[-1][0]) > 1:
            upper, least, low, high = self.levels[-1]
            at = np.arange(0, len(upper), NODE)
            self.levels.append(
                (np.maximum.reduceat(upper, at), np.minimum.reduceat(least, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at))
            )

    def near(self, counts: np.ndarray, of: int, share: float) -> np.ndarray:
        """Sets of other classes than ``of`` whose Jaccard similarity to the given one may reach ``share``."""
        size, needed = counts.sum(), share / (1 + share)
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least, low, high = self.levels[depth]
            at = at[(low[at] != of) | (high[at] != of)]
            shared = np.minimum(upper[at], counts).sum(axis=1)
            at = at[shared >= needed * (size + least[at]) - 1e-6]
            if depth:
                at = (at[:, None] * NODE + np.arange(NODE)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def count_vector(elements: np.ndarray) -> np.ndarray:
    return np.bincount((elements % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def pack_vector(elements: np.ndarray) -> bytes:
    """A set's count vector, one byte a count or four if one is larger."""
    counts = count_vector(elements)
    return counts.astype("u1" if counts.max() < 256 else "<i4").tobytes()


def unpack_vector(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, "u1" if len(packed) == GROUPS else "<i4").astype(np.int32)


class VectorTree:
    """Packed count vectors of sets in classes, and which of the sets some search left as a candidate."""

    def __init__(self, share: float) -> None:
        self.share = share
        self.rows: list[tuple[int, bytes, int]] = []
        self.tree: CountTree | None = None

    def add(self, node: int, packed: bytes, of: int) -> None:
        """Add a set, before the first search."""
        self.rows.append((node, packed, of))

    def has_near(self, packed: bytes, of: int) -> bool:
        """Whether a set of another class may be similar enough to the given one."""
        if not self.rows:
            return False
        if self.tree is None:
            self.tree = CountTree(np.array([unpack_vector(row[1]) for row in self.rows]), np.array([row[2] for row in self.rows]))
            self.met = np.zeros(len(self.rows), bool)
        near = self.tree.near(unpack_vector(packed), of, self.share)
        self.new = near[~self.met[near]]
        self.met[near] = True
        return len(near) > 0

    def newly_met(self) -> list[int]:
        """Nodes of the last search's candidates that no earlier one left."""
        return [self.rows[n][0] for n in self.new]


class SetTree:
    """Sets of hashes in classes, found by Jaccard similarity; a link merges the classes of the sets that it joins."""

    def __init__(self, share: float) -> None:
        self.share = share
        self.nodes: list[int] = []
        self.sets: list[np.ndarray] = []
        self.first: list[int] = []  # the classes given
        self.tree: CountTree | None = None
        self.merged: dict[int, int] = {}

    def add(self, node: int, elements: np.ndarray, of: int) -> None:
        """Add a set, before the first search."""
        self.nodes.append(node)
        self.sets.append(elements)
        self.first.append(of)

    def _now(self, of: int) -> int:
        while of in self.merged:
            of = self.merged[of]
        return of

    def link(self, elements: np.ndarray, of: int) -> list[int]:
        """Nodes of similar sets, one for each other class that the given set's class can be linked to."""
        if self.tree is None:
            if not self.nodes:
                return []
            self.now = np.array(self.first)
            self.tree = CountTree(np.array([count_vector(s) for s in self.sets]), self.now)
        own, found = self._now(of), []
        for other in self.tree.near(count_vector(elements), of, self.share):
            if self.now[other] == own:
                continue
            theirs = self.sets[other]
            at = np.searchsorted(theirs, elements)
            both = np.count_nonzero(theirs[np.minimum(at, len(theirs) - 1)] == elements)
            if 100 * both >= round(100 * self.share) * (len(theirs) + len(elements) - both):
                found.append(self.nodes[other])
                self.merged[int(self.now[other])] = own
                self.now[self.now == self.now[other]] = own
        return found
