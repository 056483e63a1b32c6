"""Exact Jaccard similarity join within one task, using dual traversal of signature trees.

A set's signature is a bitmap of the tokens it shares with any other set. Each node stores the
bitwise OR of the bitmaps in its subtree and the range of their set sizes, which give an upper bound
on the overlap of any two sets under two nodes. Only pairs that survive pruning are compared token
by token.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import offsets_to_row_indices

LEAF_SETS = 32
BITS_PER_TOKEN = 8


class Node(NamedTuple):
    """A tree node. `largest` counts only shared tokens, `hidden` those lost to bit collisions."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    hidden: int
    children: tuple


class SignatureJoin:
    """Similarity join over non-empty sets of small token ids, each sorted in ascending order."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._sets = np.split(tokens, offsets[1:-1])
        self._threshold = threshold
        self._sizes = np.diff(offsets)
        n_sets = len(self._sizes)
        frequencies = np.bincount(tokens)
        is_shared = frequencies[tokens] > 1
        rows = offsets_to_row_indices(offsets)[is_shared]
        # Rank tokens by descending frequency so that the most frequent get distinct bits.
        ranks = np.argsort(np.argsort(-frequencies, kind="stable"))[tokens[is_shared]]
        width = (
            min(ranks.max(initial=0), BITS_PER_TOKEN * len(rows) // n_sets) // 64 + 1
        )
        bits = np.zeros((n_sets, 64 * width), bool)
        bits[rows, ranks % (64 * width)] = True
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self._shared = np.bincount(rows, minlength=n_sets)
        self._hidden = self._shared - _popcount(self._bitmaps)
        self._commonest = np.full(n_sets, len(frequencies))
        np.minimum.at(self._commonest, rows, ranks)

    def tree(self, members: np.ndarray) -> Node:
        """Build a tree that clusters sets by their most frequent token, then by size."""
        order = np.lexsort((self._sizes[members], self._commonest[members]))
        return self._node(members[order])

    def links(
        self, left: Node, right: Node, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield the similar pairs between two trees, or within one, with their Jaccard similarity.

        With `spanning`, pairs already in the same connected component are skipped, whole nodes at
        a time where possible. A cluster of near-duplicates then takes one comparison per duplicate.
        """
        component = np.arange(len(self._sizes))
        stack = [(left, right)]
        while stack:
            node, other = stack.pop()
            if not self._may_link(node, other):
                continue
            if (
                spanning
                and np.ptp(component[np.append(node.members, other.members)]) == 0
            ):
                continue
            if node.children or other.children:
                stack += _get_child_pairs(node, other)
                continue
            for first, second in self._candidates(node, other, component):
                if component[first] != component[second]:
                    if similarity := self._similarity(first, second):
                        yield first, second, similarity
                        if spanning:
                            component[component == component[second]] = component[first]

    def _node(self, members: np.ndarray) -> Node:
        children = ()
        if len(members) > LEAF_SETS:
            children = tuple(self._node(half) for half in np.array_split(members, 2))
        bitmaps = [child.bitmap for child in children] or self._bitmaps[members]
        return Node(
            members,
            np.bitwise_or.reduce(bitmaps),
            int(self._sizes[members].min()),
            int(self._shared[members].max()),
            int(self._hidden[members].max()),
            children,
        )

    def _may_link(self, node: Node, other: Node) -> bool:
        bitmap_bound = int(_popcount(node.bitmap & other.bitmap)) + min(
            node.hidden, other.hidden
        )
        overlap = min(bitmap_bound, node.largest, other.largest)
        return self._suffices(overlap, node.smallest + other.smallest)

    def _candidates(
        self, node: Node, other: Node, component: np.ndarray
    ) -> Iterator[tuple]:
        """Return the unconnected pairs of sets from two leaves that pass the overlap bound."""
        rows = node.members[:, None]
        columns = other.members[None, :]
        other_bits = self._bitmaps[other.members]
        overlap = np.array(
            [_popcount(bits & other_bits) for bits in self._bitmaps[node.members]]
        )
        overlap += np.minimum(self._hidden[rows], self._hidden[columns])
        mask = self._suffices(overlap, self._sizes[rows] + self._sizes[columns])
        mask &= component[rows] != component[columns]
        row_idx, col_idx = np.nonzero(
            mask & (rows < columns) if node is other else mask
        )
        return zip(node.members[row_idx].tolist(), other.members[col_idx].tolist())

    def _similarity(self, first: int, second: int) -> float:
        """Return the exact Jaccard similarity if it meets the threshold, otherwise 0."""
        a, b = self._sets[first], self._sets[second]
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        total_size = len(a) + len(b)
        return (
            overlap / (total_size - overlap)
            if self._suffices(overlap, total_size)
            else 0.0
        )

    def _suffices(self, overlap, total_size):
        numerator, denominator = self._threshold.as_integer_ratio()
        return denominator * overlap >= numerator * (total_size - overlap)


def _get_child_pairs(node: Node, other: Node) -> list[tuple[Node, Node]]:
    if node is other:
        left, right = node.children
        return [(left, right), (left, left), (right, right)]
    return [(a, b) for a in node.children or [node] for b in other.children or [other]]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)
