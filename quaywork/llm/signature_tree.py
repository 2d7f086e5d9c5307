"""Signature trees for an exact Jaccard similarity join within a single task.

A set's signature is a bitmap of its tokens. Each tree node stores the OR of the signatures below it
and the range of their set sizes, which together bound the overlap of any two sets under two nodes.
Two trees are traversed together, and a node pair is pruned as soon as that bound is too small.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

FAN_OUT = 8
# Total bit budget for signatures. Above it, tokens share bits and each candidate pair is verified.
SIGNATURE_BITS = 1 << 27
WORDS_PER_STEP = 1 << 16


class Nodes(NamedTuple):
    """The nodes at one level of a signature tree."""

    bitmaps: np.ndarray
    hidden: (
        np.ndarray
    )  # maximum number of tokens that any one set loses to bit collisions
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Nodes":
        """Aggregate these nodes into their parent level."""
        starts = np.arange(0, len(self.hidden), FAN_OUT)
        reducers = np.bitwise_or, np.maximum, np.minimum, np.maximum
        return Nodes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SetSimilarityJoin:
    """Finds pairs of sets with a Jaccard similarity of at least `min_percent` percent.

    A set may omit tokens that are unique to it, but `sizes` must still count them.
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        min_percent: int,
        signature_bits: int = SIGNATURE_BITS,
    ) -> None:
        self._sizes, self._percent = sizes, min_percent
        set_indices = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        _, tokens, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = token_counts > 1
        set_indices, tokens = set_indices[is_shared[tokens]], tokens[is_shared[tokens]]

        width = 1 + min(int(is_shared.sum()), signature_bits // len(sets)) // 64
        word, bit = np.divmod((np.cumsum(is_shared) - 1)[tokens] % (64 * width), 64)
        bitmaps = np.zeros(len(sets) * width, np.uint64)
        np.bitwise_or.at(
            bitmaps, set_indices * width + word, np.uint64(1) << bit.astype(np.uint64)
        )
        bitmaps = bitmaps.reshape(len(sets), width)
        collisions = np.bincount(set_indices, minlength=len(sets)) - _bit_counts(
            bitmaps
        )
        self._leaves = Nodes(bitmaps, collisions, sizes, sizes)
        # The overlap bound is exact only if each token has its own bit and no leaf has collisions.
        self._is_exact = is_shared.sum() <= 64 * width and not collisions.any()
        self._sets = (
            sets if self._is_exact else [np.unique(token_set) for token_set in sets]
        )

    def links(
        self, left: np.ndarray, right: np.ndarray, labels: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching pairs between `left` and `right` in bounded batches, skipping self-pairs.

        Sets with equal `labels` are not compared. The caller may update labels between batches.
        """
        if not len(left) or not len(right):
            return
        (left, levels_a), (right, levels_b) = self._tree(left), self._tree(right)
        batch_size = max(FAN_OUT, WORDS_PER_STEP // self._leaves.bitmaps.shape[1])
        root = np.zeros(1, np.int64)
        stack = [(len(levels_a) - 1, root, len(levels_b) - 1, root)]
        while stack:
            height_a, a, height_b, b = stack.pop()
            if labels is not None:
                label_a = _uniform_labels(labels[left], height_a)[a]
                labels_differ = (label_a < 0) | (
                    label_a != _uniform_labels(labels[right], height_b)[b]
                )
                a, b = a[labels_differ], b[labels_differ]
            is_candidate = self._may_link(levels_a[height_a], a, levels_b[height_b], b)
            a, b = a[is_candidate], b[is_candidate]
            if height_a == height_b == 0:
                yield self._verified(left[a], right[b])
                continue
            if height_a >= height_b:
                height_a -= 1
                a, b = _expand_children(a, b, levels_a[height_a])
            else:
                height_b -= 1
                b, a = _expand_children(b, a, levels_b[height_b])
            for i in range(0, len(a), batch_size):
                stack.append(
                    (height_a, a[i : i + batch_size], height_b, b[i : i + batch_size])
                )

    def components(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Label each set with the smallest index in its connected component.

        The edges are the matching pairs between `left` and `right`.
        """
        labels = np.arange(len(self._sets))
        for a, b in self.links(left, right, labels):
            while (labels[a] != labels[b]).any():
                endpoint_labels = labels[a], labels[b]
                np.minimum.at(
                    labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
                )
                while (labels != labels[labels]).any():
                    labels[:] = labels[labels]
        return labels

    def _tree(self, members: np.ndarray) -> tuple[np.ndarray, list[Nodes]]:
        """Build a tree, returning the members in leaf order and the levels from leaves to root."""
        # Similar sets usually share their smallest token, so sorting by it makes them siblings.
        min_tokens = [self._sets[member].min() for member in members]
        members = members[np.lexsort((self._sizes[members], min_tokens))]
        levels = [Nodes(*(values[members] for values in self._leaves))]
        while len(levels[-1].hidden) > 1:
            levels.append(levels[-1].parents())
        return members, levels

    def _may_link(
        self, level_a: Nodes, a: np.ndarray, level_b: Nodes, b: np.ndarray
    ) -> np.ndarray:
        common_bits = _bit_counts(level_a.bitmaps[a] & level_b.bitmaps[b])
        max_overlap = np.minimum(
            common_bits + np.minimum(level_a.hidden[a], level_b.hidden[b]),
            np.minimum(level_a.largest[a], level_b.largest[b]),
        )
        return self._suffices(max_overlap, level_a.smallest[a] + level_b.smallest[b])

    def _verified(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_match = a != b
        if not self._is_exact:
            common = (
                np.intersect1d(self._sets[x], self._sets[y], True) for x, y in zip(a, b)
            )
            overlaps = np.fromiter(map(len, common), np.int64, len(a))
            is_match &= self._suffices(overlaps, self._sizes[a] + self._sizes[b])
        return a[is_match], b[is_match]

    def _suffices(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (size_sum - overlap)


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level: Nodes
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each node into its children on `level`, repeating its paired node for each child."""
    children = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
    exists = children < len(level.hidden)
    return children[exists], np.repeat(paired_nodes, FAN_OUT)[exists]


def _uniform_labels(leaf_labels: np.ndarray, height: int) -> np.ndarray:
    """Return the label shared by all leaves of each node at `height`, or -1 if they differ."""
    starts = np.arange(0, len(leaf_labels), FAN_OUT**height)
    min_labels = np.minimum.reduceat(leaf_labels, starts)
    return np.where(
        min_labels == np.maximum.reduceat(leaf_labels, starts), min_labels, -1
    )
