"""Array-backed gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
# Added to each leaf's Hessian sum to shrink the values of small leaves.
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray  # rows with feature value <= threshold go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, vectorized over rows and trees at each level."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    *,
    trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
    min_leaf_rows: int = 3,
) -> Forest:
    """Fit histogram-based boosted trees using Newton steps on the logistic loss.

    `monotone_constraints` has one entry per feature: 1 for increasing, -1 for decreasing and 0 for
    unconstrained. With no training rows, every predicted probability is 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, np.asarray(monotone_constraints), learning_rate, min_leaf_rows
    )
    margins = np.full(len(features), bias)
    roots = [builder.add_tree(margins, labels, depth) for _ in range(trees)]
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), depth, bias)


class _TreeBuilder:
    """Builds trees in a shared list of (feature, threshold, left, right, value) nodes."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, rate: float, min_rows: int
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._edges = [_bin_edges(values) for values in features.T]
        self._bins = np.array(
            [np.searchsorted(e, v) for e, v in zip(self._edges, features.T)]
        )
        self._directions = constraints
        self._rate = rate
        self._min_rows = min_rows

    def add_tree(self, margins: np.ndarray, labels: np.ndarray, depth: int) -> int:
        """Build a tree, add its predictions to `margins` in place and return its root index."""
        probs = _sigmoid(margins)
        stats = np.array([probs - labels, probs * (1 - probs), np.ones(len(labels))])

        def build_subtree(
            row_ids: np.ndarray, max_depth: int, low: float, high: float
        ) -> int:
            """Build a subtree, clipping leaf values to [`low`, `high`] to enforce monotonicity."""
            node = len(self.nodes)
            value = self._rate * float(
                _leaf_value_and_gain(stats[:, row_ids].sum(axis=1), low, high)[0]
            )
            self.nodes.append((0, 0.0, node, node, value))
            split = max_depth and self._best_split(
                row_ids, stats[:, row_ids], low, high
            )
            if not split:
                margins[row_ids] += value
                return node
            feature, split_bin, midpoint = split
            bounds = {
                0: [(low, high), (low, high)],
                1: [(low, midpoint), (midpoint, high)],
                -1: [(midpoint, high), (low, midpoint)],
            }[self._directions[feature]]
            left_mask = self._bins[feature, row_ids] <= split_bin
            left = build_subtree(row_ids[left_mask], max_depth - 1, *bounds[0])
            right = build_subtree(row_ids[~left_mask], max_depth - 1, *bounds[1])
            self.nodes[node] = (
                feature,
                self._edges[feature][split_bin],
                left,
                right,
                value,
            )
            return node

        return build_subtree(np.arange(len(labels)), depth, -np.inf, np.inf)

    def _best_split(
        self, row_ids: np.ndarray, stats: np.ndarray, low: float, high: float
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        bins = self._bins[:, row_ids]
        histograms = [
            [np.bincount(bin_ids, stat, 2 * BINS) for bin_ids in bins] for stat in stats
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        left_value, left_gain = _leaf_value_and_gain(left, low, high)
        right_value, right_gain = _leaf_value_and_gain(total - left, low, high)
        is_valid = (np.minimum(left[2], (total - left)[2]) >= self._min_rows) & (
            self._directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(
            is_valid,
            left_gain + right_gain - _leaf_value_and_gain(total, low, high)[1],
            0,
        )
        if gains.max() < MIN_GAIN:
            return None
        feature = int(gains.max(axis=1).argmax())
        # Empty bins cause tied gains. Pick the middle edge for the widest margin.
        tied_bins = np.flatnonzero(gains[feature] == gains[feature].max())
        best = feature, int(tied_bins[len(tied_bins) // 2])
        return *best, float(left_value[best] + right_value[best]) / 2


def _leaf_value_and_gain(
    stats: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and loss reduction from gradient and Hessian sums."""
    gradient = stats[0]
    hessian = stats[1] + L2_REGULARIZATION
    value = np.clip(-gradient / hessian, low, high)
    return value, -(gradient * value + hessian * value**2 / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin edges, plus equal-width edges to cover gaps in the distribution."""
    if not len(values):
        return values
    fractions = np.arange(1, BINS) / BINS
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
