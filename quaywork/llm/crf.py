"""A skip-chain conditional random field (after Sutton and McCallum, 2004).

Every word is a node. Chain edges connect adjacent words, and skip edges connect distant, similar
words. Together they form cycles, so labels are inferred by loopy belief propagation.

The skip edges of a mention group form a star centered on the mention with the strongest local
evidence, so the edge count is linear in the group size rather than quadratic. Each edge potential
is normalized for the context of its outer mention, so uninformative mentions, however many,
neither override real evidence nor accumulate into false evidence.

Label 0 means no entity. Arrays have a row for each label and a column for each node or edge.
"""

from dataclasses import dataclass

import numpy as np

from quaywork.llm.batches import find_run_starts

CHAIN_ROUNDS = 5
LOOPY_ROUNDS = 4
LEARNING_RATE = 0.4
WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class Graph:
    """The skip-chain graph over the words of a batch of documents."""

    features: (
        np.ndarray
    )  # row index into the unary weights, per feature template and node
    chain_starts: np.ndarray  # first node of each document
    mentions: (
        np.ndarray
    )  # nodes in groups of similar words, one entry per group membership
    groups: np.ndarray  # group ID of each mention


@dataclass(frozen=True)
class Weights:
    """CRF parameters, stored as log-potentials."""

    unary: np.ndarray  # indexed by (feature, label)
    chain: np.ndarray  # indexed by (label, next label)
    skip: np.ndarray  # indexed by (star center label, outer mention label)


class BeliefPropagation:
    """Sum-product message passing on a graph, with synchronous updates."""

    def __init__(self, graph: Graph, weights: Weights) -> None:
        self._starts = graph.chain_starts
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip.astype(np.float64))
        scores = sum(
            weights.unary.take(feature_ids, axis=0) for feature_ids in graph.features
        )
        self._local = _softmax(np.ascontiguousarray(scores.T))
        self._from_left, self._from_right = np.ones((2, *self._local.shape), np.float32)
        for _ in range(CHAIN_ROUNDS):
            self._pass_along_chain()

        mention_beliefs = self._at(graph.mentions)
        centers, outer = _build_star_edges(
            graph.groups, strengths=mention_beliefs[1:].sum(axis=0)
        )
        self._centres = graph.mentions[centers]
        self._outer = graph.mentions[outer]
        scale = self._skip @ mention_beliefs[:, outer]
        skip_nodes, inverse = np.unique(
            [self._centres, self._outer], return_inverse=True
        )
        inward = self._outward = np.ones_like(scale)
        for _ in range(LOOPY_ROUNDS):
            inward, self._outward = (
                _normalize(
                    self._skip @ (self._at(self._outer) / self._outward) / scale
                ),
                _normalize(self._skip.T @ (self._at(self._centres) / inward / scale)),
            )
            log_messages = np.log(np.hstack([inward, self._outward]))
            incoming = [
                np.bincount(inverse.ravel(), row, len(skip_nodes))
                for row in log_messages
            ]
            self._local[:, skip_nodes] = _softmax(scores[skip_nodes].T + incoming)
            self._pass_along_chain()

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _normalize(self._local * self._from_left * self._from_right)

    def edge_gradients(self, y_true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the chain and skip gradients: observed minus expected label pair counts."""
        src = np.delete(np.arange(y_true.shape[1]), self._starts - 1)
        left = (self._local * self._from_left)[:, src]
        right = (self._local * self._from_right)[:, src + 1]
        totals = (left * (self._chain @ right)).sum(axis=0)
        chain_grad = y_true[:, src] @ y_true[:, src + 1].T - self._chain * (
            left / totals @ right.T
        )

        center_labels = y_true[:, self._centres]
        expected = _normalize(
            self._skip.T @ center_labels * self._at(self._outer) / self._outward
        )
        return chain_grad, center_labels @ (y_true[:, self._outer] - expected).T

    def _pass_along_chain(self) -> None:
        forward = _normalize(self._chain.T @ (self._local * self._from_left))
        backward = _normalize(self._chain @ (self._local * self._from_right))
        self._from_left[:, 1:], self._from_right[:, :-1] = (
            forward[:, :-1],
            backward[:, 1:],
        )
        self._from_left[:, self._starts] = self._from_right[:, self._starts - 1] = 1

    def _at(self, nodes: np.ndarray) -> np.ndarray:
        factors = self._local, self._from_left, self._from_right
        return _normalize(
            np.prod([f.take(nodes, axis=1) for f in factors], 0, np.float64)
        )


def fit_weights(graph: Graph, labels: np.ndarray, n_labels: int, steps: int) -> Weights:
    """Maximize the conditional likelihood of the labels with Adam, using approximate marginals.

    The last row of the unary weights is all zeros and is reserved for unseen features.
    """
    features = graph.features.ravel()
    n_features = graph.features.max() + 2
    y_true = (np.arange(n_labels)[:, None] == labels).astype(np.float32)
    params = np.zeros((n_features + 2 * n_labels, n_labels), np.float32)
    weights = Weights(*np.split(params, [n_features, n_features + n_labels]))
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for step in range(1, steps + 1):
        beliefs = BeliefPropagation(graph, weights)
        errors = np.tile(y_true - beliefs.marginals(), len(graph.features))
        unary_grad = np.array(
            [np.bincount(features, row, n_features) for row in errors]
        ).T
        gradient = (
            np.vstack([unary_grad, *beliefs.edge_gradients(y_true)])
            - WEIGHT_DECAY * params
        )
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.8 * moment2 + 0.2 * gradient**2
        bias_correction = 1 - 0.8**step
        update = moment1 / bias_correction / (np.sqrt(moment2 / bias_correction) + 0.1)
        params += LEARNING_RATE * min(1, 2 - 2 * step / steps) * update
    return weights


def _build_star_edges(
    groups: np.ndarray, strengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each group's strongest member to its other members."""
    order = np.lexsort((-strengths, groups))
    starts = find_run_starts(groups[order])
    centers = np.repeat(order[starts], np.diff(starts, append=len(order)))
    return centers[centers != order], order[centers != order]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Return an unnormalized softmax, clipped from below so message products do not underflow."""
    return np.exp(np.maximum(scores - scores.max(axis=0), -30))


def _normalize(values: np.ndarray) -> np.ndarray:
    values /= values.sum(axis=0)
    return values
