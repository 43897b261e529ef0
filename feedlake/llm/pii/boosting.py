"""Gradient-boosted decision trees for binary classification, small enough to serialize with each task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BINS = 64
LEAF_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, stored one per array row.

    Node ``i`` branches to ``2i + 2`` if its feature exceeds its threshold in ``cuts``, and to ``2i + 1`` otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        num_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Minimize logistic loss with one Newton step per tree, using histogram-based splits."""
        edges = np.quantile(x, np.linspace(0, 1, MAX_BINS), axis=0, method="lower").T
        for column, values in enumerate(map(np.unique, x.T)):
            if len(values) <= MAX_BINS:
                edges[column] = np.pad(values, (0, MAX_BINS - len(values)), "edge")
        bins = np.array(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges, x.T)
            ]
        )

        margins, trees = np.zeros(len(y)), []
        for _ in range(num_trees):
            predicted = sigmoid(margins)
            features, split_bins, leaves, leaf_indices = _grow_tree(
                bins, y - predicted, predicted * (1 - predicted), depth
            )
            margins += learning_rate * leaves[leaf_indices]
            trees.append(
                (features, edges[features, split_bins], learning_rate * leaves)
            )
        return cls(*map(np.array, zip(*trees)))

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        rows = np.arange(len(x))[:, None]
        trees = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(x), len(trees)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (x[rows, self.features[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)


def _grow_tree(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level. Return its split features, split bins, leaf values and each row's leaf index."""
    rows, node_indices, splits = (
        np.arange(len(gradient)),
        np.zeros(len(gradient), np.intp),
        [],
    )
    for num_nodes in 2 ** np.arange(depth):
        histogram_indices = bins + node_indices * MAX_BINS
        grad_sum, hess_sum = (
            np.stack(
                [
                    np.bincount(indices, weights, num_nodes * MAX_BINS).reshape(
                        num_nodes, -1
                    )
                    for indices in histogram_indices
                ],
                1,
            ).cumsum(2)
            for weights in (gradient, hessian)
        )
        gains = grad_sum**2 / (hess_sum + LEAF_PENALTY) + (
            grad_sum[..., -1:] - grad_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + LEAF_PENALTY)
        features, split_bins = np.divmod(
            gains.reshape(num_nodes, -1).argmax(axis=1), MAX_BINS
        )
        splits.append((features, split_bins))
        node_indices = 2 * node_indices + (
            bins[features[node_indices], rows] > split_bins[node_indices]
        )
    grad_sum, hess_sum = (
        np.bincount(node_indices, weights, 2**depth) for weights in (gradient, hessian)
    )
    return (
        *map(np.concatenate, zip(*splits)),
        grad_sum / (hess_sum + LEAF_PENALTY),
        node_indices,
    )


def fit_calibration(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999)."""
    design = np.column_stack([margins, np.ones(len(y))])
    prior = np.array([1.0, 0.0])
    coefficients = prior.copy()
    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        # L2 regularization towards the prior keeps the fit finite when the margins separate the labels perfectly.
        hessian = (design.T * predicted * (1 - predicted)) @ design + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (y - predicted) + prior - coefficients
        ).clip(-0.1, 0.1)
    return tuple(coefficients.tolist())
