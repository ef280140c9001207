"""Gradient-boosted decision trees with logistic loss, for small integer features."""

from dataclasses import dataclass

import numpy as np

from clicktide.llm.learning import sigmoid

# Feature values range from 0 to LEVELS - 1, so every candidate split can be evaluated from a histogram.
LEVELS = 64


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored as the split features and thresholds of each level plus the leaf values."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(features), np.int64)
        for level in self.levels:
            nodes = _route_to_children(features, nodes, *level)
        return self.leaves[nodes]


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's predicted log-odds for each row."""
    return sum((tree.predict(features) for tree in trees), np.zeros(len(features)))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    num_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0
) -> list[Tree]:
    """Fit ``num_trees`` trees sequentially, each to the gradient and Hessian of the current loss (Friedman, 2001)."""
    trees, margins = [], np.zeros(len(features))
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        gradient = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        nodes = np.zeros(len(features), np.int64)
        levels = []
        for level in range(depth):
            levels.append(
                _find_best_splits(features, nodes, 2**level, gradient, hessian, l2_reg)
            )
            nodes = _route_to_children(features, nodes, *levels[-1])
        leaves = (
            learning_rate
            * np.bincount(nodes, gradient, 2**depth)
            / (np.bincount(nodes, hessian, 2**depth) + l2_reg)
        )
        trees.append(Tree(levels, leaves))
        margins += leaves[nodes]
    return trees


def _route_to_children(
    features: np.ndarray,
    nodes: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        features[np.arange(len(features)), split_features[nodes]] > thresholds[nodes]
    )


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and threshold. A threshold above all values leaves the node unsplit."""
    shape = (node_count, features.shape[1], LEVELS)
    bin_indices = np.ravel_multi_index(
        (nodes[:, None], np.arange(shape[1]), features), shape
    ).ravel()
    left_gradient, left_hessian = (
        np.bincount(bin_indices, np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    right_gradient, right_hessian = (
        left[:, :, -1:] - left for left in (left_gradient, left_hessian)
    )
    gain = left_gradient**2 / (left_hessian + l2_reg) + right_gradient**2 / (
        right_hessian + l2_reg
    )
    return np.divmod(gain.reshape(node_count, -1).argmax(axis=1), LEVELS)
