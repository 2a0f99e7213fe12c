"""Gradient-boosted trees with monotonic constraints, flattened into node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from creditloom.llm.nbsvm import sigmoid


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``penalty`` is the L2 penalty on leaf values."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    penalty: float = 1.0


class FlatTrees(NamedTuple):
    """The nodes of all trees as parallel arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1. Traversal is vectorised over all rows and trees, one level at a time."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, goes_right.astype(np.intp)]
        return self.base + self.value[nodes].sum(axis=1)


class _Node(NamedTuple):
    feature: int
    threshold: float
    children: tuple[int, int]
    value: float


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingParams,
) -> FlatTrees:
    """Fit an ensemble by Newton boosting on the log loss.

    ``directions`` sets each feature's monotonic constraint on the margin: 1 for non-decreasing, -1 for non-increasing.
    Unless both classes are present, the margin is infinite, and negative only if all labels are 0.
    """
    if labels.all() or not labels.any():
        return _flatten(
            [_Node(0, 0.0, (0, 0), 0.0)], [0], 0, np.inf if labels.all() else -np.inf
        )
    base_margin = float(np.log(labels.mean() / (1 - labels.mean())))
    builder = _TreeBuilder(rows, np.array(directions), settings)
    order = np.argsort(rows, axis=0, kind="stable").T.copy()
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(settings.trees):
        probs = sigmoid(margins)
        roots.append(
            builder.grow(
                order,
                probs - labels,
                probs * (1 - probs),
                settings.depth,
                -np.inf,
                np.inf,
            )
        )
        margins += _flatten(builder.nodes, roots[-1:], settings.depth, 0.0).margins(
            rows
        )
    return _flatten(builder.nodes, roots, settings.depth, base_margin)


class _TreeBuilder:
    """Builds trees using exact greedy split finding and stores their nodes in a single list."""

    def __init__(
        self, rows: np.ndarray, directions: np.ndarray, settings: BoostingParams
    ):
        self.nodes: list[_Node] = []
        self._columns = rows.T.copy()
        self._directions = directions
        self._settings = settings

    def grow(
        self,
        order: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Add a subtree and return its root index. ``order`` holds its row indices, sorted by each feature.

        Leaf values are bounded by ``low`` and ``high``. A split on a constrained feature divides that range between its
        two children, so deeper splits cannot violate monotonicity.
        """
        grad = np.cumsum(gradients[order], axis=1)
        hess = np.cumsum(hessians[order], axis=1)
        value, loss = self._best_leaf(grad[0, -1], hess[0, -1], low, high)
        node_id = len(self.nodes)
        self.nodes.append(
            _Node(0, 0.0, (node_id, node_id), self._settings.learning_rate * value)
        )
        if depth == 0 or order.shape[1] < 2:
            return node_id
        left, left_loss = self._best_leaf(grad[:, :-1], hess[:, :-1], low, high)
        right, right_loss = self._best_leaf(
            grad[:, -1:] - grad[:, :-1], hess[:, -1:] - hess[:, :-1], low, high
        )
        values = np.take_along_axis(self._columns, order, axis=1)
        is_valid_split = (np.diff(values) > 1e-12) & (
            self._directions[:, None] * (right - left) >= 0
        )
        gains = np.where(is_valid_split, loss - left_loss - right_loss, 0)
        best = feature, split_index = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] < 1e-6:
            return node_id
        threshold = values[feature, split_index : split_index + 2].mean()
        midpoint = (left[best] + right[best]) / 2
        direction = self._directions[feature]
        child_bounds = (
            [(low, midpoint), (midpoint, high)][::direction]
            if direction
            else [(low, high)] * 2
        )
        goes_right = (self._columns[feature] > threshold)[order]
        children = tuple(
            self.grow(
                order[mask].reshape(len(order), -1),
                gradients,
                hessians,
                depth - 1,
                *bounds,
            )
            for mask, bounds in zip((~goes_right, goes_right), child_bounds)
        )
        self.nodes[node_id] = _Node(int(feature), float(threshold), children, 0.0)
        return node_id

    def _best_leaf(
        self, grad: np.ndarray, hess: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, ...]:
        """Return the bounded leaf value that minimises the second-order loss, along with that loss."""
        hess = hess + self._settings.penalty
        value = np.clip(-grad / hess, low, high)
        return value, value * (grad + hess * value / 2)


def _flatten(
    nodes: Sequence[_Node], roots: Sequence[int], depth: int, base_margin: float
) -> FlatTrees:
    return FlatTrees(
        *map(np.array, zip(*nodes)), np.array(roots, np.intp), depth, base_margin
    )
