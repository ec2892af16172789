"""Gradient-boosted trees with logistic loss and monotonic constraints, stored as flat node arrays.

Splits are chosen from histograms of second-order gradients, as in Chen and Guestrin, "XGBoost: A Scalable Tree
Boosting System" (2016).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_N_BINS = 128


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 60
    max_depth: int = 3
    learning_rate: float = 0.2
    l2_penalty: float = 1.0
    min_leaf_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """The nodes of a tree ensemble. A row goes to node ``left``, or ``left + 1`` if its feature exceeds the threshold.

    Leaves have an infinite threshold and point to themselves, so traversal can be vectorized over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return self.bias + self.value[nodes].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit the ensemble with per-feature monotonic ``constraints``: 1 non-decreasing, -1 non-increasing, 0 unconstrained.

    If either class has no examples, no trees are built and every margin is 0.
    """
    nodes, roots, bias = [], [], 0.0
    if labels.any() and not labels.all():
        bias = float(np.log(labels.sum() / (~labels).sum()))
        builder = _TreeBuilder(features, constraints, settings)
        margins = np.full(len(labels), bias)
        for _ in range(settings.n_trees):
            probabilities = sigmoid(margins)
            roots.append(len(nodes))
            margins += builder.grow(
                probabilities - labels, probabilities * (1 - probabilities), nodes
            )
    feature, threshold, left, value = np.array(nodes).reshape(-1, 4).T
    return Forest(
        feature.astype(int),
        threshold,
        left.astype(int),
        value,
        np.array(roots, int),
        settings.max_depth,
        bias,
    )


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ) -> None:
        self._features = features
        self._directions = constraints
        self._settings = settings
        edges = np.quantile(features, np.arange(1, _N_BINS) / _N_BINS, axis=0)
        self._bins = np.column_stack(
            [
                np.searchsorted(column_edges, column)
                for column_edges, column in zip(edges.T, features.T)
            ]
        )

    def grow(
        self, gradients: np.ndarray, hessians: np.ndarray, nodes: list
    ) -> np.ndarray:
        """Append one tree to ``nodes`` and return its contribution to each example's margin."""
        margin_updates = np.zeros(len(gradients))
        stack = [(len(nodes), np.arange(len(gradients)), 0, (-np.inf, np.inf))]
        nodes.append(None)
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self._settings.max_depth and self._best_split(
                rows, gradients[rows], hessians[rows], bounds
            )
            if not split:
                value, _ = self._value_and_gain(
                    gradients[rows].sum(), hessians[rows].sum(), bounds
                )
                margin_updates[rows] = leaf_value = value * self._settings.learning_rate
                nodes[node] = (0, np.inf, node, leaf_value)
                continue
            left_mask = self._bins[rows, split.feature] <= split.last_left_bin
            values = self._features[rows, split.feature]
            nodes[node] = (
                split.feature,
                (values[left_mask].max() + values[~left_mask].min()) / 2,
                len(nodes),
                0.0,
            )
            # Enforce monotonicity: leaf values on one side of a constrained split must not exceed any on the other.
            below = (bounds[0], split.middle_value)
            above = (split.middle_value, bounds[1])
            bounds_per_child = {
                0: (bounds, bounds),
                1: (below, above),
                -1: (above, below),
            }[self._directions[split.feature]]
            for child_mask, child_bounds in zip(
                (left_mask, ~left_mask), bounds_per_child
            ):
                stack.append((len(nodes), rows[child_mask], depth + 1, child_bounds))
                nodes.append(None)
        return margin_updates

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple,
    ) -> _Split | None:
        bins = self._bins[rows].T
        left_gradient, left_hessian = (
            np.array([np.bincount(column, values, _N_BINS) for column in bins]).cumsum(
                axis=1
            )
            for values in (gradients, hessians)
        )
        gradient = gradients.sum()
        hessian = hessians.sum()
        left_value, left_gain = self._value_and_gain(
            left_gradient, left_hessian, bounds
        )
        right_value, right_gain = self._value_and_gain(
            gradient - left_gradient, hessian - left_hessian, bounds
        )
        is_valid = (
            np.minimum(left_hessian, hessian - left_hessian)
            >= self._settings.min_leaf_weight
        )
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._value_and_gain(gradient, hessian, bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            _Split(*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _value_and_gain(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        regularized_hessian = hessian + self._settings.l2_penalty
        value = np.clip(-gradient / regularized_hessian, *bounds)
        return value, -value * (gradient + regularized_hessian * value / 2)
