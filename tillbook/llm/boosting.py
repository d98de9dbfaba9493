"""Gradient-boosted trees with monotonic constraints, stored as flat arrays for vectorized batch scoring."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillbook.llm.statistics import LabelledExamples, logistic


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for histogram-based gradient boosting with logistic loss."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    ridge: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 128


class Forest(NamedTuple):
    """A tree ensemble with all nodes in one set of arrays. A leaf's left and right children point to itself."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row by traversing all trees together, one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.base + self.value[nodes].sum(axis=1)


class _Split(NamedTuple):
    feature: int
    cut: int
    middle_value: float


def _compute_split_thresholds(features: np.ndarray, n_bins: int) -> np.ndarray:
    """Return candidate thresholds per feature: quantiles, plus evenly spaced values to cover the gaps between them."""
    fractions = np.linspace(0, 1, n_bins // 2)
    uniform_grid = features.min(axis=0) + fractions[:, None] * np.ptp(features, axis=0)
    return np.sort(
        np.vstack([np.quantile(features, fractions, axis=0), uniform_grid]), axis=0
    ).T


class _TreeBuilder:
    """Builds trees and appends their nodes to a shared list.

    A split on a constrained feature must give child values that satisfy the monotonic constraint. Their midpoint
    then bounds both subtrees, so that no deeper split can violate the constraint.
    """

    def __init__(
        self,
        examples: LabelledExamples,
        constraints: np.ndarray,
        config: BoostingConfig,
    ):
        self.is_good = examples.is_good
        self.directions = constraints
        self.settings = config
        self.thresholds = _compute_split_thresholds(examples.features, config.bins)
        self.bins = np.array(
            [
                np.searchsorted(*pair)
                for pair in zip(self.thresholds, examples.features.T)
            ]
        )
        self.log_odds = np.full(len(self.is_good), examples.log_odds)
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        probs = logistic(self.log_odds)
        grad_stats = np.array(
            [self.is_good - probs, probs * (1 - probs), np.ones_like(probs)]
        )
        return self._grow(
            np.arange(len(probs)), grad_stats, self.settings.depth, (-np.inf, np.inf)
        )

    def _value_and_gain(
        self, totals: np.ndarray, limits: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        neg_gradient = totals[0]
        hessian = totals[1] + self.settings.ridge
        value = np.clip(neg_gradient / hessian, *limits)
        return value, neg_gradient * value - hessian * value**2 / 2

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, limits: tuple
    ) -> _Split | None:
        bins = self.bins[:, rows]
        n_bins = self.thresholds.shape[1] + 1
        cumulative = np.cumsum(
            [[np.bincount(row, stat, n_bins) for row in bins] for stat in grad_stats],
            axis=2,
        )
        left = cumulative[:, :, :-1]
        parent = cumulative[:, :, -1:]
        right = parent - left
        left_value, left_gain = self._value_and_gain(left, limits)
        right_value, right_gain = self._value_and_gain(right, limits)
        is_valid = self.directions[:, None] * (right_value - left_value) >= 0
        is_valid &= np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._value_and_gain(parent, limits)[1],
            0,
        )
        if gains.max() <= 1e-9:
            return None
        feature = gains.max(axis=1).argmax()
        tied_bins = np.flatnonzero(gains[feature] == gains.max())
        split_bin = tied_bins[len(tied_bins) // 2]
        return _Split(
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )

    def _grow(
        self, rows: np.ndarray, grad_stats: np.ndarray, depth: int, limits: tuple
    ) -> int:
        split = self._best_split(rows, grad_stats, limits) if depth else None
        if split is None:
            value = (
                self.settings.learning_rate
                * self._value_and_gain(grad_stats.sum(axis=1), limits)[0]
            )
            self.log_odds[rows] += value
            node = (0, 0.0, len(self.nodes), len(self.nodes), value)
        else:
            lower = (limits[0], split.middle_value)
            upper = (split.middle_value, limits[1])
            child_limits = {1: (lower, upper), 0: (limits, limits), -1: (upper, lower)}[
                self.directions[split.feature]
            ]
            goes_left = self.bins[split.feature, rows] <= split.cut
            children = [
                self._grow(rows[mask], grad_stats[:, mask], depth - 1, bounds)
                for mask, bounds in zip((goes_left, ~goes_left), child_limits)
            ]
            node = (
                split.feature,
                self.thresholds[split.feature, split.cut],
                *children,
                0.0,
            )
        self.nodes.append(node)
        return len(self.nodes) - 1


def fit_forest(
    examples: LabelledExamples,
    constraints: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees with per-feature monotonic ``constraints``: 1 is non-decreasing, -1 is non-increasing.

    If the examples do not include both classes, there is nothing to learn, and the forest scores every row as good.
    """
    if not examples.has_both_kinds:
        return Forest(np.inf, 0, *np.zeros((6, 0), np.int64))
    builder = _TreeBuilder(examples, constraints, config)
    roots = np.array([builder.add_tree() for _ in range(config.trees)])
    return Forest(
        examples.log_odds, config.depth, roots, *map(np.array, zip(*builder.nodes))
    )
