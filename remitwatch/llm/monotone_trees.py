"""Gradient-boosted trees with per-feature monotonic constraints.

MLlib's trees do not support these constraints. The trees here are fitted on a bounded sample and stored as flat
node arrays, so a task can run vectorized inference on a whole batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    tree_count: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    least_leaf_rows: int = 5
    leaf_penalty: float = 1.0


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as flat node arrays. Rows go left if feature <= threshold; leaves point to themselves."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of the feature matrix."""
        node_ids = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[node_ids], axis=1)
            node_ids = np.where(
                values <= self.threshold[node_ids],
                self.left[node_ids],
                self.right[node_ids],
            )
        return logistic(self.base + self.value[node_ids].sum(axis=1))


class _Booster:
    """Newton boosting with log loss on binned features."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        settings: BoostingSettings,
    ):
        self._labels = labels
        self._directions = np.array(directions)
        self._settings = settings
        self._features = features
        quantiles = np.linspace(0, 1, settings.bins + 1)[1:-1]
        self._binned = np.array(
            [
                np.searchsorted(np.quantile(column, quantiles), column)
                for column in features.T
            ]
        )
        self.base = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        self._log_odds = np.full(len(labels), self.base)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self) -> int:
        probs = logistic(self._log_odds)
        self._terms = np.array(
            [self._labels - probs, probs * (1 - probs), np.ones(len(probs))]
        )
        return self._grow(np.arange(len(probs)), self._settings.depth, -np.inf, np.inf)

    def _step(
        self, totals: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``[low, high]`` and the resulting loss reduction."""
        neg_gradient = totals[0]
        hessian = totals[1] + self._settings.leaf_penalty
        value = np.clip(neg_gradient / hessian, low, high)
        return value, neg_gradient * value - hessian * value**2 / 2

    def _grow(self, row_ids: np.ndarray, depth: int, low: float, high: float) -> int:
        """Grow a subtree with leaf values in ``[low, high]`` and return the index of its root."""
        row_stats = self._terms[:, row_ids]
        num_bins = self._settings.bins
        totals = row_stats.sum(axis=1)
        value, gain = self._step(totals, low, high)
        if depth:
            binned = self._binned[:, row_ids]
            left_totals = np.array(
                [
                    [np.bincount(column, stat, num_bins) for column in binned]
                    for stat in row_stats
                ]
            ).cumsum(axis=2)
            right_totals = totals[:, None, None] - left_totals
            (left_value, left_gain), (right_value, right_gain) = self._step(
                left_totals, low, high
            ), self._step(right_totals, low, high)
            is_valid_split = (
                np.minimum(left_totals[2], right_totals[2])
                >= self._settings.least_leaf_rows
            )
            is_valid_split &= (
                self._directions[:, None] * (right_value - left_value) >= 0
            )
            split_gains = np.where(is_valid_split, left_gain + right_gain - gain, 0)
            best_split = np.unravel_index(split_gains.argmax(), split_gains.shape)
            if split_gains[best_split] > 1e-3:
                feature = best_split[0]
                left_mask = binned[best_split[0]] <= best_split[1]
                # Bound the child values at the midpoint so that deeper splits cannot violate monotonicity.
                midpoint = (left_value[best_split] + right_value[best_split]) / 2
                direction = self._directions[feature]
                child_bounds = (
                    [(low, midpoint), (midpoint, high)][::direction]
                    if direction
                    else [(low, high)] * 2
                )
                child_row_ids = row_ids[left_mask], row_ids[~left_mask]
                children = [
                    self._grow(ids, depth - 1, *bounds)
                    for ids, bounds in zip(child_row_ids, child_bounds)
                ]
                threshold = (
                    self._features[child_row_ids[0], feature].max()
                    + self._features[child_row_ids[1], feature].min()
                ) / 2
                self.nodes.append((feature, threshold, *children, 0.0))
                return len(self.nodes) - 1
        leaf_value = self._settings.learning_rate * float(value)
        leaf_id = len(self.nodes)
        self._log_odds[row_ids] += leaf_value
        self.nodes.append((0, 0.0, leaf_id, leaf_id, leaf_value))
        return leaf_id


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit a binary classifier on 0/1 labels, subject to monotonic constraints.

    Predictions are non-decreasing in features with direction 1 and non-increasing in those with direction -1.
    If the training set is empty, the model always predicts 0.5.
    """
    if not len(labels):
        return Forest(0.0, 0, *(np.empty(0, np.int64) for _ in range(6)))
    booster = _Booster(features, labels, directions, settings)
    roots = np.array([booster.add_tree() for _ in range(settings.tree_count)])
    return Forest(
        booster.base, settings.depth, roots, *map(np.array, zip(*booster.nodes))
    )
