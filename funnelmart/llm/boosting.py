"""Gradient-boosted trees for binary classification, with optional monotonic constraints.

Trees are trained on an in-memory sample using histograms and second-order gains (Chen and
Guestrin, 2016). All nodes are stored in a few flat arrays, so a task can score a whole batch
against all trees with one array lookup per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from funnelmart.llm.arrays import sigmoid

_MAX_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    leaf_penalty: float = 1.0
    min_gain: float = 0.01


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row at node ``n`` moves to ``left[n]``, or to ``left[n] + 1`` if its ``feature[n]`` value
    exceeds ``threshold[n]``. A leaf points to itself and adds ``value[n]`` to the margin.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def _compute_bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return fewer than ``_MAX_BINS`` thresholds, each the midpoint of adjacent distinct values."""
    distinct = np.unique(values)
    lower_indices = np.arange(len(distinct) - 1)
    if len(distinct) > _MAX_BINS:
        quantiles = np.quantile(
            values, np.arange(1, _MAX_BINS) / _MAX_BINS, method="lower"
        )
        lower_indices = np.intersect1d(
            lower_indices, np.searchsorted(distinct, quantiles)
        )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _TreeBuilder:
    """Builds trees into a flat list of (feature, threshold, left, value) nodes."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        settings: BoostingConfig,
    ):
        self.labels = labels
        self.directions = constraints[:, None]
        self.settings = settings
        self.cuts = [_compute_bin_thresholds(column) for column in features.T]
        self.bins = np.stack(
            [np.searchsorted(*pair) for pair in zip(self.cuts, features.T)]
        )
        base_margin = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        self.margins = np.full(len(labels), base_margin)
        self.roots = [0]
        self.nodes = [(0, np.inf, 0, base_margin)]

    def add_tree(self) -> None:
        probs = sigmoid(self.margins)
        self.slope, self.curvature = probs - self.labels, probs * (1 - probs)
        self.roots.append(len(self.nodes))
        self.nodes.append(None)
        self._grow(
            self.roots[-1],
            np.arange(len(probs)),
            self.settings.depth,
            (-np.inf, np.inf),
        )

    def _step(self, gradient_sum, hessian_sum, bounds):
        """Return the optimal leaf value within ``bounds`` and its gain (loss reduction)."""
        regularized_hessian = hessian_sum + self.settings.leaf_penalty
        value = np.clip(-gradient_sum / regularized_hessian, *bounds)
        return value, -value * (gradient_sum + 0.5 * regularized_hessian * value)

    def _best_split(self, rows, bounds):
        """Return the gain, feature, bin and mean child value of the best valid split."""
        bins = self.bins[:, rows]
        left_sums = np.cumsum(
            [
                [np.bincount(column, weights, _MAX_BINS) for column in bins]
                for weights in (self.slope[rows], self.curvature[rows], None)
            ],
            axis=2,
        )
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_gain = self._step(left_sums[0], left_sums[1], bounds)
        right_value, right_gain = self._step(right_sums[0], right_sums[1], bounds)
        is_valid = (
            np.minimum(left_sums[2], right_sums[2]) >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions * (right_value - left_value) >= 0
        gain = np.where(is_valid, left_gain + right_gain, -np.inf)
        best = np.unravel_index(np.argmax(gain), gain.shape)
        return gain[best], *best, (left_value[best] + right_value[best]) / 2

    def _grow(self, node, rows, depth, bounds) -> None:
        value, leaf_gain = self._step(
            self.slope[rows].sum(), self.curvature[rows].sum(), bounds
        )
        if depth:
            split_gain, feature, split_bin, midpoint = self._best_split(rows, bounds)
        if not depth or split_gain - leaf_gain < self.settings.min_gain:
            self.nodes[node] = (0, np.inf, node, self.settings.learning_rate * value)
            self.margins[rows] += self.settings.learning_rate * value
            return

        # Bound both subtrees of a monotonic split at the midpoint so their leaf values cannot cross.
        lower_range = (bounds[0], midpoint)
        upper_range = (midpoint, bounds[1])
        child_bounds = {
            0: (bounds, bounds),
            1: (lower_range, upper_range),
            -1: (upper_range, lower_range),
        }
        left_bounds, right_bounds = child_bounds[self.directions[feature, 0]]
        left = len(self.nodes)
        goes_left = self.bins[feature, rows] <= split_bin
        self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
        self.nodes += [None, None]
        self._grow(left, rows[goes_left], depth - 1, left_bounds)
        self._grow(left + 1, rows[~goes_left], depth - 1, right_bounds)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: Sequence[int] | None = None,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit gradient-boosted trees to finite ``features`` and 0/1 ``labels`` with logistic loss.

    A monotonic constraint of 1 makes the probability non-decreasing in that feature, and -1 makes
    it non-increasing. With no training rows, every predicted probability is 0.5.
    """
    constraints = (
        np.zeros(features.shape[1], int)
        if monotonic_constraints is None
        else np.array(monotonic_constraints)
    )
    builder = _TreeBuilder(features, labels.astype(float), constraints, settings)
    for _ in range(settings.trees):
        builder.add_tree()
    return Forest(
        np.array(builder.roots), *map(np.array, zip(*builder.nodes)), settings.depth
    )
