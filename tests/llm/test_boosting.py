"""Tests for gradient-boosted trees."""

import numpy as np
import pytest

from funnelmart.llm.boosting import BoostingConfig, fit_forest


def test_learned_feature_interaction_generalizes_to_holdout():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    forest = fit_forest(features[:3000], labels[:3000])
    assert ((forest.probability(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.98


def test_vectorized_scoring_matches_tree_traversal():
    features = np.random.default_rng(1).integers(0, 6, size=(300, 4)).astype(float)
    forest = fit_forest(
        features, features.sum(axis=1) > 10, settings=BoostingConfig(trees=10)
    )

    def traverse_tree(row, node):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    margins = np.array(
        [sum(traverse_tree(row, root) for root in forest.roots) for row in features]
    )
    assert forest.probability(features) == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    features = np.random.default_rng(2).uniform(size=(2000, 2))
    labels = (
        np.sin(12 * features[:, 0]) + direction * (features[:, 0] - 0.5)
        > features[:, 1]
    )
    grid = np.stack(np.meshgrid(np.linspace(0, 1, 200), np.linspace(0, 1, 20)), axis=-1)

    def fit_slopes(constraints):
        probabilities = fit_forest(features, labels, constraints).probability(
            grid.reshape(-1, 2)
        )
        return direction * np.diff(probabilities.reshape(20, 200))

    assert fit_slopes([0, 0]).min() < -0.01
    assert (
        fit_slopes([direction, 0]).min() >= -1e-12
        and fit_slopes([direction, 0]).max() > 0.01
    )


def test_fits_empty_and_single_class_training_data():
    test_features = np.zeros((1, 2))
    assert fit_forest(np.empty((0, 2)), np.empty(0)).probability(test_features) == [0.5]
    assert fit_forest(np.ones((50, 2)), np.ones(50)).probability(test_features) > 0.95
