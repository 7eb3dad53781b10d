"""Tests for tree scoring, which uses one machine word per row where the trees allow it."""

import numpy as np
import pytest

from latewing.training.trees import Tree, make_leaf_sum_fn


@pytest.mark.parametrize("features, values", [(11, 31), (12, 31), (2, 90)])
def test_leaf_sums_match_naive_traversal(features, values):
    rng, trees = np.random.default_rng(0), []
    for num_splits in (0, 5, 300):
        nodes = np.arange(2 * num_splits + 1)
        is_split = nodes < num_splits
        feature = rng.integers(features, size=len(nodes)) * is_split
        threshold = np.where(is_split, rng.integers(values, size=len(nodes)), np.inf)
        left = np.where(is_split, 2 * nodes + 1, nodes)
        trees.append(Tree(feature, threshold, left, rng.random(len(nodes)), is_split))
    feature_matrix = rng.integers(-1, values + 2, (features, 2000)).astype(float)
    expected = sum(
        tree.value[tree.leaves(feature_matrix, np.arange(2000))] for tree in trees
    )
    assert make_leaf_sum_fn(trees)(feature_matrix).tolist() == expected.tolist()
