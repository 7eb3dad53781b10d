"""Boosting only builds histograms that cannot be derived from a node's parent and sibling."""

import numpy as np

from latewing.training import boosting
from latewing.training.binning import BinnedBlock
from latewing.training.growing import make_leaf_nodes


def test_histograms_only_count_rows_in_requested_nodes():
    tree = make_leaf_nodes(np.zeros(3))
    tree.left[0], tree.threshold[0] = 1, 29
    block = BinnedBlock(
        np.arange(32, dtype=np.uint8)[None], np.ones(32, np.uint8), np.arange(32)
    )
    ((counts, _),) = boosting._build_gradient_histograms(
        tree, np.array([2]), 1, [boosting._init_scores(block)]
    )
    assert counts.tolist() == [[[0] * 30 + [1, 1]]]
