"""Gradient boosting on a large training set, keeping one running score per row between stages."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from latewing.training.binning import BINS, BinnedRows, BinnedBlock
from latewing.training.growing import (
    CACHED,
    convert_bins_to_thresholds,
    split_level,
    make_leaf_nodes,
)
from latewing.training.trees import BoostedTrees, Tree

# Boosting stages between score checkpoints. Bounds recomputation after an executor is lost.
CHECKPOINT_EVERY = 30

# Targets lie in [-4, 4] and are quantized to integer units of ``_STEP`` so their sums are exact. A
# block's sum is less than half of ``_ONE_ROW``, so one double can pack both a count and a sum.
_STEP = 2.0**-18
_ONE_ROW = 2.0**37


class _ScoredBlock(NamedTuple):
    """A block's bins, -1/+1 labels, running scores (half log-odds) and next quantized targets."""

    bins: np.ndarray
    signs: np.ndarray
    scores: np.ndarray
    steps: np.ndarray


def fit_boosted_trees(
    dataset: BinnedRows, stages: int, max_depth: int, learning_rate: float
) -> BoostedTrees:
    """Fit the first tree to labels and the rest to the negative log-loss gradient, as in MLlib."""
    trees = []
    previous_scored = scored = dataset.blocks().map(_init_scores).persist(CACHED)
    try:
        for stage in range(stages):
            if stage:
                previous_scored = scored
                source = (
                    scored
                    if stage % CHECKPOINT_EVERY
                    else _checkpoint_scores(scored, dataset)
                )
                scored = source.map(partial(_update_scores, trees[-1])).persist(CACHED)
            tree = _fit_boosting_stage(scored, len(dataset.borders), max_depth)
            trees.append(
                tree._replace(value=tree.value * learning_rate) if stage else tree
            )
            if stage:
                previous_scored.unpersist()
    finally:
        previous_scored.unpersist()
        scored.unpersist()
    return BoostedTrees(
        [convert_bins_to_thresholds(tree, dataset.borders) for tree in trees]
    )


def _checkpoint_scores(
    scored: RDD[_ScoredBlock], dataset: BinnedRows
) -> RDD[_ScoredBlock]:
    """Checkpoint only the scores and rebuild the blocks; bins and labels are already stored."""
    scores = scored.map(lambda block: block.scores)
    scores.checkpoint()
    scores.count()
    return (
        dataset.blocks()
        .zip(scores)
        .map(lambda pair: _init_scores(pair[0])._replace(scores=pair[1]))
    )


def _fit_boosting_stage(
    scored: RDD[_ScoredBlock], features: int, max_depth: int
) -> Tree:
    """Fit one regression tree using histogram subtraction.

    Only the smaller child is aggregated; its sibling's histogram is derived from the parent's.
    """

    def aggregate_histograms(nodes: np.ndarray) -> np.ndarray:
        return scored.mapPartitions(
            partial(_build_gradient_histograms, tree, nodes, features)
        ).reduce(np.add)

    tree = make_leaf_nodes(np.zeros(1))
    histograms = aggregate_histograms(np.zeros(1, np.intp))
    for depth in count(1):
        counts, target_sums = histograms
        level_start = len(tree.left) - len(counts)
        candidate_features = np.indices(counts.shape[:2])[1]
        tree = split_level(
            tree, np.stack([counts, counts, target_sums * _STEP]), candidate_features, 1
        )
        parents = level_start + np.flatnonzero(tree.is_split[level_start:])
        if depth >= max_depth or not len(parents):
            return tree if max_depth else make_leaf_nodes(tree.value[:1])
        cumulative_counts = counts[parents - level_start, tree.feature[parents]].cumsum(
            axis=1
        )
        pair_indices = np.arange(len(parents))
        is_right_smaller = (
            2 * cumulative_counts[pair_indices, tree.threshold[parents]]
            > cumulative_counts[:, -1]
        )
        smaller_child_histograms = aggregate_histograms(
            tree.left[parents] + is_right_smaller
        )
        histograms = histograms[:, parents - level_start].repeat(2, axis=1)
        histograms[:, 2 * pair_indices + is_right_smaller] = smaller_child_histograms
        histograms[:, 2 * pair_indices + ~is_right_smaller] -= smaller_child_histograms


def _build_gradient_histograms(
    tree: Tree, nodes: np.ndarray, features: int, blocks: Iterable[_ScoredBlock]
) -> Iterator[np.ndarray]:
    """Yield row counts and quantized target sums by feature and bin for each leaf in ``nodes``."""
    node_offsets = np.full(len(tree.left), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * BINS
    histograms = np.zeros((2, features, len(nodes) * BINS), np.int64)
    for bins, _, _, targets in blocks:
        row_offsets = node_offsets.take(tree.leaves(bins, np.arange(len(targets))))
        if len(active_rows := np.flatnonzero(row_offsets >= 0)) < len(row_offsets):
            row_offsets, bins, targets = (
                row_offsets.take(active_rows),
                bins.take(active_rows, axis=1),
                targets.take(active_rows),
            )
        packed_weights = targets + _ONE_ROW
        packed_sums = np.stack(
            [
                np.bincount(
                    row_offsets + feature_bins, packed_weights, histograms.shape[2]
                )
                for feature_bins in bins
            ]
        )
        counts = np.rint(packed_sums / _ONE_ROW)
        histograms += np.stack([counts, packed_sums - counts * _ONE_ROW]).astype(
            np.int64
        )
    yield histograms.reshape(2, features, -1, BINS).transpose(0, 2, 1, 3)


def _init_scores(block: BinnedBlock) -> _ScoredBlock:
    signed_labels = 2 * block.labels.astype(np.int8) - 1
    return _ScoredBlock(
        block.bins,
        signed_labels,
        np.zeros(len(signed_labels), np.float32),
        _quantize_targets(signed_labels),
    )


def _update_scores(tree: Tree, block: _ScoredBlock) -> _ScoredBlock:
    leaf_values = tree.value.take(tree.leaves(block.bins, np.arange(len(block.signs))))
    scores = block.scores + leaf_values
    gradients = 2 * (block.signs - np.tanh(scores))
    return block._replace(
        scores=scores.astype(np.float32), steps=_quantize_targets(gradients)
    )


def _quantize_targets(targets: np.ndarray) -> np.ndarray:
    return np.rint(targets / _STEP).astype(np.int32)
