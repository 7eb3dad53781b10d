"""Histogram-based training of tree ensembles on a full dataset, without per-row, per-tree state.

Each tree level is one Spark job: tasks build histograms by node, feature and bin, which are summed
and searched for the best splits. A row's bootstrap weight in each tree is derived from its ID, and
all counts are integers, so the trees do not depend on how the data is partitioned.

The upper levels use histogram subtraction: only the smaller sibling's histogram is built, over all
features, and subtracting it from the parent's gives the other. At deeper levels, where there are
too many parents to cache, each node's histogram is built directly over its candidate features.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark import StorageLevel

from latewing.session import run_concurrently
from latewing.training.binning import BINS, BinnedRows, BinnedBlock
from latewing.training.trees import AveragedTrees, Tree
from latewing.training.words import (
    BIN_BITS,
    MAX_INPUTS,
    PackedTree,
    build_bin_bitsets,
    pack_bins,
    get_bit_offset,
)

# Approximate limit on the nodes per job. Each node's histogram takes up to 1 KB in every task.
NODES_PER_JOB = 1 << 16

# A job's histograms are cached for the next level if they cover at most this many nodes (3 KB each).
KEPT_NODES = 1 << 13

CACHED = StorageLevel.MEMORY_AND_DISK_DESER

# Lookup table of Poisson(1) bootstrap weights, indexed by the top 16 bits of a row's hash.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DRAWS = np.searchsorted(_POISSON, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
    np.uint8
)
_LEAST_DRAWN = np.uint32(np.count_nonzero(_DRAWS == 0) << 16)


class _Parents(NamedTuple):
    """Histograms of a level's split nodes, and each ``smaller`` child's index in the next level."""

    counts: np.ndarray | None
    smaller: np.ndarray

    @classmethod
    def of(cls, tree: Tree, stop: int, counts: np.ndarray) -> "_Parents":
        """Build from the ``counts`` (label, node, feature, bin) of the level ending at ``stop``."""
        level = np.arange(stop - counts.shape[1], stop)
        nodes = level[tree.is_split[level]]
        counts = counts[:, tree.is_split[level]]
        indices = np.arange(len(nodes))
        cumulative = counts[:, indices, tree.feature[nodes]].sum(axis=0).cumsum(axis=1)
        return cls(
            counts,
            2 * indices
            + (2 * cumulative[indices, tree.threshold[nodes]] > cumulative[:, -1]),
        )

    def children(self, smaller_counts: np.ndarray) -> np.ndarray:
        """Return all histograms of the next level, deriving the larger siblings by subtraction."""
        if self.counts is None:
            return smaller_counts
        counts = np.repeat(self.counts - smaller_counts, 2, axis=1)
        counts[:, self.smaller] = smaller_counts
        return counts


_ABOVE_ROOT = _Parents(None, np.zeros(1, np.intp))


def fit_random_forest(
    dataset: BinnedRows,
    class_weights: tuple[float, float],
    size: int,
    max_depth: int,
    min_leaf_rows: int,
    seed: int,
) -> AveragedTrees:
    """Fit ``size`` trees on bootstrap samples, using Gini impurity and sqrt feature sampling."""
    num_features = len(dataset.borders)

    def build_histograms(
        requests: dict[int, tuple], blocks: Iterable[BinnedBlock]
    ) -> Iterator[tuple]:
        blocks = list(blocks)
        packable = blocks if num_features <= MAX_INPUTS else []
        packed_blocks = [
            (pack_bins(bins) | labels, build_bin_bitsets(bins), hashes)
            for bins, labels, hashes in packable
        ]
        for number, (tree, nodes, inputs) in requests.items():
            multiplier = _make_rng(seed, number).integers(
                1 << 32, dtype=np.uint32
            ) | np.uint32(1)
            # Rows outside the requested nodes are counted in slot 0, which is discarded below.
            slots = np.zeros(len(tree.left), np.intp)
            slots[nodes] = np.arange(len(nodes)) + 1
            inputs = np.pad(inputs, ((1, 0), (0, 0)), "edge").T.astype(np.intp)
            if packed_blocks and (
                packed_tree := PackedTree.of(tree.feature, tree.threshold, tree.left)
            ):
                counts = _tally_words(
                    packed_blocks, packed_tree, slots, inputs, multiplier
                )
            else:
                counts = _build_bootstrap_histograms(
                    blocks, tree, slots, inputs, multiplier
                )
            counts = counts.reshape(len(counts), -1, 2, BINS)[:, 1:].transpose(
                2, 1, 0, 3
            )
            yield number, _downcast_integers(counts)

    def sample_level_features(number: int, tree: Tree, level_start: int) -> np.ndarray:
        return _sample_candidate_features(
            seed, number, level_start, len(tree.left), num_features
        )

    def split_nodes(tree: Tree, inputs: np.ndarray, counts: np.ndarray) -> Tree:
        on_time, delayed = counts.astype(float)
        weight = on_time * class_weights[0] + delayed * class_weights[1]
        bin_stats = np.stack([on_time + delayed, weight, delayed * class_weights[1]])
        return split_level(tree, bin_stats, inputs, min_leaf_rows)

    def aggregate_histograms(
        requests: dict[int, tuple], finalize: Callable[[int, np.ndarray], Any]
    ) -> list[tuple]:
        partition_counts = blocks.mapPartitions(partial(build_histograms, requests))
        totals = partition_counts.reduceByKey(
            partial(np.add, dtype=np.int64), partitionFunc=int
        )
        results = totals.map(lambda kv: (kv[0], finalize(*kv))).collect()
        totals.cleanShuffleDependencies()
        return results

    def grow_by_subtraction(
        parents: dict[int, _Parents],
    ) -> Iterator[tuple[int, np.ndarray]]:
        requests = {}
        all_features = _downcast_integers(np.arange(num_features))
        for number, tree_parents in parents.items():
            nodes = level_starts[number] + tree_parents.smaller
            requests[number] = (
                trees[number],
                nodes,
                np.tile(all_features, (len(nodes), 1)),
            )
        for number, counts in aggregate_histograms(
            requests, lambda _, counts: _downcast_integers(counts)
        ):
            tree, counts = trees[number], parents[number].children(counts)
            inputs = sample_level_features(number, tree, level_starts[number])
            candidate_counts = counts[:, np.arange(len(inputs))[:, None], inputs]
            trees[number], level_starts[number] = split_nodes(
                tree, inputs, candidate_counts
            ), len(tree.left)
            yield number, counts

    def grow_directly(tree_numbers: list[int]) -> None:
        requests = {}
        for number in tree_numbers:
            tree = trees[number]
            level_start = level_starts[number]
            inputs = _downcast_integers(
                sample_level_features(number, tree, level_start)
            )
            requests[number] = tree, np.arange(level_start, len(tree.left)), inputs
        for number, tree in aggregate_histograms(
            requests, lambda n, counts: split_nodes(*requests[n][::2], counts)
        ):
            trees[number], level_starts[number] = tree, len(trees[number].left)

    def grow_trees(group: np.ndarray) -> None:
        parents = dict.fromkeys(
            group.tolist() if num_features <= MAX_INPUTS else [], _ABOVE_ROOT
        )
        for _ in range(max(max_depth, 1)):
            level_sizes = np.array(
                [len(trees[number].left) - level_starts[number] for number in group]
            )
            if parents:
                parents = {
                    number: _Parents.of(trees[number], level_starts[number], counts)
                    for number, counts in grow_by_subtraction(parents)
                    if level_sizes.sum() <= KEPT_NODES
                    and level_starts[number] < len(trees[number].left)
                }
                continue
            jobs = np.where(
                level_sizes > 0, (level_sizes.cumsum() - 1) // NODES_PER_JOB, -1
            )
            for job in np.unique(jobs[jobs >= 0]):
                grow_directly(group[jobs == job].tolist())

    trees = [make_leaf_nodes(np.zeros(1))] * size
    level_starts = [0] * size
    blocks = dataset.blocks().persist(CACHED)
    try:
        # Grow the trees in two groups, so split finding for one overlaps with histogram building
        # for the other.
        run_concurrently(
            dataset.stored.sparkSession, grow_trees, np.array_split(np.arange(size), 2)
        )
    finally:
        blocks.unpersist()
    pruned = (
        _prune_tree(tree) if max_depth else make_leaf_nodes(tree.value[:1])
        for tree in trees
    )
    return AveragedTrees(
        [convert_bins_to_thresholds(tree, dataset.borders) for tree in pruned]
    )


def _make_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    return np.random.default_rng(
        np.random.SeedSequence(seed % (1 << 64), spawn_key=spawn_key)
    )


def _sample_candidate_features(
    seed: int, number: int, start: int, stop: int, features: int
) -> np.ndarray:
    """Sample the candidate split features for each node in ``[start, stop)`` of tree ``number``."""
    shuffled = (
        _make_rng(seed, number, start).random((stop - start, features)).argsort(axis=1)
    )
    return shuffled[:, : math.ceil(math.sqrt(features))]


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-int(values.max()) - 1))


def _build_bootstrap_histograms(
    blocks: list[BinnedBlock],
    tree: Tree,
    slots: np.ndarray,
    inputs: np.ndarray,
    multiplier: np.uint32,
) -> np.ndarray:
    """Count the bootstrap sample by node slot, label and bin for each row of ``inputs``."""
    counts = np.zeros((len(inputs), inputs.shape[1] * 2 * BINS))
    inputs, slots = inputs[:, slots], slots * 2 * BINS
    for bins, labels, hashes in blocks:
        sample_indices, sample_weights = _draw_bootstrap_sample(hashes, multiplier)
        node = tree.leaves(bins, sample_indices)
        slot = slots.take(node)
        slot += labels.take(sample_indices) * BINS
        for histogram, feature_offsets in zip(counts, inputs * len(labels)):
            flat_index = feature_offsets.take(node)
            flat_index += sample_indices
            np.add(slot, bins.ravel().take(flat_index), out=flat_index)
            histogram += np.bincount(flat_index, sample_weights, len(histogram))
    return counts


def _tally_words(
    blocks: list[tuple],
    walk: PackedTree,
    slots: np.ndarray,
    inputs: np.ndarray,
    multiplier: np.uint32,
) -> np.ndarray:
    """Compute the same counts as ``_build_bootstrap_histograms`` from bit-packed rows.

    Each block holds packed words, bin bitsets and row hashes. A word's lowest bit is the label.
    """
    counts, slots = (
        np.zeros((len(inputs), inputs.shape[1] * 2 * BINS)),
        slots[walk.ends],
    )
    shifts = [
        offsets[slots] if np.ptp(offsets) else offsets[:1]
        for offsets in get_bit_offset(inputs)
    ]
    is_requested, slots = slots > 0, slots * 2 * BINS
    for words, bitsets, hashes in blocks:
        top_paths, row_mask = walk.top_paths(bitsets, is_requested)
        sample_indices, sample_weights = _draw_bootstrap_sample(
            hashes, multiplier, row_mask[: len(hashes)]
        )
        words = words.take(sample_indices, mode="wrap")
        path = walk.paths(words, top_paths.take(sample_indices, mode="wrap"))
        words = words.view(np.int64)
        slot = slots.take(path, mode="wrap")
        flat_index = words & 1
        flat_index <<= BIN_BITS
        slot += flat_index
        for histogram, offsets in zip(counts, shifts):
            shift = (
                offsets.take(path, out=flat_index, mode="wrap")
                if len(offsets) > 1
                else offsets
            )
            np.right_shift(words, shift, out=flat_index)
            flat_index &= BINS - 1
            flat_index += slot
            histogram += np.bincount(flat_index, sample_weights, len(histogram))
    return counts


def _draw_bootstrap_sample(
    hashes: np.ndarray, multiplier: np.uint32, row_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of a tree's bootstrap sample, filtered by ``row_mask``."""
    tree_hashes = hashes * multiplier
    indices = np.flatnonzero((tree_hashes >= _LEAST_DRAWN) & row_mask)
    return indices, _DRAWS.take(
        tree_hashes.take(indices, mode="wrap") >> 16, mode="wrap"
    ).astype(float)


def split_level(
    tree: Tree,
    bin_stats: np.ndarray,
    candidate_features: np.ndarray,
    min_leaf_rows: int,
) -> Tree:
    """Apply the split with the largest variance reduction, if any, to each node of the last level.

    ``bin_stats`` holds row counts, weights and weighted targets by node, candidate feature and bin.
    For binary labels Gini impurity is twice the variance, so both criteria choose the same split.
    """
    nodes = np.arange(len(candidate_features))
    level_start = len(tree.left) - len(candidate_features)
    cumulative = bin_stats.cumsum(axis=-1)
    row_counts, weights, targets = np.stack(
        [cumulative, cumulative[..., -1:] - cumulative], axis=1
    )
    means = np.divide(
        targets, weights, out=np.zeros_like(targets), where=row_counts > 0
    )
    is_valid = row_counts.min(axis=0) >= max(min_leaf_rows, 1)
    numerator = weights[0] * weights[1] * (means[0] - means[1]) ** 2
    gains = np.divide(
        numerator, weights[0] + weights[1], out=np.zeros_like(numerator), where=is_valid
    )
    best_candidate, best_bin = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), BINS
    )
    has_gain = gains[nodes, best_candidate, best_bin] > 0
    nodes = nodes[has_gain]
    best_candidate = best_candidate[has_gain]
    best_bin = best_bin[has_gain]

    children = make_leaf_nodes(means[:, nodes, best_candidate, best_bin].T.ravel())
    new_tree = Tree(*map(np.concatenate, zip(tree, children)))
    new_tree.value[level_start : len(tree.left)] = means[0, :, 0, -1]
    new_tree.feature[level_start + nodes] = candidate_features[nodes, best_candidate]
    new_tree.threshold[level_start + nodes] = best_bin
    new_tree.left[level_start + nodes] = np.arange(
        len(tree.left), len(new_tree.left), 2
    )
    new_tree.gain[level_start + nodes] = gains[nodes, best_candidate, best_bin]
    return new_tree._replace(
        left=np.where(new_tree.gain > 0, new_tree.left, np.arange(len(new_tree.left)))
    )


def make_leaf_nodes(values: np.ndarray) -> Tree:
    count = len(values)
    thresholds = np.full(count, BINS - 1, np.uint8)
    return Tree(
        np.zeros(count, np.intp), thresholds, np.arange(count), values, np.zeros(count)
    )


def _prune_tree(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same class into their parent, as MLlib's forests do."""
    is_split = tree.is_split
    predicts_delay = tree.value > 0.5
    keep_mask = np.ones(len(is_split), bool)
    for node in np.flatnonzero(is_split)[::-1]:
        left = tree.left[node]
        if (
            not (is_split[left] or is_split[left + 1])
            and predicts_delay[left] == predicts_delay[left + 1]
        ):
            is_split[node] = keep_mask[left] = keep_mask[left + 1] = False
    pruned = Tree(
        *(
            np.where(is_split, *pair)[keep_mask]
            for pair in zip(tree, make_leaf_nodes(tree.value))
        )
    )
    return pruned._replace(left=(keep_mask.cumsum() - 1)[pruned.left])


def convert_bins_to_thresholds(tree: Tree, bin_edges: np.ndarray) -> Tree:
    """Convert a tree's split thresholds from bin indices to raw feature values."""
    return tree._replace(threshold=bin_edges[tree.feature, tree.threshold])
