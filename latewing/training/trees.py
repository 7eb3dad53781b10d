"""Fitted trees stored as NumPy arrays for cheap broadcasting and vectorized batch scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, tanh

from latewing.session import ship_library
from latewing.training.words import BIN_BITS, MAX_INPUTS, PackedTree, pack_bins

# Number of top levels where testing all rows at every node is cheaper than per-row node lookups.
_SWEPT_LEVELS = 4


class Tree(NamedTuple):
    """A decision tree as per-node arrays in level order. ``gain`` is a split's impurity decrease.

    A row goes to ``left + 1`` if its ``feature`` exceeds ``threshold``, and to ``left`` otherwise.
    A leaf's ``left`` points to itself, and no value exceeds its threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.left != np.arange(len(self.left))

    def leaves(self, features: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the leaf index of each given row. ``features`` has shape (features, rows)."""
        node = np.zeros(features.shape[1], np.uint8)
        first = 0
        last = 0
        for _ in range(_SWEPT_LEVELS):
            level = enumerate(self.left[first : last + 1].tolist(), first)
            first = last + 1
            for index, left in level:
                if left != index:
                    exceeds = (
                        features[self.feature[index]] > self.threshold[index]
                    ).view(np.uint8)
                    node += (exceeds + (left - index)) * (node == index).view(np.uint8)
                    last = left + 1
        node = node.take(row_indices).astype(np.intp)
        flat_values = features.ravel()
        feature_offsets = self.feature * features.shape[1]
        while last < len(self.left) - 1:
            flat_indices = feature_offsets.take(node)
            flat_indices += row_indices
            exceeds = flat_values.take(flat_indices) > self.threshold.take(
                node, mode="wrap"
            )
            node = self.left.take(node)
            node += exceeds
            last = self.left[: last + 1].max() + 1
        return node


@dataclass(frozen=True, eq=False)
class Ensemble(ABC):
    """Base class for tree ensembles that combine leaf values into a delay probability."""

    trees: list[Tree]

    @abstractmethod
    def probability(self, *features: Column) -> Column:
        """Return the delay probability. Feature values must be finite doubles."""

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's importance as its share of the total impurity decrease."""
        return _normalize(
            sum(self._removed(tree, num_features) for tree in self.trees)
        ).tolist()

    def save(self, folder: str) -> None:
        """Write the trees to a new Parquet folder, one row per tree."""
        columns = dict(zip(Tree._fields, map(list, zip(*self.trees))))
        table = pa.table({"number": range(len(self.trees)), **columns})
        SparkSession.active().createDataFrame(table).write.parquet(folder)

    @classmethod
    def load(cls, folder: str) -> Ensemble:
        """Load an ensemble written by ``save``."""
        table = SparkSession.active().read.parquet(folder).toArrow().sort_by("number")
        rows = zip(*(table[name] for name in Tree._fields))
        return cls([Tree(*(field.values.to_numpy() for field in row)) for row in rows])

    def _removed(self, tree: Tree, num_features: int) -> np.ndarray:
        return np.bincount(tree.feature, tree.gain, num_features)

    def _total(self, *features: Column) -> Column:
        scorer = self._broadcast

        def sum_leaves(*columns: pa.Array) -> pa.Array:
            return pa.array(
                scorer.value(np.stack([column.to_numpy() for column in columns]))
            )

        return arrow_udf(sum_leaves, "double")(*features)

    @cached_property
    def _broadcast(self) -> Broadcast:
        spark = SparkSession.active()
        ship_library(spark)
        return spark.sparkContext.broadcast(make_leaf_sum_fn(self.trees))


class AveragedTrees(Ensemble):
    """A random forest: leaf values are probabilities, averaged equally across trees."""

    def probability(self, *features: Column) -> Column:
        return self._total(*features) / len(self.trees)

    def _removed(self, tree: Tree, num_features: int) -> np.ndarray:
        return _normalize(super()._removed(tree, num_features))


class BoostedTrees(Ensemble):
    """Gradient-boosted trees: a row's leaf values sum to half the log odds."""

    def probability(self, *features: Column) -> Column:
        return (1 + tanh(self._total(*features))) / 2


def make_leaf_sum_fn(trees: list[Tree]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps a (features, rows) array to each row's sum of leaf values.

    If the trees fit the packing limits, each row is binned by the trees' split thresholds and
    packed into one 64-bit word for traversal.
    """
    features = np.concatenate([tree.feature[tree.is_split] for tree in trees])
    thresholds = np.concatenate([tree.threshold[tree.is_split] for tree in trees])
    borders = [
        np.unique(thresholds[features == n]) for n in range(features.max(initial=0) + 1)
    ]

    def pack_tree(tree: Tree) -> PackedTree | None:
        bins = np.choose(
            tree.feature, [edges.searchsorted(tree.threshold) for edges in borders]
        )
        return PackedTree.of(tree.feature, bins, tree.left)

    fits_in_word = len(borders) <= MAX_INPUTS and max(map(len, borders)) < 1 << BIN_BITS
    if fits_in_word and all(packed_trees := list(map(pack_tree, trees))):
        leaf_values = [
            tree.value[packed.ends] for tree, packed in zip(trees, packed_trees)
        ]
        return partial(
            _sum_leaves_from_packed_bins, borders, list(zip(packed_trees, leaf_values))
        )
    return partial(_sum_leaves_from_features, trees)


def _sum_leaves_from_packed_bins(
    borders: list[np.ndarray], walks: list[tuple], lines: np.ndarray
) -> np.ndarray:
    packed_bins = pack_bins(np.array(list(map(np.searchsorted, borders, lines))))
    return sum(leaf_values.take(tree.paths(packed_bins)) for tree, leaf_values in walks)


def _sum_leaves_from_features(trees: list[Tree], lines: np.ndarray) -> np.ndarray:
    row_indices = np.arange(lines.shape[1])
    return sum(tree.value.take(tree.leaves(lines, row_indices)) for tree in trees)


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)
