"""Bit-packed tree traversal: each row's bins share one 64-bit word and are read by bit shifts.

Descending one level takes one lookup per row, compared with four for per-feature arrays. The top
levels have so few nodes that splitting row bitsets, 64 rows at a time, is cheaper still.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BIN_BITS = 5

# Features are packed from the most significant bit down, leaving the lowest nine bits clear.
MAX_INPUTS = 11

# A path is encoded as a 16-bit integer with one bit per level.
_MAX_LEVELS = 15
_TOP_BIN_SHIFT = 64 - BIN_BITS

# Number of top levels that can be traversed with row bitsets. Their paths fit in a byte.
_BITSET_LEVELS = 7


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack a (features, rows) bin array into one word per row, up to ``MAX_INPUTS`` features."""
    packed_bins = np.zeros(bins.shape[1], np.uint64)
    for feature, feature_bins in enumerate(bins):
        packed_bins |= feature_bins.astype(np.uint64) << get_bit_offset(feature)
    return packed_bins


def build_bin_bitsets(bins: np.ndarray) -> np.ndarray:
    """Build one bitset per (feature, bin) pair, in order, marking the rows that exceed the bin."""
    padded = np.pad(bins, ((0, 0), (0, -bins.shape[1] % 64)))
    bin_ids = np.arange(1 << BIN_BITS, dtype=np.uint8)[:, None]
    return np.vstack([np.packbits(values > bin_ids, axis=1) for values in padded]).view(
        np.uint64
    )


def get_bit_offset(feature: int | np.ndarray) -> int | np.ndarray:
    """Return the bit offset of a feature's bin within a packed word."""
    return _TOP_BIN_SHIFT - feature * BIN_BITS


class PackedTree(NamedTuple):
    """A tree as split ``tests`` by level and path, with ``ends`` mapping full paths to leaves.

    A test's lowest six bits hold the left shift that moves the node's feature to the top of a word.
    The row goes right if the shifted word exceeds the test. For the top levels, ``cuts`` indexes
    the output of ``build_bin_bitsets`` to select the rows that go right.
    """

    tests: list[np.ndarray]
    cuts: list[np.ndarray]
    ends: np.ndarray

    @classmethod
    def of(
        cls, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray
    ) -> PackedTree | None:
        """Pack a tree whose thresholds are bin indices, or return None if it is too deep."""
        node_tests = threshold.astype(np.uint64) << _TOP_BIN_SHIFT | np.uint64(
            (1 << _TOP_BIN_SHIFT) - 64
        )
        node_tests |= (feature * BIN_BITS).astype(np.uint64)
        tests, cuts, nodes = [], [], np.zeros(1, np.intp)
        while (is_split := left[nodes] != nodes).any():
            if len(tests) == _MAX_LEVELS:
                return None
            tests.append(node_tests[nodes])
            cuts.append((feature[nodes] << BIN_BITS) + threshold[nodes])
            nodes = np.column_stack([left[nodes], left[nodes] + is_split]).ravel()
        return cls(tests, cuts[:_BITSET_LEVELS], nodes)

    def top_paths(
        self, bitsets: np.ndarray, leaf_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's path through the top levels, and whether it can reach a target leaf.

        ``leaf_mask`` marks the target entries of ``ends``.
        """
        node_rows = ~np.zeros_like(bitsets[:1])
        path = np.zeros(64 * bitsets.shape[1], np.uint8)
        for cuts in self.cuts:
            parent_rows = node_rows
            node_rows = np.empty((2 * len(cuts), bitsets.shape[1]), np.uint64)
            right_rows = bitsets.take(cuts, axis=0)
            right_rows &= parent_rows
            np.bitwise_xor(parent_rows, right_rows, out=node_rows[::2])
            node_rows[1::2] = right_rows
            path += path
            path += _union_mask(right_rows)
        return path, _union_mask(
            node_rows[leaf_mask.reshape(len(node_rows), -1).any(axis=1)]
        ).view(bool)

    def paths(
        self, packed_bins: np.ndarray, prefix: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's path as an index into ``ends``.

        Pass the paths from ``top_paths`` as ``prefix`` to skip the top levels.
        """
        path = (
            np.zeros(len(packed_bins), np.uint16)
            if prefix is None
            else prefix.astype(np.uint16)
        )
        shifted = np.empty_like(packed_bins)
        for tests in self.tests[0 if prefix is None else len(self.cuts) :]:
            test = tests.take(path, mode="wrap") if len(tests) > 1 else tests
            np.left_shift(
                packed_bins, np.bitwise_and(test, 63, out=shifted), out=shifted
            )
            path += path
            path += shifted > test
        return path.astype(np.intp)


def _union_mask(bitsets: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(bitsets).view(np.uint8))
