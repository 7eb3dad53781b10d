"""Cross-polytope LSH: rotate a unit vector and hash it to the nearest signed axis."""

import math
from dataclasses import dataclass

import numpy as np

_ROUNDS = 3


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    width = vectors.shape[1]
    columns = vectors.T
    for _ in range(width.bit_length() - 1):
        even, odd = columns[::2], columns[1::2]
        columns = np.concatenate([even + odd, even - odd])
    return columns.T / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables of ``2 ** bits`` buckets each, with bucket IDs consecutive across tables.

    A bucket ID concatenates the axis indices of as many polytopes as are needed to fill ``bits``.
    The last polytope uses only as many coordinates as the remaining bits can encode.
    """

    dimensions: int
    bits: int
    tables: int
    seed: int

    def buckets(self, unit_vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the nearest buckets by (vector, table, rank); rank 0 is the vector's own bucket."""
        per_table = [
            self._nearest(unit_vectors, table, num_probes)
            for table in range(self.tables)
        ]
        return np.stack(per_table, axis=1)

    def _nearest(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        width = 1 << (self.dimensions - 1).bit_length()
        padded = np.pad(unit_vectors, ((0, 0), (0, width - self.dimensions)))
        buckets = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        for polytope, bits_left in enumerate(range(self.bits, 0, -width.bit_length())):
            bits = min(bits_left, width.bit_length())
            rotated = self._rotate(padded, table, polytope)[:, : 1 << (bits - 1)]
            axis_costs, axes = _select_lowest_costs(
                np.hstack([-rotated, rotated]), num_probes
            )
            # Prune combinations: rank pair (i, j) is dominated by (i + 1) * (j + 1) - 1 others.
            ranks = np.outer(
                np.arange(costs.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            prefix, axis = np.nonzero(ranks <= num_probes)
            costs, selected = _select_lowest_costs(
                costs[:, prefix] + axis_costs[:, axis], num_probes
            )
            buckets = np.take_along_axis(
                buckets[:, prefix] << bits | axes[:, axis], selected, 1
            )
        return buckets

    def _rotate(self, vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice([-1.0, 1.0], (_ROUNDS, vectors.shape[1])):
            vectors = hadamard(vectors * signs)
        return vectors


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    if count == 1:
        columns = costs.argmin(axis=1)[:, None]
    else:
        columns = np.argsort(costs, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(costs, columns, 1), columns
