"""Per-group minimum covariance determinant (MCD) estimation over all rows of a table.

Each concentration step (C-step) refits a group's mean and covariance on the half of its rows
closest to the previous fit. A group's rows are never collected: they are pre-aggregated into narrow
distance bins before the shuffle, and the half-sample is assembled from those bins.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log1p,
    median,
    rint,
    sort_array,
    struct,
)

from latewing.llm import arrays
from latewing.llm.tasks import Batches, Columns, map_batches, materialize_lookup
from latewing.operators.lookup import Lookup

# Stop iterating once no group's log determinant decreases by more than this.
TOLERANCE = 0.01
# The final reweighting step uses all rows whose distance is within this chi-square quantile.
REWEIGHTING_QUANTILE = 0.975

_BINS_PER_LOG_UNIT = 32
_ESTIMATE_SCHEMA = "group string, center array<double>, whitener array<double>, log_det double, gain double"

# Takes per-bin row counts and mean distances, and the number of dimensions. Returns per-bin
# weights and the fraction of normally distributed data that this selection covers.
SupportFunction = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, float]]


def fit_groups(points: DataFrame, dimensions: int) -> Lookup:
    """Fit one estimate per ``group`` (a string column) from the vectors in column ``x``.

    Covariances are regularized by adding the identity, so distances are defined for constant
    features and very small groups. Scale each feature so that a difference of 1 is negligible.
    """
    estimates = _initial_estimates(points, dimensions)
    while not estimates.table.filter(col("gain") > TOLERANCE).isEmpty():
        estimates = _refit(points, estimates, dimensions, _half_sample_weights)
    return _refit(points, estimates, dimensions, _inlier_weights)


def with_distances(points: DataFrame, estimates: Lookup, dimensions: int) -> DataFrame:
    """Add the group's estimate and ``distance``, the squared Mahalanobis distance from it."""
    return estimates.attach(points, ["group"]).withColumn(
        "distance", _squared_mahalanobis(dimensions)
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate a chi-square quantile using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dimensions)
    return (
        dimensions
        * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3
    )


def _squared_mahalanobis(dimensions: int) -> Column:
    whitened = [
        " + ".join(
            f"whitener[{i * dimensions + j}] * (x[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _initial_estimates(points: DataFrame, dimensions: int) -> Lookup:
    """Initialize each group with coordinate-wise medians and an identity covariance.

    Rounding reduces cardinality, which bounds the aggregation state of the exact median.
    """
    medians = (median(rint(col("x")[i] * 4) / 4) for i in range(dimensions))
    infinity = lit(float("inf"))
    identity = lit(np.eye(dimensions).ravel().tolist())
    return materialize_lookup(
        points.groupBy("group")
        .agg(array(*medians).alias("center"))
        .withColumns({"whitener": identity, "log_det": infinity, "gain": infinity})
    )


def _refit(
    points: DataFrame, estimates: Lookup, dimensions: int, support: SupportFunction
) -> Lookup:
    # Summing the outer product of (1, x) with itself gives the count, sums and second moments.
    terms = ["1D", *(f"x[{i}]" for i in range(dimensions))]
    moments = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    distance_bin = floor(log1p("distance") * _BINS_PER_LOG_UNIT)
    groups = (
        with_distances(points, estimates, dimensions)
        .groupBy("group", "log_det", distance_bin)
        .agg(
            avg("distance").alias("distance"),
            expr(f"array({moments})").alias("moments"),
        )
        .groupBy("group", "log_det")
        .agg(sort_array(collect_list(struct("distance", "moments"))).alias("shells"))
    )
    return materialize_lookup(
        map_batches(
            groups, partial(_estimate_covariance, dimensions, support), _ESTIMATE_SCHEMA
        )
    )


def _estimate_covariance(
    dimensions: int, support: SupportFunction, batches: Batches
) -> Iterator[Columns]:
    upper = np.triu_indices(dimensions + 1)
    for batch in batches:
        bins, offsets = arrays.from_arrow_lists(batch["shells"])
        distances = np.split(bins.field("distance").to_numpy(), offsets[1:-1])
        moments = bins.field("moments").flatten().to_numpy().reshape(len(bins), -1)
        means = np.zeros((len(batch), dimensions + 1, dimensions + 1))
        factors = np.ones((len(batch), 1, 1))
        for group, sums in enumerate(np.split(moments, offsets[1:-1])):
            bin_weights, support_fraction = support(
                sums[:, 0], distances[group], dimensions
            )
            weighted_sums = bin_weights @ sums
            means[group][upper] = means[group].T[upper] = (
                weighted_sums / weighted_sums[0]
            )
            factors[group] = _consistency_factor(support_fraction, dimensions)
        centers = means[:, 0, 1:]
        scatters = means[:, 1:, 1:] - centers[:, :, None] * centers[:, None]
        covariances = factors * scatters + np.eye(dimensions)
        whiteners = np.linalg.inv(np.linalg.cholesky(covariances)).reshape(
            len(batch), -1
        )
        log_dets = np.linalg.slogdet(covariances)[1]
        gains = batch["log_det"].to_numpy() - log_dets
        yield batch["group"], list(centers), list(whiteners), log_dets, gains


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the covariance correction for normal data truncated to ``support_fraction``."""
    if support_fraction >= 1:
        return 1.0
    variance = 2 / (9 * (dimensions + 2))
    cube_root = (
        chi_square_quantile(support_fraction, dimensions) / (dimensions + 2)
    ) ** (1 / 3)
    return support_fraction / NormalDist(1 - variance, variance**0.5).cdf(cube_root)


def _half_sample_weights(
    counts: np.ndarray, distances: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    n_support = (counts.sum() + dimensions + 1) // 2
    return (
        np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1),
        n_support / counts.sum(),
    )


def _inlier_weights(
    counts: np.ndarray, distances: np.ndarray, dimensions: int
) -> tuple[np.ndarray, float]:
    inliers = distances <= chi_square_quantile(REWEIGHTING_QUANTILE, dimensions)
    support_weights, _ = _half_sample_weights(counts, distances, dimensions)
    return np.maximum(support_weights, inliers), REWEIGHTING_QUANTILE
