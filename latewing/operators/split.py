"""An exact, deterministic, stratified train/test split that does not shuffle rows.

Each row's key is hashed, and the lowest hashes in each class go to the test set. The cutoff is
found by iteratively refining histograms, twelve bits at a time. It is applied as a plain column
expression, so the split does not depend on row order, file layout or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

from latewing.functions.basics import any_of

TRAIN = "train"
TEST = "test"

# The holdout fraction, and the random seed used by the split and all models.
TEST_SIZE = 0.2
SEED = 42

# Low-order hash bits ignored by each successive histogram; each has at most 4,096 bins per class.
_SHIFTS = (52, 40, 28, 16, 4, 0)


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = TEST_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'). Requires a unique ``key`` and a 0/1 ``label``."""
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    hashed = xxhash64(lit(seed), key)
    cutoffs = _find_cutoffs(
        df.select(col(label).alias("label"), hashed.alias("draw")), test_size
    )
    is_test = any_of(
        (col(label) == value) & (hashed <= cutoff) for value, cutoff in cutoffs.items()
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def holdout_quotas(class_sizes: Mapping[int, int], test_size: float) -> dict[int, int]:
    """Allocate test rows to classes by largest remainder, breaking ties by lowest label."""
    total = sum(class_sizes.values())
    test_count = math.ceil(total * Fraction(str(test_size)))
    shares = {
        label: Fraction(test_count * size, total) for label, size in class_sizes.items()
    }
    quotas = {label: math.floor(share) for label, share in shares.items()}
    by_remainder = sorted(
        shares, key=lambda label: (quotas[label] - shares[label], label)
    )
    for label in by_remainder[: test_count - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _find_cutoffs(hashes: DataFrame, test_size: float) -> dict[int, int]:
    """Return the test set's inclusive upper hash bound for each class that has test rows."""
    cutoffs: dict[int, int] = {}
    remaining: dict[int, int] = {}
    is_candidate = col("label").isin(0, 1)
    for shift in _SHIFTS:
        histograms = _histograms(hashes.filter(is_candidate), shift)
        if not remaining:
            class_sizes = {
                label: sum(bins.values()) for label, bins in histograms.items()
            }
            remaining = holdout_quotas(class_sizes, test_size)
        boundary_filters = []
        for label, bins in histograms.items():
            for bin_id, count in sorted(bins.items()):
                if count > remaining[label]:
                    break
                remaining[label] -= count
                cutoffs[label] = ((bin_id + 1) << shift) - 1
            if remaining[label]:
                in_bin = shiftright("draw", shift) == bin_id
                boundary_filters.append((col("label") == label) & in_bin)
        if not boundary_filters:
            return cutoffs
        is_candidate = any_of(boundary_filters)
    raise ValueError(
        "the split key is not unique, so the test set cannot have its exact size"
    )


def _histograms(df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    histograms: dict[int, dict[int, int]] = defaultdict(dict)
    for label, bin_id, count in (
        df.groupBy("label", shiftright("draw", shift)).count().collect()
    ):
        histograms[label][bin_id] = count
    return histograms
