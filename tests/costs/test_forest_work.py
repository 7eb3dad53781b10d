"""Random forest histograms are built from packed bins, and only for the smaller sibling node."""

from unittest import mock

import numpy as np
import pytest

from latewing.training import growing
from latewing.training.classifiers import Forest
from tests.test_binned_training import make_binned_training_set, make_synthetic_df


def test_packed_and_unpacked_bins_produce_same_trees(spark):
    train_set = make_binned_training_set(make_synthetic_df(spark, 3000))
    config = Forest(4, 6, min_leaf_rows=60)
    with mock.patch.object(growing, "MAX_INPUTS", 0):
        baseline = train_set.fit(config)
    np.testing.assert_equal(
        train_set.fit(config).ensemble.trees, baseline.ensemble.trees
    )


@pytest.mark.parametrize("kept_nodes", [40, 10_000])
def test_histogram_subtraction_and_direct_counting_produce_same_trees(
    spark, kept_nodes
):
    train_set = make_binned_training_set(make_synthetic_df(spark, 3001))
    config = Forest(4, 10)
    with mock.patch.object(growing, "MAX_INPUTS", 0):
        baseline = train_set.fit(config)
    with mock.patch.object(growing, "KEPT_NODES", kept_nodes):
        np.testing.assert_equal(
            train_set.fit(config).ensemble.trees, baseline.ensemble.trees
        )


def test_levels_below_root_count_at_most_half_of_bootstrap_samples(spark):
    train_set = make_binned_training_set(make_synthetic_df(spark, 3000))
    original_tally_words = growing._tally_words
    sample_count = spark.sparkContext.accumulator(0)

    def count_samples(*args):
        counts = original_tally_words(*args)
        sample_count.add(int(counts[0].sum()))
        return counts

    with mock.patch.object(growing, "_tally_words", count_samples):
        train_set.fit(Forest(4, 1))
        root_count, sample_count.value = sample_count.value, 0
        train_set.fit(Forest(4, 5))
    assert root_count < sample_count.value <= root_count + 4 * root_count / 2
