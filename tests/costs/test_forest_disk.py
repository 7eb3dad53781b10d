"""Executor disk usage after fitting a random forest."""

from latewing.training.classifiers import Forest
from tests.support import measure_leftover_shuffle_bytes
from tests.test_binned_training import make_binned_training_set, make_synthetic_df


def test_cleans_up_row_and_histogram_shuffle_files(spark):
    df = make_synthetic_df(spark, 20_000)
    assert (
        measure_leftover_shuffle_bytes(
            spark, lambda: make_binned_training_set(df).fit(Forest(max_depth=4))
        )
        < 50_000
    )
