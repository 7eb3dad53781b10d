"""Tests for the shuffle files that once_per_key leaves on executor disks."""

from latewing.operators.lookup import once_per_key
from tests.support import measure_leftover_shuffle_bytes


def test_once_per_key_cleans_up_shuffle_files(spark):
    df = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    assert (
        measure_leftover_shuffle_bytes(
            spark, once_per_key, df, ["key"], lambda keys_df: keys_df
        )
        < 50_000
    )
