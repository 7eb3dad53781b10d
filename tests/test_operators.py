"""Test generic operators against brute-force results and check partition balance under key skew."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from latewing.operators import isotonic
from latewing.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, once_per_key
from latewing.operators.ordered import with_row_numbers, with_running_totals
from latewing.operators.paths import most_probable_paths
from latewing.operators.split import holdout_quotas, stratified_split
from latewing.session import create_local_df
from tests.support import assert_same_rows, get_executed_plan, session_settings, values


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, num_rows, numPartitions=8).withColumn("key", key)


def largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sum(sizes.values())


class TestLookup:
    def test_size_check_includes_string_length(self, spark):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
            assert Lookup.build(spark.range(10).withColumn("note", lit("x"))).small
            assert not Lookup.build(
                spark.range(10).withColumn("note", lit("x" * 2000))
            ).small

    def test_size_is_rechecked_for_aggregate_of_large_table(self, spark):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
            large_lookup = Lookup.build(spark.range(1000))
            assert not large_lookup.small
            assert large_lookup.derive(
                lambda df: df.groupBy(col("id") > 5).count()
            ).small

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_large_table_is_not_broadcast_and_matches_plain_join(
        self, spark, at_scale, how
    ):
        lookup_df = spark.range(0, 6000, 2).select(
            col("id").cast("int").alias("key"), lit(1)
        )
        joined_df = Lookup.build(lookup_df).attach(make_skewed_df(spark), ["key"], how)
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert_same_rows(joined_df, make_skewed_df(spark).join(lookup_df, "key", how))

    def test_hot_and_null_keys_are_spread_across_partitions(self, spark, at_scale):
        lookup_df = spark.range(6000).select(
            col("id").alias("key"), lit("found").alias("note")
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            df = make_skewed_df(spark)
            assert largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.33
            assert (
                largest_partition_fraction(Lookup.build(lookup_df).attach(df, ["key"]))
                < 0.15
            )

    def test_group_totals_match_for_small_and_large_tables(self, spark, at_scale):
        df = make_skewed_df(spark, 300).dropna()
        totals_dfs = [
            Lookup(df, is_small).with_group_totals(["key"], {"total": col("id")}).table
            for is_small in (True, False)
        ]
        assert_same_rows(
            *(totals_df.select("id", "key", "total") for totals_df in totals_dfs)
        )

    def test_expensive_column_is_computed_for_distinct_keys_only(self, spark):
        def with_doubled_key(keys_df):
            assert keys_df.count() == 101
            return keys_df.withColumn("double", 2 * col("key"))

        df = make_skewed_df(spark, 300)
        result_df = once_per_key(df, ["key"], with_doubled_key)
        assert values(result_df, "id", "double") == values(df, "id", 2 * col("key"))


class TestOrdered:
    @pytest.mark.parametrize("keys", [[], ["key"]])
    def test_running_totals_match_plain_window_without_skew(
        self, spark, at_scale, keys
    ):
        df = make_skewed_df(spark)
        amount = col("id") % 7
        order = [desc("id")]
        totals_df = with_running_totals(df, keys, order, {"total": amount})
        window_sum = F.sum(amount).over(Window.partitionBy(*keys).orderBy(*order))
        assert_same_rows(totals_df, df.withColumn("total", window_sum))
        with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            assert (
                largest_partition_fraction(
                    with_running_totals(df, keys, order, {"total": amount})
                )
                < 0.2
            )

    def test_row_numbers_match_for_small_and_large_tables(self, spark, at_scale):
        numbered_dfs = [
            with_row_numbers(
                Lookup(make_skewed_df(spark, 300), is_small), ["key"], ["id"], "place"
            ).table
            for is_small in (True, False)
        ]
        assert_same_rows(*numbered_dfs)


class TestStratifiedSplit:
    @pytest.mark.parametrize(
        ("sizes", "quotas"),
        [
            ({0: 80, 1: 20}, {0: 16, 1: 4}),
            ({0: 7, 1: 4}, {0: 2, 1: 1}),
            ({0: 1, 1: 2}, {0: 0, 1: 1}),
            ({0: 7, 1: 7}, {0: 2, 1: 1}),
            ({1: 15}, {1: 3}),
            ({}, {}),
        ],
    )
    def test_quotas_use_largest_remainder_method(self, sizes, quotas):
        assert holdout_quotas(sizes, 0.2) == quotas

    @pytest.mark.parametrize("count", [0, 1, 14, 300_001])
    def test_holdout_size_is_exact(self, spark, count):
        df = spark.range(-5, count - 5).withColumn(
            "label", (col("id") % 7 == 0).cast("int")
        )
        holdout_df = stratified_split(df, "label", "id").filter("split = 'test'")
        sizes = Counter(dict(holdout_df.groupBy("label").count().collect()))
        assert sizes.total() == math.ceil(count / 5)
        assert sizes == Counter(
            holdout_quotas(dict(df.groupBy("label").count().collect()), 0.2)
        )

    def test_split_depends_on_seed_but_not_on_partitioning_or_id_range(self, spark):
        df = spark.range(20_000).withColumn("label", (col("id") % 4 == 0).cast("int"))

        def get_holdout_ids(source_df, seed=42):
            split_df = stratified_split(source_df, "label", "id", seed=seed)
            return {row.id for row in split_df.filter("split = 'test'").collect()}

        holdout_ids = get_holdout_ids(df)
        assert holdout_ids == get_holdout_ids(df.orderBy(desc("id")).repartition(5))
        assert len(holdout_ids & get_holdout_ids(df, seed=1)) == pytest.approx(
            800, abs=100
        )
        bucket_sizes = Counter(row_id // 2000 for row_id in holdout_ids).values()
        assert all(size == pytest.approx(400, abs=70) for size in bucket_sizes)

    def test_rejects_duplicate_keys(self, spark):
        df = spark.range(10).select(lit(1).alias("id"), lit(0).alias("label"))
        with pytest.raises(ValueError, match="not unique"):
            stratified_split(df, "label", "id")


def minimax_isotonic(successes, trials):
    """Compute the reference isotonic fit: max over starts of min over ends of the interval mean."""
    success_sums, trial_sums = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (successes, trials)
    )
    return [
        max(
            (
                (success_sums[end:] - success_sums[start])
                / (trial_sums[end:] - trial_sums[start])
            ).min()
            for start in range(end)
        )
        for end in range(1, len(successes) + 1)
    ]


@pytest.mark.parametrize("fan_in", [2, 32])
def test_isotonic_fit_matches_minimax_across_partitions(
    spark, at_scale, monkeypatch, fan_in
):
    monkeypatch.setattr(isotonic, "FAN_IN", fan_in)
    rng = random.Random(3)
    counts_by_run = {
        "noisy": [
            (sum(rng.random() < x / 150 for _ in range(3)), 3) for x in range(150)
        ],
        "falling": [(40 - x, 40) for x in range(40)],
        "collapsing": [*((x, 60) for x in range(60)), (0, 10**12)],
        None: [(1, 1)],
    }
    points = [
        {"run": run, "x": x / 1000, "hits": successes, "trials": trials}
        for run, counts in counts_by_run.items()
        for x, (successes, trials) in enumerate(counts)
    ]
    points_df = create_local_df(
        spark, points, "run string, x double, hits bigint, trials bigint"
    )
    fitted_rows = values(
        isotonic.isotonic_fit(points_df, ["run"], "x", "hits", "trials", "fit")
    )
    for run, counts in counts_by_run.items():
        actual = [row[-1] for row in fitted_rows if row[0] == run]
        assert actual == pytest.approx(
            minimax_isotonic(*zip(*counts)), rel=1e-12, abs=0
        )


def test_most_probable_paths_match_floyd_warshall(spark):
    rng = random.Random(5)
    chain_edges = {(node, node + 1): 0.99 for node in range(11)}
    random_edges = {
        tuple(rng.sample(range(14), 2)): rng.choice([0.0, 0.3, 0.5]) for _ in range(12)
    }
    edges = {**random_edges, **chain_edges, (20, 21): 1.0, (21, 20): 1.0}
    best = {pair: (1, prob) for pair, prob in edges.items()}
    for via, source, target in itertools.permutations(range(22), 3):
        if (source, via) in best and (via, target) in best:
            prefix = best[source, via]
            suffix = best[via, target]
            hops, prob = best.get((source, target), (99, 0.0))
            best[source, target] = min(hops, prefix[0] + suffix[0]), max(
                prob, prefix[1] * suffix[1]
            )

    rows = [
        {"source": a, "target": b, "chance": prob} for (a, b), prob in edges.items()
    ]
    paths_df = most_probable_paths(
        create_local_df(spark, rows, "source int, target int, chance double")
    )
    assert values(paths_df) == [
        (*pair, hops, pytest.approx(prob), edges.get(pair))
        for pair, (hops, prob) in sorted(best.items())
    ]
