"""Sketch-based estimates that use one scan, bounded memory per group and no row-level shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from latewing.functions.basics import has_missing_values
from latewing.session import materialize, unless_set

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Key columns for each distinct count used to measure a load's coverage.
COVERAGE_KEYS = {
    "distinct_flights": ("fl_date", "flight_number", "origin"),
    "distinct_routes": ("origin", "dest"),
    "distinct_aircraft": ("tail_number",),
}

# Number of groups a task keeps in memory before falling back to sort-based aggregation.
# Spark's default of 128 is below the number of airports or airline-month pairs in a network.
GROUPS_IN_MEMORY = 512
GROUPS_IN_MEMORY_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def delay_quantiles(flights: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate arrival delay quantiles per origin, plus an overall row with a null origin.

    Each quantile is an observed delay with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("arr_delay", list(QUANTILES.values()), accuracy)
    return _materialize_sketch_summary(
        flights.filter(col("origin").isNotNull())
        .rollup("origin")
        .agg(
            count("*").alias("flights"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def network_size(reports: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct flights, routes and aircraft per airline and month.

    The monthly HyperLogLog sketches are merged into an airline total with a null month. Their
    standard error is ``1.04 / sqrt(2 ** precision_bits)``, 0.6% by default.
    """

    def build_sketch(columns: tuple[str, ...]) -> Column:
        key_hash = when(~has_missing_values(reports, columns), xxhash64(*columns))
        return hll_sketch_agg(key_hash, precision_bits)

    return _materialize_sketch_summary(
        reports.dropna(subset=["airline", "month"])
        .groupBy("airline", "month")
        .agg(
            count("*").alias("reports"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in COVERAGE_KEYS.items()
            ),
        )
        .groupingSets([["airline", "month"], ["airline"]], "airline", "month")
        .agg(
            F.sum("reports").alias("reports"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in COVERAGE_KEYS
            ),
        )
    )


def _materialize_sketch_summary(summary: DataFrame) -> DataFrame:
    """Materialize the summary eagerly so the fallback threshold is only raised for this call."""
    with unless_set(
        summary.sparkSession, {GROUPS_IN_MEMORY_SETTING: str(GROUPS_IN_MEMORY)}
    ):
        return materialize(summary)
