"""Delay rate features that exclude each flight's own label to prevent target leakage.

The gold rates include each flight's own outcome, which inflates metrics on low-volume routes. Both
alternatives here aggregate flights to counts, transform those, and join the result to each flight.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    greatest,
    lit,
    pmod,
    stack,
    to_date,
)

from latewing.layers.rates import (
    RATE_SPECS,
    RateSpec,
    delay_counts,
    delay_rate,
    sum_counts,
)
from latewing.operators.lookup import Lookup
from latewing.schema import CODE_COLUMNS, LABEL, RECORD_ID

_COUNTS = ("flights", "delayed")


def out_of_fold_rates(flights: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return each labelled flight's ``fold`` and its route and airline rates from the other folds."""
    flights = flights.withColumn("fold", pmod(RECORD_ID, lit(num_folds)).cast("int"))

    def sum_other_folds(counts: DataFrame, spec: RateSpec) -> DataFrame:
        key_window = Window.partitionBy(*spec.keys)
        return counts.withColumns(
            {name: F.sum(name).over(key_window) - col(name) for name in _COUNTS}
        )

    counts = flights.groupBy(*CODE_COLUMNS, "fold").agg(*delay_counts())
    return _join_historical_rates(flights, counts, "fold", sum_other_folds)


def point_in_time_rates(flights: DataFrame) -> DataFrame:
    """Return the route and airline rates as of the start of each flight's date.

    A flight's outcome becomes available the day after the later of its flight and report dates.
    Flights with a null date are dropped.
    """
    flights = flights.filter(col("fl_date").isNotNull())
    available_date = date_add(greatest("fl_date", to_date("reported_at")), 1)
    # Emit two rows per flight: zero counts on the flight date, so that the join finds a rate for
    # that date, and its actual counts on the date its outcome becomes available.
    count_deltas = stack(
        lit(2), "fl_date", lit(0), lit(0), available_date, lit(1), col(LABEL)
    ).alias("fl_date", *_COUNTS)

    def compute_running_totals(counts: DataFrame, spec: RateSpec) -> DataFrame:
        running_window = Window.partitionBy(*spec.keys).orderBy("fl_date")
        return counts.withColumns(
            {name: F.sum(name).over(running_window) for name in _COUNTS}
        )

    counts = sum_counts(
        flights.select(*CODE_COLUMNS, count_deltas), (*CODE_COLUMNS, "fl_date")
    )
    return _join_historical_rates(flights, counts, "fl_date", compute_running_totals)


def _join_historical_rates(
    flights: DataFrame,
    counts: DataFrame,
    join_key: str,
    transform_counts: Callable[[DataFrame, RateSpec], DataFrame],
) -> DataFrame:
    """Compute each flight's delay rates from the counts returned by ``transform_counts``.

    The counts are joined on each rate's keys plus ``join_key``.
    """
    counts_lookup = Lookup.build(counts)

    def build_history_lookup(spec: RateSpec) -> Lookup:
        keys = (*spec.keys, join_key)
        return counts_lookup.derive(
            lambda df: transform_counts(sum_counts(df, keys), spec)
        )

    result_df = flights.select(RECORD_ID, join_key, *CODE_COLUMNS)
    for spec in RATE_SPECS:
        joined_df = build_history_lookup(spec).attach(result_df, (*spec.keys, join_key))
        result_df = joined_df.withColumns(
            {
                spec.flights_column: coalesce("flights", lit(0)),
                spec.column: spec.or_fallback(delay_rate()),
            }
        ).drop(*_COUNTS)
    output_cols = (
        name for spec in RATE_SPECS for name in (spec.flights_column, spec.column)
    )
    return result_df.select(RECORD_ID, join_key, *output_cols)
