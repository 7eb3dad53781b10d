"""Flight delay reports by location, time and cause.

Each report first aggregates the flights to counts. Windows, cubes and rankings run only on those
counts, so even a hub with a third of all flights causes no data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from latewing.functions import advice
from latewing.functions.basics import first_matching_rule, nan_to_null, ratio_or_null
from latewing.functions.schedule import is_delayed
from latewing.layers.rates import ROUTE_RATE, delay_counts, delay_rate
from latewing.layers.silver import is_completed
from latewing.schema import DELAY_CAUSES, LABEL, ROUTE

CUBE_DIMENSIONS = ("airline", "month", "time_of_day", "is_weekend")

# Pseudo-count of flights, at the fallback route rate, added to smooth rates from small samples.
SMOOTHING_FLIGHTS = 10


def worst_routes(
    flights: DataFrame, top_n: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes by delay rate, among those with at least ``min_flights``."""
    sort_order = (desc(ROUTE_RATE.column), *ROUTE)
    top_routes = (
        flights.dropna(subset=list(ROUTE))
        .groupBy(*ROUTE)
        .agg(
            *delay_counts(),
            avg(LABEL).alias(ROUTE_RATE.column),
            avg("arr_delay").alias("mean_arr_delay"),
        )
        .filter(col("flights") >= min_flights)
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_routes.select(
        row_number().over(Window.orderBy(*sort_order)).alias("delay_rank"), "*"
    )


def delay_cube(
    flights: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the delay rate for every subset of ``dimensions``; null means all values."""
    grouped = flights.withColumn("month", col("month").try_cast("int")).groupBy(
        *dimensions
    )
    return (
        grouped.agg(*delay_counts())
        .cube(*dimensions)
        .agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
        .withColumn("delay_rate", delay_rate())
    )


def cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each airline's delay minutes by the five causes."""

    def aggregate_cause(cause: str) -> Column:
        minutes = greatest(nan_to_null(col(f"{cause}_delay")), lit(0.0))
        return struct(
            lit(cause).alias("cause"),
            count_if(minutes > 0).alias("flights"),
            F.sum(minutes).alias("minutes"),
        ).alias(cause)

    total_minutes = sum(col(cause)["minutes"] for cause in DELAY_CAUSES)
    return (
        flights.filter((col(LABEL) == 1) & col("airline").isNotNull())
        .groupBy("airline")
        .agg(*map(aggregate_cause, DELAY_CAUSES))
        .select(
            "airline", inline(array(*DELAY_CAUSES)), total_minutes.alias("all_minutes")
        )
        .withColumn("share", ratio_or_null("minutes", "all_minutes"))
        .drop("all_minutes")
    )


def disruption_rates(reports: DataFrame) -> DataFrame:
    """Aggregate bronze outcomes per airline and origin, including those the delay label omits."""
    label = is_delayed(col("arr_delay"))
    rules = {
        "cancelled": col("cancelled") != 0,
        "diverted": col("diverted") != 0,
        "unknown": ~is_completed() | label.isNull(),
        "delayed": label == 1,
        "on_time": label == 0,
    }
    disrupted_count = (
        col("cancelled_flights") + col("diverted_flights") + col("delayed_flights")
    )
    return (
        reports.withColumn("outcome", first_matching_rule(rules))
        .groupBy("airline", "origin")
        .agg(
            count("*").alias("flights"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_flights")
                for name in rules
            ),
        )
        .withColumn("cancellation_rate", ratio_or_null("cancelled_flights", "flights"))
        .withColumn("disruption_rate", ratio_or_null(disrupted_count, "flights"))
    )


def evaluate_travel_tips(flights: DataFrame) -> DataFrame:
    """Check whether each origin's historical delay rates support the three travel tips."""
    tip_conditions = advice.tip_conditions()
    baseline_conditions = {tip: ~condition for tip, condition in tip_conditions.items()}
    baseline_conditions["friday"] = col("day_of_week") == advice.THURSDAY

    def compare_to_baseline(tip: str) -> Column:
        return struct(
            lit(tip).alias("tip"),
            count_if(tip_conditions[tip]).alias("tip_flights"),
            count_if(baseline_conditions[tip]).alias("other_flights"),
            avg(when(tip_conditions[tip], col(LABEL))).alias("tip_rate"),
            avg(when(baseline_conditions[tip], col(LABEL))).alias("other_rate"),
        )

    rate_diff = col("tip_rate") - col("other_rate")
    return (
        flights.groupBy("origin")
        .agg(array(*map(compare_to_baseline, tip_conditions)).alias("comparisons"))
        .select("origin", inline("comparisons"))
        .withColumn(
            "holds",
            when(col("tip") == "early_morning", rate_diff < 0).otherwise(rate_diff > 0),
        )
    )


def best_choices(flights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each route's ``top_n`` (airline, time of day) pairs by lowest smoothed delay rate."""
    prior_delays = SMOOTHING_FLIGHTS * ROUTE_RATE.fallback
    smoothed_rate = (col("delayed") + prior_delays) / (
        col("flights") + SMOOTHING_FLIGHTS
    )
    choices = flights.groupBy(*ROUTE, "airline", "time_of_day").agg(*delay_counts())
    choices = choices.withColumn("smoothed_rate", smoothed_rate)
    rank_window = Window.partitionBy(*ROUTE).orderBy(
        "smoothed_rate", desc("flights"), "airline", "time_of_day"
    )
    return choices.select(
        *ROUTE,
        row_number().over(rank_window).alias("choice_rank"),
        *choices.drop(*ROUTE).columns,
    ).filter(col("choice_rank") <= top_n)


def trailing_rates(
    flights: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Return each origin's daily counts and its pooled delay rate over each trailing window."""
    daily = flights.dropna(subset=["origin", "fl_date"]).groupBy("origin", "fl_date")
    origin_window = Window.partitionBy("origin").orderBy("day_number")
    trailing_columns = {}
    for days in window_days:
        window = origin_window.rangeBetween(1 - days, 0)
        trailing_columns[f"flights_{days}d"] = F.sum("flights").over(window)
        trailing_columns[f"rate_{days}d"] = F.sum("delayed").over(window) / F.sum(
            "flights"
        ).over(window)
    return (
        daily.agg(*delay_counts())
        .withColumn("day_number", unix_date("fl_date"))
        .withColumns(trailing_columns)
        .drop("day_number")
    )
