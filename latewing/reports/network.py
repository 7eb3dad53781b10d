"""Network reports: delay propagation, connection reliability and route-adjusted airline rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lit, max_by, min_by, when

from latewing.functions.basics import nan_to_null, ratio_or_null
from latewing.layers.rates import delay_counts
from latewing.operators.lookup import Lookup
from latewing.operators.ordered import last_per_key
from latewing.operators.paths import most_probable_paths
from latewing.schema import CODE_COLUMNS, LABEL, RECORD_ID, ROUTE

_AIRCRAFT_DAY = ("tail_number", "fl_date")


def knock_on_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive delayed legs linked by late-aircraft delay.

    Reports are deduplicated to the latest per departure. This also bounds the window partition:
    an aircraft-day has at most one row per scheduled time, however often it was reported.
    """
    departure_key = (*_AIRCRAFT_DAY, "crs_dep_time")
    propagated_delay = nan_to_null(col("late_aircraft_delay")).alias("passed_on")
    reports = flights.dropna(subset=list(departure_key)).select(
        *departure_key, RECORD_ID, *ROUTE, LABEL, propagated_delay
    )
    # Only the few aircraft-days with a late-aircraft delay need sorting. Prefilter to them only
    # if the lookup can be broadcast, as a shuffle join would cost as much as sorting all days.
    has_aircraft_delay = (col(LABEL) == 1) & (col("passed_on") > 0)
    affected_days = Lookup.build(
        reports.filter(has_aircraft_delay).select(*_AIRCRAFT_DAY).distinct()
    )
    if affected_days.small:
        reports = affected_days.attach(reports, _AIRCRAFT_DAY, "left_semi")
    legs = last_per_key(reports, departure_key, [RECORD_ID])

    day_window = Window.partitionBy(*_AIRCRAFT_DAY).orderBy("crs_dep_time")
    continues_chain = (
        has_aircraft_delay
        & (lag(LABEL).over(day_window) == 1)
        & (lag("dest").over(day_window) == col("origin"))
    )
    return (
        legs.withColumn("starts", when(continues_chain, 0).otherwise(1))
        .withColumn("chain", F.sum("starts").over(day_window))
        .filter(col(LABEL) == 1)
        .groupBy(*_AIRCRAFT_DAY, "chain")
        .agg(
            min_by(RECORD_ID, "crs_dep_time").alias("root_record_id"),
            min_by("origin", "crs_dep_time").alias("root_origin"),
            max_by(RECORD_ID, "crs_dep_time").alias("last_record_id"),
            count("*").cast("int").alias("legs"),
            F.sum(when(col("starts") == 0, col("passed_on"))).alias("passed_minutes"),
        )
        .filter(col("legs") > 1)
        .select(
            "root_record_id",
            *_AIRCRAFT_DAY,
            "root_origin",
            "last_record_id",
            "legs",
            "passed_minutes",
        )
    )


def reliable_connections(flights: DataFrame, min_flights: int = 5) -> DataFrame:
    """Return the highest probability of a delay-free itinerary for each connected airport pair."""
    edges = (
        flights.filter(col("origin") != col("dest"))
        .groupBy(col("origin").alias("source"), col("dest").alias("target"))
        .agg(count("*").alias("flights"), avg(1 - col(LABEL)).alias("chance"))
        .filter(col("flights") >= min_flights)
    )
    paths = most_probable_paths(edges)
    return paths.toDF(*ROUTE, "fewest_legs", "best_reliability", "direct_reliability")


def route_adjusted_rates(flights: DataFrame, num_sweeps: int = 10) -> DataFrame:
    """Estimate each airline's delay rate, controlling for route effects.

    This fits ``delayed = airline rate + route effect`` by backfitting: each sweep refits the routes
    and then the airlines. The flights are scanned once; the sweeps process one row per airline and
    route, so their cost scales with the size of the network.
    """
    counts = (
        flights.dropna(subset=list(CODE_COLUMNS))
        .groupBy(*CODE_COLUMNS)
        .agg(*delay_counts())
    )
    airline_routes = Lookup.build(counts)
    overall_rate = airline_routes.table.agg(
        ratio_or_null(F.sum("delayed"), F.sum("flights"))
    ).first()[0]

    def refit(fitted: Lookup, keys: Sequence[str]) -> Lookup:
        """Replace ``effect`` with the mean residual per flight in each group."""
        residual = col("delayed") - col("flights") * col("effect")
        totals = fitted.with_group_totals(
            keys, {"residual": residual, "weight": col("flights")}
        )
        return totals.narrow(
            lambda df: df.withColumn("effect", ratio_or_null("residual", "weight"))
        )

    initial_effect = lit(overall_rate).cast("double")
    fitted = airline_routes.narrow(lambda df: df.withColumn("effect", initial_effect))
    for _ in range(num_sweeps):
        fitted = refit(refit(fitted, ROUTE), ["airline"])
    return fitted.table.groupBy("airline").agg(
        F.sum("flights").alias("flights"),
        (F.sum("delayed") / F.sum("flights")).alias("raw_rate"),
        F.max("effect").alias("adjusted_rate"),
    )
