"""Query entry points that run the punctuality reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from latewing.layers.flights import clean_flights, gold_flights
from latewing.reports import estimates, network, punctuality
from latewing.sources.datasets import read_table


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by delay rate (minimum ten flights), with their mean delay."""
    return punctuality.worst_routes(clean_flights(_read_reports(spark, data_dir)))


def delay_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold delay rate cube over airline, month, time of day and weekend; null means all.

    A dashboard can serve any filter on these four dimensions from this one small table.
    """
    return punctuality.delay_cube(gold_flights(_read_reports(spark, data_dir)))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes and share attributed to each cause for each airline's delayed flights."""
    return punctuality.cause_shares(clean_flights(_read_reports(spark, data_dir)))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze reports by outcome per airline and origin, including cancelled and diverted.

    An airline that cancels its late flights looks punctual in gold; ``disruption_rate`` shows it.
    """
    return punctuality.disruption_rates(_read_reports(spark, data_dir))


def travel_tip_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each travel tip's delay rate to its baseline per origin and flag if it ``holds``."""
    return punctuality.evaluate_travel_tips(
        gold_flights(_read_reports(spark, data_dir))
    )


def best_route_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's three (airline, time of day) pairs with the lowest smoothed delay rate.

    Smoothing keeps a pair with a single on-time flight from ranking first.
    """
    return punctuality.best_choices(gold_flights(_read_reports(spark, data_dir)))


def trailing_origin_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay rates pooled over the last 7 and 30 calendar days per origin and flight date."""
    return punctuality.trailing_rates(clean_flights(_read_reports(spark, data_dir)))


def knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chain of legs along which an aircraft's delay propagated, with its root leg."""
    return network.knock_on_chains(clean_flights(_read_reports(spark, data_dir)))


def most_reliable_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest probability of a delay-free itinerary for each connected airport pair.

    A leg is a route with at least five flights. A connection can be more reliable than flying direct.
    """
    return network.reliable_connections(clean_flights(_read_reports(spark, data_dir)))


def route_adjusted_airline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's raw delay rate and its expected rate on routes of average risk.

    The raw rate is biased against airlines that serve congested airports.
    """
    return network.route_adjusted_rates(clean_flights(_read_reports(spark, data_dir)))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per origin; a null origin means all origins."""
    return estimates.delay_quantiles(clean_flights(_read_reports(spark, data_dir)))


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of flights, routes and aircraft per airline and month.

    A drop in a month's counts suggests a missing release. A null month means all months.
    """
    return estimates.network_size(_read_reports(spark, data_dir))


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_flights")
