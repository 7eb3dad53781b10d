"""Data quality checks as queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from latewing.layers.flights import gold_flights
from latewing.quality import audits, releases
from latewing.sources.datasets import read_releases, read_table
from latewing.sources.warehouse import Warehouse


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each release's header for the columns gold requires, and list any that are missing.

    A release that isn't ``usable`` would load without an error but add no rows to gold.
    """
    return releases.check_headers(read_releases(spark, data_dir))


def landing_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type that fits all values, per release and column.

    A single ``NA`` turns a column into text, so schema drift in an export shows up here first.
    """
    return releases.infer_column_types(read_releases(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return lines with an unclosed quote, wrong field count or malformed number.

    Ingestion keeps these lines with nulls in them; this table is evidence to send to the carrier.
    """
    return releases.quarantine(read_releases(spark, data_dir), Warehouse.fresh(spark))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the bronze rows dropped at each step or assigned to train or test."""
    return audits.reconcile_layers(read_table(spark, data_dir, "raw_flights"))


def dropped_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rejects table: each report excluded from gold, and the first rule it failed.

    The rejects and gold together account for every bronze row.
    """
    dropped = audits.dropped_reports(read_table(spark, data_dir, "raw_flights"))
    return Warehouse.fresh(spark).silver.table("rejects").replace(dropped)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each core bronze column: null, NaN and exact distinct counts, minimum and maximum."""
    return audits.profile_columns(read_table(spark, data_dir, "raw_flights"))


def repeated_flight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with duplicate reports, which the delay rates count as separate flights.

    ``label_conflict`` flags flights that are delayed in one report and on time in another.
    """
    return audits.find_duplicate_reports(read_table(spark, data_dir, "raw_flights"))


def sched_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gold's ``sched_duration`` with the scheduled duration in minutes, per route.

    The two differ whenever a flight crosses an hour boundary, and far more if it crosses midnight.
    """
    return audits.compare_durations(
        gold_flights(read_table(spark, data_dir, "raw_flights"))
    )


def implausible_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold flights with invalid values, listing the failed checks in ``problems``.

    No layer validates ranges or code formats, so the model is also trained on these rows.
    """
    return audits.find_implausible_flights(
        gold_flights(read_table(spark, data_dir, "raw_flights"))
    )


def airline_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 99th percentile and maximum reporting lag in days for each airline.

    This shows how long to wait for late-arriving reports before treating a day's figures as final.
    """
    return audits.reporting_lag(read_table(spark, data_dir, "raw_flights"))
