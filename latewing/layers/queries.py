"""Layer jobs as queries over a directory of input tables. Each writes to a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession

from latewing.layers import (
    bronze,
    corrections,
    deliveries,
    gold,
    history,
    rates,
    silver,
)
from latewing.layers.flights import clean_flights
from latewing.schema import (
    CODE_COLUMNS,
    CORE_COLUMNS,
    FLAG_COLUMNS,
    GOLD_COLUMNS,
    MEASURE_COLUMNS,
    RECORD_ID,
    REPORT_COLUMNS,
)
from latewing.sources.datasets import land_releases, read_table
from latewing.sources.warehouse import Warehouse


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV releases into bronze, one row per data line.

    The stored table retains all source columns and rows, so downstream layers can be rebuilt
    without the files. The result has ``file_id`` and the core columns, with numeric values parsed.
    """
    warehouse = Warehouse.fresh(spark)
    bronze.ingest_bronze(land_releases(spark, data_dir), warehouse)
    bronze_df = bronze.bronze_table(warehouse).read()
    return silver.cast_numeric(bronze_df.select("file_id", *CORE_COLUMNS))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver table of completed flights with known delays and distance.

    Cancelled and diverted flights have no delay to train on. No other validation is applied.
    """
    warehouse = Warehouse.fresh(spark)
    silver.write_silver(read_table(spark, data_dir, "raw_flights"), warehouse)
    return silver.silver_table(warehouse).read()


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the stored silver table and return the training features, one row per flight.

    Flights with incomplete schedules are excluded but still count toward the delay rates.
    """
    warehouse = Warehouse.fresh(spark)
    silver.write_silver(read_table(spark, data_dir, "raw_flights"), warehouse)
    gold.write_gold(silver.silver_table(warehouse).read(), warehouse)
    return gold.gold_table(warehouse).read().select(RECORD_ID, *GOLD_COLUMNS)


def route_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table of delay rates per directed route, over all of silver."""
    flights = clean_flights(read_table(spark, data_dir, "raw_flights"))
    return rates.publish_rates(flights, rates.ROUTE_RATE, Warehouse.fresh(spark))


def airline_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lookup table of delay rates per airline, over all of silver."""
    flights = clean_flights(read_table(spark, data_dir, "raw_flights"))
    return rates.publish_rates(flights, rates.AIRLINE_RATE, Warehouse.fresh(spark))


def monthly_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver incrementally from monthly deliveries and summarize it by flight month.

    ``deliveries`` and ``late_flights`` show how long a month keeps receiving late-arriving data.
    """
    warehouse = Warehouse.fresh(spark)
    bronze_df = deliveries.store_deliveries(
        read_table(spark, data_dir, "raw_flights"), warehouse
    )
    deliveries.load_deliveries(bronze_df, warehouse)
    return deliveries.summarize_months(
        deliveries.monthly_silver_table(warehouse).read()
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver after the monthly loads and return row and file statistics per flight month.

    ``records`` equals ``flights`` because compaction neither drops nor duplicates rows.
    """
    warehouse = Warehouse.fresh(spark)
    bronze_df = deliveries.store_deliveries(
        read_table(spark, data_dir, "raw_flights"), warehouse
    )
    deliveries.load_deliveries(bronze_df, warehouse)
    return deliveries.compact_months(warehouse)


def corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after applying each report's latest correction (update, insert or delete).

    ``correction_id`` identifies a row's source correction and is null for uncorrected reports.
    """
    warehouse = Warehouse.fresh(spark)
    table = bronze.bronze_table(warehouse)
    corrections.store_by_id(table, read_table(spark, data_dir, "raw_flights"))
    corrections.merge_corrections(
        read_table(spark, data_dir, "flight_corrections"), warehouse
    )
    return table.read().select(RECORD_ID, "correction_id", *REPORT_COLUMNS)


def corrected_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's counts and delay rate before and after corrections.

    Only corrected reports are recounted, but the result matches a full recomputation.
    """
    warehouse = Warehouse.fresh(spark)
    corrections.store_route_counts(
        read_table(spark, data_dir, "raw_flights"), warehouse
    )
    corrections_df = read_table(spark, data_dir, "flight_corrections")
    return corrections.correct_route_counts(corrections_df, warehouse)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report version with its change type and validity interval.

    ``history.bronze_as_of`` uses the same table for point-in-time queries.
    """
    warehouse = Warehouse.fresh(spark)
    history.initialize_history(read_table(spark, data_dir, "raw_flights"), warehouse)
    versions = history.add_corrections(
        read_table(spark, data_dir, "flight_corrections"), warehouse
    )
    scd_columns = ("version_no", "correction_id", "change", "valid_from", "valid_to")
    data_columns = ("fl_date", *CODE_COLUMNS, *MEASURE_COLUMNS, *FLAG_COLUMNS)
    return versions.select(RECORD_ID, *scd_columns, *data_columns)
