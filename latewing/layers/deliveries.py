"""Incrementally load silver from monthly deliveries.

A delivery is the batch of reports received in one calendar month. Late-arriving reports belong to
earlier flight months, so a delivery appends files to several partitions without rewriting any.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date, trunc, when

from latewing.layers.bronze import bronze_table
from latewing.layers.flights import label_flights
from latewing.layers.rates import delay_counts
from latewing.layers.silver import build_silver
from latewing.schema import RECORD_ID, SILVER_FIELDS
from latewing.session import create_local_df
from latewing.sources.batches import BatchTable
from latewing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SCHEMA = (
    f"record_id bigint, fl_date date, delivery date, {SILVER_FIELDS}, flight_month date"
)


def monthly_silver_table(warehouse: Warehouse) -> BatchTable:
    """Return the silver table partitioned by flight month, with one batch per delivery."""
    return warehouse.silver.batch_table("flights_by_month", _SCHEMA, "flight_month")


def store_deliveries(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write reports to bronze, partitioned by ``delivery`` so each load can prune partitions."""
    with_delivery = reports.withColumn(
        "delivery", trunc(to_date("reported_at"), "month")
    )
    return bronze_table(warehouse).replace(with_delivery, partition_by=["delivery"])


def load_deliveries(bronze: DataFrame, warehouse: Warehouse) -> list[str]:
    """Load pending deliveries into silver, oldest first, and return their names."""
    table = monthly_silver_table(warehouse)
    table.publish()
    delivery_name = col("delivery").cast("string")
    available = {row[0] for row in bronze.select(delivery_name).distinct().collect()}
    pending = sorted(available - set(table.batches()))
    flights = build_silver(bronze, keep=(RECORD_ID, "fl_date", "delivery"))
    flights = flights.withColumn("flight_month", trunc("fl_date", "month"))
    for delivery in pending:
        table.append(flights.filter(delivery_name == delivery), delivery)
        logger.info("loaded the delivery of %s", delivery)
    return pending


def summarize_months(silver: DataFrame) -> DataFrame:
    """Count flights, delays, deliveries and late-arriving reports per flight month."""
    by_delivery = (
        label_flights(silver).groupBy("flight_month", "delivery").agg(*delay_counts())
    )
    late_count = when(col("delivery") > col("flight_month"), col("flights")).otherwise(
        0
    )
    return by_delivery.groupBy("flight_month").agg(
        F.sum("flights").alias("flights"),
        F.sum("delayed").alias("delayed"),
        count("*").alias("deliveries"),
        F.sum(late_count).alias("late_flights"),
    )


def compact_months(warehouse: Warehouse) -> DataFrame:
    """Compact small files in silver and return row and file statistics per flight month."""
    table = monthly_silver_table(warehouse)

    def get_file_sizes_by_month() -> dict[str, list[int]]:
        return {
            month: sum(sizes.values(), [])
            for month, sizes in table.file_sizes().items()
        }

    sizes_before = get_file_sizes_by_month()
    logger.info("compacted the months %s of %s", table.compact(), table)
    stat_columns = ("partition", "files_before", "files_after", "bytes_after")
    file_stats = [
        dict(
            zip(stat_columns, (month, len(sizes_before[month]), len(sizes), sum(sizes)))
        )
        for month, sizes in get_file_sizes_by_month().items()
    ]
    schema = (
        "partition string, files_before bigint, files_after bigint, bytes_after bigint"
    )
    monthly_stats = (
        label_flights(table.read())
        .groupBy("flight_month")
        .agg(*delay_counts(), count_distinct(RECORD_ID).alias("records"))
        .withColumn("partition", table.partition())
        .join(create_local_df(warehouse.spark, file_stats, schema), "partition")
    )
    return monthly_stats.select(
        "flight_month", "flights", "records", "delayed", *stat_columns[1:]
    )
