"""Populate each type of table with its own job, and check it by querying its catalog name."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from latewing.layers import deliveries
from latewing.layers.bronze import bronze_table
from latewing.layers.gold import gold_table, write_gold
from latewing.layers.rates import ROUTE_RATE
from latewing.layers.silver import silver_table, write_silver
from latewing.schema import CORRECTION_SCHEMA, FLIGHT_SCHEMA, ROUTE
from latewing.session import run_concurrently
from latewing.sources.replay import REPLAY_BATCHES, replay_as_stream
from latewing.sources.warehouse import Warehouse
from latewing.streaming import layers, rates
from latewing.training.registry import ModelRegistry


def populate_warehouse(
    reports: DataFrame, corrections: DataFrame, runs: DataFrame, warehouse: Warehouse
) -> dict[str, str]:
    """Run the batch and streaming jobs, and return the catalog name of each output table."""

    def run_batch_loads() -> dict[str, object]:
        bronze = deliveries.store_deliveries(reports, warehouse)
        write_silver(bronze, warehouse)
        write_gold(silver_table(warehouse).read(), warehouse)
        deliveries.load_deliveries(bronze, warehouse)
        return {
            "bronze": bronze_table(warehouse),
            "silver": silver_table(warehouse),
            "gold": gold_table(warehouse),
            "monthly_silver": deliveries.monthly_silver_table(warehouse),
        }

    def run_streams() -> dict[str, object]:
        inbox = warehouse.bronze.path("inbox")
        report_stream = replay_as_stream(
            reports, FLIGHT_SCHEMA, folder=f"{inbox}/reports"
        )
        correction_stream = replay_as_stream(
            corrections, CORRECTION_SCHEMA, folder=f"{inbox}/corrections"
        )
        silver_job = layers.append_silver(report_stream, warehouse)
        corrections_job = layers.track_corrections(correction_stream, warehouse)
        for job in (
            silver_job,
            rates.track_rates(report_stream, warehouse),
            corrections_job,
        ):
            job.catch_up()
        return {
            "streamed_silver": silver_job.table,
            "live_route_rates": rates.publish_live_rates(ROUTE_RATE, warehouse),
            "latest_corrections": corrections_job.table,
        }

    def log_runs() -> dict[str, object]:
        registry = ModelRegistry(warehouse)
        for batch_id in range(REPLAY_BATCHES):
            in_batch = pmod(xxhash64("run_id"), lit(REPLAY_BATCHES)) == batch_id
            registry.import_runs(runs.filter(in_batch), f"imported-{batch_id}")
        return {"run_log": registry.runs}

    def run_job(job: Callable[[], dict[str, object]]) -> dict[str, object]:
        return job()

    outputs = run_concurrently(
        warehouse.spark, run_job, [run_batch_loads, run_streams, log_runs]
    )
    return {label: str(table) for tables in outputs for label, table in tables.items()}


def count_catalog_rows(
    spark: SparkSession, table_names: Mapping[str, str]
) -> DataFrame:
    """Count each catalog table's rows via SQL, and its distinct routes if it has route columns."""

    def build_count_query(label: str, table_name: str) -> str:
        has_routes = set(ROUTE) <= set(spark.table(table_name).columns)
        routes_expr = (
            f"count(DISTINCT {', '.join(ROUTE)})" if has_routes else "bigint(NULL)"
        )
        return (
            f"SELECT '{label}' AS stored_table, '{table_name}' AS catalog_name, "
            f"count(*) AS row_count, {routes_expr} AS routes FROM {table_name}"
        )

    return spark.sql(
        " UNION ALL ".join(build_count_query(*entry) for entry in table_names.items())
    )
