"""Streaming jobs that load source files, flight reports and corrections into bronze and silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from latewing.layers.corrections import ISSUE_ORDER, standing_corrections
from latewing.layers.flights import clean_flights
from latewing.layers.silver import cast_numeric
from latewing.schema import (
    CODE_COLUMNS,
    CORE_COLUMNS,
    CORRECTION_SCHEMA,
    RECORD_ID,
    SILVER_FIELDS,
)
from latewing.sources import files
from latewing.sources.landing import LandedFiles
from latewing.sources.replay import MAX_FILES_PER_BATCH, read_file_stream
from latewing.sources.warehouse import Warehouse
from latewing.streaming.job import StreamJob, deduplicate_stream

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LANDED_SCHEMA = "file_id bigint, " + ", ".join(
    f"{name} {'string' if name in CODE_COLUMNS else 'double'}" for name in CORE_COLUMNS
)
_LABELLED_SCHEMA = (
    f"record_id bigint, fl_date date, {SILVER_FIELDS}, "
    "is_delayed int, dep_hour int, time_of_day string, is_weekend int"
)


def ingest_landing(
    landing: str, warehouse: Warehouse, files_per_batch: int = MAX_FILES_PER_BATCH
) -> StreamJob:
    """Append the core columns of each new CSV file in ``landing`` to bronze exactly once.

    The stream carries only file paths, at most ``files_per_batch`` per micro-batch. The batch
    reader then parses each file using its own header. Files must be complete when they land.
    """
    spark = warehouse.spark
    table = warehouse.bronze.batch_table("landed_flights", _LANDED_SCHEMA)
    new_files = read_file_stream(
        spark, landing, _FILE_SCHEMA, files_per_batch, "binaryFile"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [files.escape_glob(row.path) for row in batch_df.collect()]:
            raw_df = LandedFiles.open(spark, *paths).read(
                {name: name for name in CORE_COLUMNS}
            )
            table.append(cast_numeric(raw_df), batch_id)

    return StreamJob(new_files.select("path"), process_batch, table)


def summarize_files(bronze_df: DataFrame) -> DataFrame:
    """Count the rows, distinct airlines and distinct routes in each ingested file."""
    airline_route_counts = bronze_df.groupBy("file_id", *CODE_COLUMNS).count()
    return airline_route_counts.groupBy("file_id").agg(
        F.sum("count").alias("bronze_rows"),
        count_distinct("airline").alias("airlines"),
        count_distinct("origin", "dest").alias("routes"),
    )


def append_silver(reports: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Clean, label and append flight reports to silver. Requires no state or shuffle."""
    table = warehouse.silver.batch_table("labelled_flights", _LABELLED_SCHEMA)
    return StreamJob(clean_flights(reports), table.append, table)


def track_corrections(corrections: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the latest correction for each report, with a running ``corrections`` count.

    Withdrawn reports remain as tombstones so that an older correction cannot restore them.
    """
    schema = f"{CORRECTION_SCHEMA}, corrections bigint"
    table = warehouse.bronze.upsert_table(
        "newest_corrections", schema, [RECORD_ID], ISSUE_ORDER, summed=["corrections"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            standing_corrections(batch_df, count("*").alias("corrections")), batch_id
        )

    return StreamJob(
        deduplicate_stream(corrections, "correction_id"), process_batch, table
    )
