"""Queries that run streaming jobs by replaying tables as micro-batches into a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from latewing.layers.flights import clean_flights
from latewing.schema import (
    CODE_COLUMNS,
    CORRECTION_SCHEMA,
    FLAG_COLUMNS,
    FLIGHT_SCHEMA,
    LABEL,
    RECORD_ID,
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
)
from latewing.session import new_scratch_dir
from latewing.sources import files
from latewing.sources.datasets import land_releases, read_table
from latewing.sources.replay import REPLAY_BATCHES, replay_as_stream
from latewing.sources.warehouse import Warehouse
from latewing.streaming import layers, live_scoring, rates, serving
from latewing.training.classifiers import LIGHT_FOREST, Forest
from latewing.training.encoder import DurationUnit
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry

_SCHEMAS = {
    "raw_flights": FLIGHT_SCHEMA,
    "flight_corrections": CORRECTION_SCHEMA,
    "trip_requests": REQUEST_SCHEMA,
    "endpoint_replies": REPLY_SCHEMA,
}


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream release files into bronze and return row, airline and route counts per file.

    Files reach the landing directory in several deliveries, and the job restarts for each one.
    """
    staging_dir = land_releases(spark, data_dir, drops=REPLAY_BATCHES)
    landing_dir = new_scratch_dir(spark)
    files.make_dirs(spark, landing_dir)
    job = layers.ingest_landing(landing_dir, Warehouse.fresh(spark))
    for index, delivery_dir in enumerate(files.find(spark, f"{staging_dir}/drop=*")):
        files.move(spark, delivery_dir, f"{landing_dir}/delivery-{index}")
        job.catch_up()
    return layers.summarize_files(job.table.read())


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the silver table of labelled flights."""
    job = layers.append_silver(
        _stream(spark, data_dir, "raw_flights"), Warehouse.fresh(spark)
    )
    passthrough_columns = (
        RECORD_ID,
        "fl_date",
        *CODE_COLUMNS,
        "distance",
        "dep_delay",
        "arr_delay",
    )
    return job.catch_up().select(
        *passthrough_columns, LABEL, "dep_hour", "time_of_day", "is_weekend"
    )


def stream_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the live delay rates per airline and route."""
    job = rates.track_rates(
        _stream(spark, data_dir, "raw_flights"), Warehouse.fresh(spark)
    )
    return rates.get_rates_by_airline_route(job.catch_up())


def stream_daily_origin_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay metrics per origin from reports made within 72 hours of the day's start.

    Later reports are counted separately and never change that day's delay metrics.
    """
    reports = _stream(spark, data_dir, "raw_flights")
    return rates.track_daily_delays(reports, Warehouse.fresh(spark)).catch_up()


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all corrections and return the latest one for each corrected report.

    The result is unaffected by arrival order or duplicates.
    """
    corrections = _stream(spark, data_dir, "flight_corrections")
    latest_corrections = layers.track_corrections(
        corrections, Warehouse.fresh(spark)
    ).catch_up()
    report_columns = (
        "fl_date",
        *CODE_COLUMNS,
        "dep_delay",
        "arr_delay",
        "distance",
        *FLAG_COLUMNS,
    )
    return latest_corrections.select(
        RECORD_ID, "correction_id", "corrections", "withdrawn", *report_columns
    )


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per streamed request, using a model loaded before the stream starts."""
    warehouse = Warehouse.fresh(spark)
    registry = ModelRegistry(warehouse)
    flights = clean_flights(read_table(spark, data_dir, "raw_flights"))
    model = DelayModel.fit(LIGHT_FOREST, flights, DurationUnit.MINUTES)
    job = serving.answer_requests(
        _stream(spark, data_dir, "trip_requests"),
        read_table(spark, data_dir, "form_airlines"),
        registry.load(registry.add(LIGHT_FOREST, model)),
        warehouse,
    )
    is_valid = col("error").isNull().alias("is_valid")
    return job.catch_up().select("request_id", is_valid, "probability", "verdict")


def stream_live_rate_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's point-in-time rates and delay probability with and without them.

    The primary random forest is trained once, only on reports that predate every request.
    """
    warehouse = Warehouse.fresh(spark)
    registry = ModelRegistry(warehouse)
    requests = read_table(spark, data_dir, "trip_requests")
    first_request_time = requests.agg(F.min("requested_at").cast("string")).first()[0]
    is_before_cutoff = col("reported_at") < lit(first_request_time).cast(
        "timestamp_ntz"
    )
    flights = clean_flights(read_table(spark, data_dir, "raw_flights")).filter(
        is_before_cutoff
    )
    model = DelayModel.fit(Forest(), flights, DurationUnit.MINUTES, allow_empty=True)
    return live_scoring.score_with_live_rates(
        _stream(spark, data_dir, "raw_flights"),
        _stream(spark, data_dir, "trip_requests"),
        read_table(spark, data_dir, "form_airlines"),
        registry.load(registry.add(Forest(), model)),
        warehouse,
    ).catch_up()


def stream_reply_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's earliest reply within one minute and its latency, or ``timed_out``.

    Matching depends only on event time, not on the arrival order of the two streams.
    """
    requests = _stream(spark, data_dir, "trip_requests")
    replies = _stream(spark, data_dir, "endpoint_replies")
    return serving.track_replies(requests, replies, Warehouse.fresh(spark)).catch_up()


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table_name), _SCHEMAS[table_name]
    )
