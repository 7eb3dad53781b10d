"""Tests that streaming jobs produce the same table with or without crashes and restarts."""

import os
from datetime import datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from latewing.layers.flights import clean_flights
from latewing.schema import (
    CORRECTION_SCHEMA,
    FLIGHT_SCHEMA,
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
)
from latewing.serving.answers import score_requests
from latewing.serving.sql import REQUEST_VALIDATION
from latewing.session import create_local_df
from latewing.sources.datasets import land_releases, read_table
from latewing.sources.replay import replay_as_stream, read_file_stream
from latewing.sources.batches import BatchTable
from latewing.streaming import layers, live_scoring, queries, rates, serving, sql
from latewing.streaming.job import deduplicate_stream
from latewing.training.classifiers import Forest
from latewing.training.encoder import DurationUnit
from latewing.training.model import DelayModel
from tests.support import (
    DELAYED_OVERRIDES,
    DEFAULT_REQUEST,
    QUICK_FOREST,
    make_airline_lookup_df,
    assert_same_rows,
    make_reports_df,
    make_requests_df,
    run_sql,
    stop_at_call,
    values,
)


def catch_up_with_crashes(make_job, *args):
    """Run a job to completion, restarting it after each of two injected crashes.

    The first comes after a batch is written but before Spark commits it to the checkpoint.
    The second comes before a batch is written.
    """
    for after_write in (True, False):
        with stop_at_call(BatchTable, "append", 2, after_write):
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                make_job(*args).catch_up()
    return make_job(*args).catch_up()


def assert_matches_sql(df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert_same_rows(df.select(*expected.column_names), expected)


@pytest.fixture
def stream(spark, awkward):
    return lambda name, schema: replay_as_stream(
        read_table(spark, awkward, name), schema, batches=4
    )


class TestAfterStops:
    def test_landing_ingest_recovers(self, spark, awkward, warehouse):
        landing_dir = land_releases(spark, awkward)
        files_per_batch = 2
        ingested_df = catch_up_with_crashes(
            layers.ingest_landing, landing_dir, warehouse, files_per_batch
        )
        assert_matches_sql(
            layers.summarize_files(ingested_df), awkward, sql.STREAM_LANDING_INGEST
        )

    def test_silver_append_recovers(self, stream, awkward, warehouse):
        report_stream = stream("raw_flights", FLIGHT_SCHEMA)
        silver_df = catch_up_with_crashes(
            layers.append_silver, report_stream, warehouse
        )
        assert_matches_sql(silver_df, awkward, sql.STREAM_SILVER_APPEND)

    def test_corrections_upsert_recovers(self, stream, awkward, warehouse):
        correction_stream = stream("flight_corrections", CORRECTION_SCHEMA)
        latest_df = catch_up_with_crashes(
            layers.track_corrections, correction_stream, warehouse
        )
        assert_matches_sql(latest_df, awkward, sql.STREAM_CORRECTIONS_UPSERT)

    def test_rate_aggregation_recovers(self, stream, awkward, warehouse):
        report_stream = stream("raw_flights", FLIGHT_SCHEMA)
        stored_df = catch_up_with_crashes(rates.track_rates, report_stream, warehouse)
        assert_matches_sql(
            rates.get_rates_by_airline_route(stored_df), awkward, sql.STREAM_ROUTE_RATES
        )

    def test_daily_delay_aggregation_recovers(self, stream, awkward, warehouse):
        report_stream = stream("raw_flights", FLIGHT_SCHEMA)
        daily_df = catch_up_with_crashes(
            rates.track_daily_delays, report_stream, warehouse
        )
        assert_matches_sql(daily_df, awkward, sql.STREAM_DAILY_ORIGIN_DELAYS)

    def test_reply_matching_recovers(self, stream, awkward, warehouse):
        streams = stream("trip_requests", REQUEST_SCHEMA), stream(
            "endpoint_replies", REPLY_SCHEMA
        )
        matches_df = catch_up_with_crashes(serving.track_replies, *streams, warehouse)
        assert_matches_sql(matches_df, awkward, sql.STREAM_REPLY_MATCHING)

    def test_stream_scoring_matches_batch_scoring(
        self, spark, stream, awkward, warehouse
    ):
        flights = clean_flights(read_table(spark, awkward, "raw_flights"))
        model = DelayModel.fit(QUICK_FOREST, flights, DurationUnit.MINUTES)
        scoring_args = (make_airline_lookup_df(spark), model, warehouse)
        request_stream = stream("trip_requests", REQUEST_SCHEMA)
        assert_same_rows(
            catch_up_with_crashes(
                serving.answer_requests, request_stream, *scoring_args
            ),
            score_requests(read_table(spark, awkward, "trip_requests"), *scoring_args),
        )

    def test_live_rates_are_as_of_request_time(self, spark, stream, awkward, warehouse):
        flights = clean_flights(read_table(spark, awkward, "raw_flights"))
        model = DelayModel.fit(QUICK_FOREST, flights, DurationUnit.MINUTES)
        streams = stream("raw_flights", FLIGHT_SCHEMA), stream(
            "trip_requests", REQUEST_SCHEMA
        )
        job_args = (
            live_scoring.score_with_live_rates,
            *streams,
            make_airline_lookup_df(spark),
            model,
            warehouse,
        )
        assert_matches_sql(
            catch_up_with_crashes(*job_args), awkward, sql.RATES_AT_REQUEST
        )


def test_new_reports_update_request_rates_and_probability(spark, warehouse, tmp_path):
    reports_dir = tmp_path / "reports"
    requests_dir = tmp_path / "requests"
    history_df = make_reports_df(spark, *[{}, DELAYED_OVERRIDES | {"dest": "CCC"}] * 10)
    model = DelayModel.fit(
        Forest(trees=20, max_depth=2), clean_flights(history_df), DurationUnit.MINUTES
    )
    history_df.write.parquet(str(reports_dir))
    make_requests_df(spark, {"airline_name": "Zephyrine Air (ZZ)"}).write.parquet(
        str(requests_dir)
    )
    job = live_scoring.score_with_live_rates(
        read_file_stream(spark, str(reports_dir), FLIGHT_SCHEMA),
        read_file_stream(spark, str(requests_dir), REQUEST_SCHEMA),
        *(make_airline_lookup_df(spark), model, warehouse),
    )
    ((*rates_before, static_prob_before, live_prob_before),) = values(job.catch_up())
    requested_at = DEFAULT_REQUEST["requested_at"]
    at_cutoff, after_cutoff = (
        {"reported_at": requested_at.replace(microsecond=n)} | DELAYED_OVERRIDES
        for n in (0, 1)
    )
    make_reports_df(spark, *[at_cutoff] * 30, after_cutoff).write.parquet(
        str(reports_dir), "append"
    )
    ((*rates_after, static_prob_after, live_prob_after),) = values(job.catch_up())
    assert (rates_before, rates_after) == ([1, 10, 0, 20, 0.5], [1, 40, 0.75, 50, 0.8])
    assert static_prob_before == static_prob_after == live_prob_before < live_prob_after


def test_late_reply_reads_only_relevant_date_partitions(spark, warehouse, tmp_path):
    requests_dir = tmp_path / "requests"
    replies_dir = tmp_path / "replies"
    replies_dir.mkdir()
    overrides = [
        {"requested_at": datetime(2024, 1, day, 23, 59, 30)} for day in range(1, 10)
    ]
    make_requests_df(spark, *overrides).write.parquet(str(requests_dir))
    job = serving.track_replies(
        read_file_stream(spark, str(requests_dir), REQUEST_SCHEMA),
        read_file_stream(spark, str(replies_dir), REPLY_SCHEMA),
        warehouse,
    )
    job.catch_up()

    def capture_partitions_read(*reply_times):
        replies = [
            {"reply_id": ts.hour, "request_id": 2, "replied_at": ts}
            for ts in reply_times
        ]
        create_local_df(spark, replies, REPLY_SCHEMA).write.parquet(
            str(replies_dir), "append"
        )
        patcher = mock.patch.object(
            BatchTable, "read", autospec=True, side_effect=BatchTable.read
        )
        with patcher as read_spy:
            matches_df = job.catch_up()
        assert values(matches_df.filter("NOT timed_out"), "request_id", "wait_ms") == [
            (2, 40_000)
        ]
        return {
            day
            for call in read_spy.call_args_list
            for day in call.kwargs.get("partitions", ())
        }

    late_ts = datetime(2024, 1, 3, 0, 0, 10)
    current_ts = datetime(2024, 1, 9, 12)
    assert capture_partitions_read(late_ts, current_ts) == {
        "2024-01-02",
        "2024-01-03",
        "2024-01-09",
    }
    assert capture_partitions_read(datetime(2024, 1, 2, 11)) == {"2024-01-02"}


def test_deduplication_stores_only_keys_in_state(spark, stream, tmp_path):
    deduplicated_df = deduplicate_stream(
        stream("flight_corrections", CORRECTION_SCHEMA), "correction_id"
    )
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    for operator_id in (0, 1):
        state_df = spark.read.load(str(tmp_path), "statestore", operatorId=operator_id)
        assert "correction_id" in state_df.schema.simpleString()
        assert "remarks" not in state_df.schema.simpleString()


def test_match_updates_when_earlier_reply_arrives_out_of_order(
    spark, warehouse, tmp_path
):
    requests_dir = tmp_path / "requests"
    replies_dir = tmp_path / "replies"
    requests_dir.mkdir()
    replies_dir.mkdir()
    job = serving.track_replies(
        read_file_stream(spark, str(requests_dir), REQUEST_SCHEMA),
        read_file_stream(spark, str(replies_dir), REPLY_SCHEMA),
        warehouse,
    )

    def process_reply(reply_id, request_id, **time_fields):
        replied_at = DEFAULT_REQUEST["requested_at"].replace(**time_fields)
        reply = {
            "reply_id": reply_id,
            "request_id": request_id,
            "replied_at": replied_at,
        }
        create_local_df(spark, [reply], REPLY_SCHEMA).write.parquet(
            str(replies_dir), "append"
        )
        return values(job.catch_up(), "request_id", "reply_id", "wait_ms", "timed_out")

    assert process_reply(10, request_id=1, minute=1) == []
    make_requests_df(spark, {}, {}).write.parquet(str(requests_dir), "append")
    assert process_reply(11, request_id=2, hour=23) == [
        (1, 10, 60000, False),
        (2, None, None, True),
    ]
    assert process_reply(12, request_id=2, minute=1)[1] == (2, 12, 60000, False)
    assert process_reply(13, request_id=2, second=3)[1] == (2, 13, 3000, False)
    assert process_reply(14, request_id=2, second=9) == [
        (1, 10, 60000, False),
        (2, 13, 3000, False),
    ]


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    original_conf = spark.conf.getAll
    job = rates.track_daily_delays(
        read_file_stream(spark, str(tmp_path), FLIGHT_SCHEMA), warehouse
    )
    query = job.start(every="100 milliseconds")
    try:
        for flight_count in (1, 2):
            make_reports_df(spark, {}).write.parquet(str(tmp_path), "append")
            query.processAllAvailable()
            assert values(job.table.read(), "flights") == [(flight_count,)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_ingests_file_names_with_spaces_and_brackets(warehouse, tmp_path):
    (tmp_path / "june [1] 100%.csv").write_text("Airline,Month\nZZ,6\n")
    ingested_df = layers.ingest_landing(str(tmp_path), warehouse).catch_up()
    assert values(ingested_df, "airline", "month") == [("ZZ", 6.0)]


def test_ingests_file_with_old_modification_time(warehouse, tmp_path):
    job = layers.ingest_landing(str(tmp_path), warehouse)
    (tmp_path / "new.csv").write_text("month\n6\n")
    job.catch_up()
    (tmp_path / "old.csv").write_text("month\n1\n")
    os.utime(tmp_path / "old.csv", (10**9, 10**9))
    assert values(job.catch_up(), "month") == [(1.0,), (6.0,)]


def test_streamed_requests_are_processed_exactly_once(spark, tiny_data):
    scored_df = queries.stream_request_scoring(spark, tiny_data)
    validity_sql = (
        f"SELECT request_id, error IS NULL AS is_valid FROM ({REQUEST_VALIDATION})"
    )
    assert_matches_sql(scored_df, tiny_data, validity_sql)
    assert scored_df.filter("is_valid <> (probability IS NOT NULL)").isEmpty()
