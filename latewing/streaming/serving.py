"""Streaming jobs that score trip requests and match them to endpoint replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, make_dt_interval, to_date

from latewing.serving.answers import ANSWER_SCHEMA, format_answers
from latewing.serving.replies import TIMEOUT_SECONDS, match_replies
from latewing.serving.trips import decode_requests
from latewing.session import materialize
from latewing.sources.warehouse import Warehouse
from latewing.streaming.job import StreamJob, deduplicate_stream
from latewing.training.model import DelayModel

# Shared by requests and replies; ``reply_id`` is null for requests.
_EVENT_SCHEMA = "request_id bigint, reply_id bigint, http_status int, happened_at timestamp_ntz, day date"
_MATCH_SCHEMA = "request_id bigint, reply_id bigint, http_status int, wait_ms bigint, timed_out boolean"


def answer_requests(
    requests: DataFrame, airlines: DataFrame, model: DelayModel, warehouse: Warehouse
) -> StreamJob:
    """Score each request exactly once with a loaded model, even if it is late or duplicated."""
    table = warehouse.serving.batch_table("live_answers", ANSWER_SCHEMA)

    def process_batch(trips: DataFrame, batch_id: int) -> None:
        table.append(format_answers(model.score_trips(materialize(trips))), batch_id)

    new_trips = deduplicate_stream(decode_requests(requests, airlines), "request_id")
    return StreamJob(new_trips, process_batch, table)


def track_replies(
    requests: DataFrame, replies: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Upsert each request's reply, marking it ``timed_out`` until one within the timeout is found.

    Either side may arrive days after the other, so a stream-stream join would need unbounded state.
    Instead, both are appended to an event log partitioned by day. Each micro-batch rematches the
    affected requests, reading only the partitions within the timeout of one of its events.
    """
    event_log = warehouse.serving.batch_table("exchange_log", _EVENT_SCHEMA, "day")
    table = warehouse.serving.upsert_table(
        "reply_matches", _MATCH_SCHEMA, ["request_id"]
    )
    request_events = requests.select(
        "request_id", col("requested_at").alias("happened_at")
    )
    reply_events = replies.drop("reply_body").withColumnRenamed(
        "replied_at", "happened_at"
    )
    events = request_events.unionByName(reply_events, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_log.append(
            batch_df.distinct()
            .withColumn("day", _event_date_with_offset(0))
            .hint("rebalance", "day"),
            batch_id,
        )
        new_events = event_log.read([batch_id])
        boundary_dates = explode(
            array(
                _event_date_with_offset(-TIMEOUT_SECONDS),
                _event_date_with_offset(TIMEOUT_SECONDS),
            )
        )
        partition_dates = [
            day for (day,) in new_events.select(boundary_dates).distinct().collect()
        ]
        related_events = materialize(
            event_log.read(partitions=set(map(str, partition_dates))).join(
                new_events.select("request_id").distinct(), "request_id", "left_semi"
            )
        )
        is_request = col("reply_id").isNull()
        # Skip requests whose timeout ends outside these partitions: no new event can affect them.
        affected_requests = (
            related_events.filter(
                is_request
                & _event_date_with_offset(TIMEOUT_SECONDS).isin(partition_dates)
            )
            .groupBy("request_id")
            .agg(F.min("happened_at").alias("requested_at"))
        )
        candidate_replies = related_events.filter(~is_request).withColumnRenamed(
            "happened_at", "replied_at"
        )
        matches = match_replies(affected_requests, candidate_replies)
        table.upsert(
            matches.withColumn("timed_out", col("reply_id").isNull()), batch_id
        )

    return StreamJob(events, process_batch, table)


def _event_date_with_offset(offset_seconds: int) -> Column:
    return to_date(col("happened_at") + make_dt_interval(secs=lit(offset_seconds)))
