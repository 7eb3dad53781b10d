"""Score streaming trip requests using point-in-time delay rates.

A request's rates cover all flights reported up to its event time, regardless of arrival order. Each
micro-batch therefore stores its reports as counts, scores its new requests, and rescores previous
requests affected by late-arriving reports. Point-in-time rates are computed by subtracting later
counts from the running totals, which avoids reading data older than the earliest affected request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    to_date,
    trunc,
    zeroifnull,
)

from latewing.functions.basics import ratio_or_null
from latewing.layers.flights import clean_flights
from latewing.layers.rates import RATE_SPECS, RateSpec, delay_counts, sum_counts
from latewing.operators.lookup import Lookup, once_per_key
from latewing.operators.ordered import with_running_totals
from latewing.schema import CODE_COLUMNS, LABEL, TRIP_FEATURES
from latewing.serving.trips import decode_requests
from latewing.session import materialize
from latewing.sources.batches import BatchTable
from latewing.sources.warehouse import Warehouse
from latewing.streaming.job import StreamJob
from latewing.training.model import DelayModel

_COUNT_COLUMNS = ("flights", "delayed")
_AIRLINE_ROUTE_FIELDS = "airline string, origin string, dest string"
_TOTAL_SCHEMA = f"{_AIRLINE_ROUTE_FIELDS}, flights bigint, delayed bigint"
_TIME_FIELDS = "moment timestamp_ntz, period date"
_TRIP_SCHEMA = (
    f"request_id bigint, {_AIRLINE_ROUTE_FIELDS}, {_TIME_FIELDS}, "
    + ", ".join(f"{name} double" for name in (*TRIP_FEATURES, "frozen_probability"))
)
_ANSWER_SCHEMA = (
    "request_id bigint, route_flights bigint, route_delay_rate double, airline_flights bigint, "
    "airline_delay_rate double, frozen_probability double, probability double"
)


def score_with_live_rates(
    reports: DataFrame,
    requests: DataFrame,
    airlines: DataFrame,
    model: DelayModel,
    warehouse: Warehouse,
) -> StreamJob:
    """Upsert each valid request's delay probability using both live and training-time rates."""
    totals_table = warehouse.gold.upsert_table(
        "reported_totals", _TOTAL_SCHEMA, CODE_COLUMNS, (), _COUNT_COLUMNS
    )
    increments_table = warehouse.gold.batch_table(
        "reported_counts", f"{_TOTAL_SCHEMA}, {_TIME_FIELDS}", "period"
    )
    requests_table = warehouse.serving.batch_table(
        "asked_trips", _TRIP_SCHEMA, "period"
    )
    predictions_table = warehouse.serving.upsert_table(
        "live_rate_answers", _ANSWER_SCHEMA, ["request_id"]
    )

    def score(encoded: DataFrame) -> DataFrame:
        return once_per_key(
            encoded, model.classifier.features, model.classifier.predict_if_informed
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(
            batch_df.withColumn("period", trunc(to_date("moment"), "month"))
        )
        new_reports = events.filter(col("request_id").isNull())
        counts = new_reports.groupBy(*CODE_COLUMNS, "moment", "period").agg(
            *delay_counts()
        )
        increments_table.append(counts.hint("rebalance", "period"), batch_id)
        totals_table.upsert(sum_counts(counts, CODE_COLUMNS), batch_id)

        new_requests = events.filter(col("request_id").isNotNull()).dropDuplicates(
            ["request_id"]
        )
        frozen_scores = score(model.encoder.encode_trips(new_requests))
        frozen_scores = frozen_scores.withColumnRenamed(
            "probability", "frozen_probability"
        )
        requests_table.append(frozen_scores.hint("rebalance", "period"), batch_id)

        affected_requests = requests_table.read([batch_id]).unionByName(
            _since(requests_table, new_reports)
        )
        affected_requests = materialize(
            affected_requests.dropDuplicates(["request_id"])
        )
        encoded = model.encoder.encode_trips(affected_requests)
        totals = totals_table.read()
        increments = _since(increments_table, affected_requests)
        for spec in RATE_SPECS:
            rates = _point_in_time_rates(spec, affected_requests, totals, increments)
            encoded = encoded.drop(spec.column).join(rates, "request_id")
        predictions_table.upsert(score(encoded), batch_id)

    flights = clean_flights(reports).select(
        *CODE_COLUMNS, LABEL, col("reported_at").alias("moment")
    )
    trips = decode_requests(requests, airlines).filter(col("error").isNull())
    trips = trips.withColumnRenamed("requested_at", "moment")
    return StreamJob(
        flights.unionByName(trips, allowMissingColumns=True),
        process_batch,
        predictions_table,
    )


def _since(table: BatchTable, events: DataFrame) -> DataFrame:
    """Read rows at or after the earliest time in ``events``, pruning older monthly partitions."""
    min_exprs = (F.min(name).cast("string") for name in ("moment", "period"))
    start_time, start_month = events.agg(*min_exprs).first()
    months = [
        month for month in table.partitions() if start_month and month >= start_month
    ]
    return table.read(partitions=months).filter(
        col("moment") >= lit(start_time).cast("timestamp_ntz")
    )


def _point_in_time_rates(
    spec: RateSpec, trips: DataFrame, totals: DataFrame, increments: DataFrame
) -> DataFrame:
    """Return the flight count and delay rate for ``spec`` as of each trip's request time.

    Counts reported after the request are summed in reverse time order and subtracted from totals.
    """

    def count_as_of_request(name: str) -> Column:
        return zeroifnull(col(name) - col(f"{name}_since"))

    keys = list(spec.keys)
    request_events = trips.select("request_id", "moment", *spec.keys)
    timeline = request_events.unionByName(
        sum_counts(increments, [*keys, "moment"]), allowMissingColumns=True
    )
    reverse_time_order = (desc("moment"), asc_nulls_last("request_id"))
    count_exprs = {f"{name}_since": zeroifnull(name) for name in _COUNT_COLUMNS}
    counts_after_request = with_running_totals(
        timeline, keys, reverse_time_order, count_exprs
    ).dropna(subset="request_id")
    return (
        Lookup.build(sum_counts(totals, keys))
        .attach(counts_after_request.drop(*_COUNT_COLUMNS), keys)
        .select(
            "request_id",
            count_as_of_request("flights").alias(spec.flights_column),
            spec.or_fallback(
                ratio_or_null(
                    count_as_of_request("delayed"), count_as_of_request("flights")
                )
            ).alias(spec.column),
        )
    )
