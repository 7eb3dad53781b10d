"""Serving log monitoring: endpoint health, route demand, drift and training-serving skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    lit,
    log,
    struct,
    to_date,
)

from latewing.functions import advice
from latewing.functions.basics import clamp, ratio_or_zero
from latewing.operators.ordered import with_percentiles
from latewing.schema import CODE_COLUMNS, ROUTE
from latewing.serving.replies import is_http_error, match_replies
from latewing.serving.trips import build_form_inputs
from latewing.training.model import DelayModel

MILES_PER_BIN = 500
LAST_DISTANCE_BIN = 10

# Lower bound on a bin's share, which keeps the stability index finite for empty bins.
MIN_BIN_SHARE = 0.0001


def endpoint_health(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute request, timeout and HTTP error counts, and median and p95 latency, per UTC day.

    The percentiles are exact. They come from a histogram with one bin per millisecond up to the
    timeout, so its size is bounded regardless of request volume.
    """
    matched = match_replies(
        requests.select("request_id", "requested_at").dropDuplicates(["request_id"]),
        replies.drop("reply_body"),
    )
    has_reply = col("reply_id").isNotNull()
    count_columns = ("requests", "timeouts", "http_errors")
    histogram = matched.groupBy(
        to_date("requested_at").alias("request_date"), "wait_ms"
    ).agg(
        count("*").alias("requests"),
        count_if(~has_reply).alias("timeouts"),
        count_if(has_reply & is_http_error(col("http_status"))).alias("http_errors"),
    )
    percentiles = {"median_ms": 50, "p95_ms": 95}
    return (
        with_percentiles(
            histogram, ["request_date"], "wait_ms", "requests", percentiles
        )
        .groupBy("request_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(F.min(name).alias(name) for name in percentiles),
        )
    )


def frequent_routes(requests: DataFrame, k: int = 100) -> DataFrame:
    """Return the routes that account for at least ``1 / k`` of requests, with exact counts.

    At most ``k`` routes can meet that threshold, so a top-k over the route counts finds them all
    without approximation.
    """
    request_routes = (
        requests.filter("origin <> dest").select("request_id", *ROUTE).distinct()
    )
    counts = request_routes.rollup(struct(*ROUTE).alias("route")).agg(
        count("*").alias("requests")
    )
    return (
        counts.orderBy(desc("requests"))
        .limit(k + 1)
        .withColumn("total_requests", F.max("requests").over(Window.partitionBy()))
        .filter(
            col("route").isNotNull() & (col("requests") * k >= col("total_requests"))
        )
        .select("route.*", "requests", "total_requests")
    )


def request_drift(flights: DataFrame, trips: DataFrame) -> DataFrame:
    """Bin gold flights and valid trips, and compute each feature's population stability index."""
    distance_bin = floor(clamp(col("distance") / MILES_PER_BIN, 0, LAST_DISTANCE_BIN))
    bins = {name: col(name) for name in ("month", "day_of_week", "dep_hour")}
    bins["distance"] = distance_bin

    def bin_features(df: DataFrame, is_flight: bool) -> DataFrame:
        bin_columns = (expr.try_cast("int").alias(name) for name, expr in bins.items())
        return df.select(lit(is_flight).alias("is_flight"), *bin_columns)

    window = Window.partitionBy("feature")

    def bin_share(column: str) -> Column:
        return greatest(
            ratio_or_zero(column, F.sum(column).over(window)), lit(MIN_BIN_SHARE)
        )

    expected = col("flight_share")
    actual = col("request_share")
    divergence = (expected - actual) * log(expected / actual)
    return (
        bin_features(flights, True)
        .unionByName(bin_features(trips, False))
        .unpivot("is_flight", list(bins), "feature", "bin_no")
        .groupBy("feature", "bin_no")
        .agg(
            count_if("is_flight").alias("flights"),
            count_if(~col("is_flight")).alias("requests"),
        )
        .withColumns(
            {
                "flight_share": bin_share("flights"),
                "request_share": bin_share("requests"),
            }
        )
        .withColumn("stability_index", F.sum(divergence).over(window))
    )


def find_encoding_mismatches(
    codes: DataFrame, requests: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compare the code the form sends for each menu option with its training code.

    ``read_as`` is the category the model interprets the form's code as. ``requests`` counts the
    requests that selected the option, valid or not.
    """

    def normalize_menu(
        menu: DataFrame, column_name: str, category: str, choice: str
    ) -> DataFrame:
        selected = menu.select(lit(column_name), "list_position", category, choice)
        return selected.toDF("column_name", "form_code", "category", "choice")

    menus = normalize_menu(airlines, "airline", "airline", "airline_name")
    for airport_column in ROUTE:
        menus = menus.unionByName(
            normalize_menu(airports, airport_column, "airport", "airport")
        )
    request_counts = (
        requests.select("request_id", col("airline_name").alias("airline"), *ROUTE)
        .distinct()
        .unpivot([], list(CODE_COLUMNS), "column_name", "choice")
        .groupBy("column_name", "choice")
        .agg(count("*").alias("requests"))
    )
    training_codes = codes.select("column_name", "category", "code")
    by_category = training_codes.toDF("column_name", "category", "trained_code")
    by_code = training_codes.toDF("column_name", "read_as", "form_code")
    return (
        menus.join(by_category, ["column_name", "category"], "left")
        .join(by_code, ["column_name", "form_code"], "left")
        .join(request_counts, ["column_name", "choice"], "left")
        .select(
            "column_name",
            "form_code",
            "category",
            "trained_code",
            "read_as",
            (~col("trained_code").eqNullSafe(col("form_code"))).alias("mismatch"),
            coalesce("requests", lit(0)).alias("requests"),
        )
    )


def measure_training_serving_skew(
    trips: DataFrame, airports: DataFrame, model: DelayModel
) -> DataFrame:
    """Measure how verdicts for valid trips change when scored with the form's codes and rates.

    Returns one row per pair of correct ``verdict`` and ``form_verdict``, with the mean error and
    maximum absolute error that the form's inputs cause in the delay probability.
    """
    verdict = advice.verdict(col("prediction"), col("probability"))
    baseline = model.score_trips(trips).select(
        *trips.columns,
        verdict.alias("verdict"),
        col("probability").alias("right_probability"),
    )
    error = col("probability") - col("right_probability")
    return (
        model.classifier.predict(build_form_inputs(baseline, airports))
        .groupBy("verdict", verdict.alias("form_verdict"))
        .agg(
            count("*").alias("requests"),
            avg(error).alias("mean_error"),
            F.max(F.abs(error)).alias("largest_error"),
        )
    )
