"""Serving and monitoring queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from latewing.functions import advice
from latewing.layers.flights import clean_flights, filter_gold_eligible
from latewing.schema import FEATURE_COLUMNS
from latewing.serving import answers, explain, monitoring, replies, trips
from latewing.sources.datasets import read_table
from latewing.sources.warehouse import Warehouse
from latewing.training.classifiers import LIGHT_FOREST, Forest
from latewing.training.encoder import DurationUnit, Encoder
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first validation error, or its airline code, month and weekday."""
    decoded_columns = map(trips.unless_error, ("airline", "month", "day_of_week"))
    validated = trips.decode_unique_requests(
        *_read_requests_and_airlines(spark, data_dir)
    )
    return validated.select("request_id", "error", *decoded_columns)


def request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features and JSON payload that the web form sends for each valid request.

    The form has no historical data: its rates are constants and its codes are menu positions.
    """
    airports = read_table(spark, data_dir, "form_airports")
    inputs = trips.build_form_inputs(_read_valid_trips(spark, data_dir), airports)
    return inputs.select(
        "request_id", *FEATURE_COLUMNS, trips.payload().alias("payload")
    )


def request_features_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the features that each valid request would have had as a training flight.

    A route or airline without history gets the fallback rate, and an unseen category gets code 0.
    """
    encoder = Encoder.fit(_flights(spark, data_dir), DurationUnit.MINUTES)
    return encoder.encode_trips(_read_valid_trips(spark, data_dir)).select(
        "request_id", *FEATURE_COLUMNS
    )


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form chart's eight contributions per valid request; ``sort_order`` 1 is lowest."""
    return answers.chart_contributions(_read_valid_trips(spark, data_dir))


def travel_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early-departure, Friday and peak-month tips that apply to each valid request."""
    return _read_valid_trips(spark, data_dir).select(
        "request_id", advice.tip_count().alias("tip_count"), advice.tips().alias("tips")
    )


def reply_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged reply's JSON into a prediction and probability, or an error."""
    decoded = replies.decode_replies(read_table(spark, data_dir, "endpoint_replies"))
    return decoded.select(
        "reply_id", "request_id", "prediction", "probability", "error"
    ).distinct()


def request_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the result shown to each traveller from the request and reply logs.

    A request that was invalid, timed out after a minute or got a bad reply has an ``error``.
    """
    reply_log = read_table(spark, data_dir, "endpoint_replies")
    requests, airlines = _read_requests_and_airlines(spark, data_dir)
    verdicts = answers.replay_requests(
        requests, airlines, reply_log, Warehouse.fresh(spark)
    )
    return verdicts.drop("headline")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with a saved and reloaded primary forest, and return the stored results.

    An invalid request gets an ``error`` and no prediction.
    """
    warehouse = Warehouse.fresh(spark)
    registry = ModelRegistry(warehouse)
    model = registry.load(_register_forest(spark, data_dir, registry))
    scored = answers.score_requests(
        *_read_requests_and_airlines(spark, data_dir), model, warehouse
    )
    return scored.select(
        "request_id",
        "error",
        "probability",
        "prediction",
        "verdict",
        "shown_percent",
        "risk_band",
        "tips",
    )


def request_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the primary forest's delay probability to its features for each valid request.

    A request's eleven contributions sum to its ``probability`` minus ``base_probability``.
    """
    registry = ModelRegistry(Warehouse.fresh(spark))
    model_dir = registry.folder(_register_forest(spark, data_dir, registry))
    return explain.forest_attributions(_read_valid_trips(spark, data_dir), model_dir)


def safest_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's delay probability at its requested and lowest-risk hours."""
    model = DelayModel.fit(
        LIGHT_FOREST, _flights(spark, data_dir), DurationUnit.MINUTES
    )
    return explain.find_best_departure_hours(_read_valid_trips(spark, data_dir), model)


def encoding_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu option's form code and the category a trained model interprets it as.

    The menus and the training codes are ordered differently, so most options are misinterpreted.
    """
    return monitoring.find_encoding_mismatches(
        Encoder.fit(_flights(spark, data_dir)).codes.table,
        *_read_requests_and_airlines(spark, data_dir),
        read_table(spark, data_dir, "form_airports"),
    )


def form_skew_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by correct verdict and by the verdict from the form's codes and rates.

    Uses the primary forest, the same model that ``score_requests`` serves.
    """
    model = DelayModel.fit(Forest(), _flights(spark, data_dir), DurationUnit.MINUTES)
    airports = read_table(spark, data_dir, "form_airports")
    return monitoring.measure_training_serving_skew(
        _read_valid_trips(spark, data_dir), airports, model
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold flight and request shares per feature bin, with the population stability index.

    An index above about 0.25 means the model mostly scores trips that were rare in training.
    """
    gold = filter_gold_eligible(_flights(spark, data_dir))
    return monitoring.request_drift(gold, _read_valid_trips(spark, data_dir))


def endpoint_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request, timeout and HTTP error counts, with median and p95 latency."""
    requests = read_table(spark, data_dir, "trip_requests")
    return monitoring.endpoint_health(
        requests, read_table(spark, data_dir, "endpoint_replies")
    )


def frequent_requested_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with at least 1% of requests, where predictions matter most."""
    return monitoring.frequent_routes(read_table(spark, data_dir, "trip_requests"))


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(read_table(spark, data_dir, "raw_flights"))


def _read_requests_and_airlines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "trip_requests")
    return requests, read_table(spark, data_dir, "form_airlines")


def _read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.valid_trips(*_read_requests_and_airlines(spark, data_dir))


def _register_forest(
    spark: SparkSession, data_dir: str, registry: ModelRegistry
) -> int:
    model = DelayModel.fit(Forest(), _flights(spark, data_dir), DurationUnit.MINUTES)
    return registry.add(Forest(), model)
