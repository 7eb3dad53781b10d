"""Answer trip requests by scoring them with a model or replaying an endpoint's logged replies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    least,
    lit,
    posexplode,
    rint,
    sort_array,
    struct,
    when,
)

from latewing.functions import advice
from latewing.layers.rates import RATE_SPECS
from latewing.operators.lookup import once_per_key
from latewing.schema import TRIP_FEATURES
from latewing.serving.replies import decode_replies, match_replies
from latewing.serving.trips import decode_unique_requests, unless_error
from latewing.sources.tables import Table
from latewing.sources.warehouse import Warehouse
from latewing.training.model import DelayModel

ANSWER_SCHEMA = (
    "request_id bigint, error string, prediction int, probability double, verdict string, "
    "shown_percent int, gauge double, risk_band string, tips string, headline string"
)

# Fixed feature weights for the request form's illustrative chart, in tie-breaking order.
CHART_WEIGHTS = {
    "route_delay_rate": 0.28,
    "airline_delay_rate": 0.22,
    "dep_hour": 0.16,
    "distance": 0.12,
    "month": 0.09,
    "sched_duration": 0.07,
    "day_of_week": 0.04,
    "is_weekend": 0.02,
}
# The value at which each feature reaches its full weight, and the features capped at that weight.
CHART_SCALES = {
    "dep_hour": 23,
    "distance": 5000,
    "month": 12,
    "sched_duration": 600,
    "day_of_week": 7,
}
CHART_CAPPED_FEATURES = ("distance", "sched_duration")


def answers_table(warehouse: Warehouse) -> Table:
    """Return the table holding one answer or error per request."""
    return warehouse.serving.table("answers")


def contributions_table(warehouse: Warehouse) -> Table:
    """Return the table holding the chart's eight feature contributions per answered request."""
    return warehouse.serving.table("contributions")


def format_answers(predictions: DataFrame) -> DataFrame:
    """Format ``prediction`` and ``probability`` for display; results are null on ``error``."""
    prediction = col("prediction")
    probability = col("probability")
    return predictions.select(
        "request_id",
        "error",
        unless_error("prediction"),
        unless_error("probability"),
        unless_error("verdict", advice.verdict(prediction, probability)),
        unless_error("shown_percent", advice.shown_percent(prediction, probability)),
        unless_error("gauge", advice.gauge(probability)),
        unless_error("risk_band", advice.risk_band(probability)),
        unless_error("tips", advice.tips()),
        unless_error("headline", advice.headline(prediction, probability)),
        *TRIP_FEATURES,
    )


def chart_contributions(
    trips: DataFrame, weights: Mapping[str, float] = CHART_WEIGHTS
) -> DataFrame:
    """Return each trip's feature contributions (weight times scaled value), ranked ascending.

    No model is run. See ``serving.explain`` for a fitted forest's actual feature attributions.
    """
    fallback_rates = {spec.column: lit(spec.fallback) for spec in RATE_SPECS}

    def build_bar(index: int, name: str) -> Column:
        scaled = fallback_rates.get(name, col(name)) / CHART_SCALES.get(name, 1)
        if name in CHART_CAPPED_FEATURES:
            scaled = least(scaled, lit(1.0))
        contribution = scaled * weights[name]
        return struct(
            rint(contribution * 1e9).alias("nine_decimals"),
            lit(index).alias("place"),
            lit(name).alias("feature"),
            contribution.alias("contribution"),
        )

    bars = sort_array(
        array(*(build_bar(index, name) for index, name in enumerate(weights)))
    )
    return trips.select("request_id", posexplode(bars).alias("position", "bar")).select(
        "request_id",
        "bar.feature",
        "bar.contribution",
        (col("position") + 1).alias("sort_order"),
    )


def publish_answers(predictions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the answers and contributions tables, and return the stored answers."""
    stored_answers = answers_table(warehouse).replace(format_answers(predictions))
    valid_answers = stored_answers.filter(col("error").isNull())
    contributions_table(warehouse).replace(chart_contributions(valid_answers))
    return stored_answers.drop(*TRIP_FEATURES)


def score_requests(
    requests: DataFrame, airlines: DataFrame, model: DelayModel, warehouse: Warehouse
) -> DataFrame:
    """Score requests with ``model``. Invalid requests get an error without failing the batch.

    Evaluating hundreds of trees costs far more than a join, so identical trips are scored once.
    Invalid trips have their features set to null and are not scored.
    """
    masked_features = {name: unless_error(name) for name in TRIP_FEATURES}
    encoded = model.encoder.encode_trips(
        decode_unique_requests(requests, airlines).withColumns(masked_features)
    )
    predictions = once_per_key(
        encoded, model.classifier.features, model.classifier.predict
    )
    return publish_answers(predictions, warehouse)


def replay_requests(
    requests: DataFrame, airlines: DataFrame, replies: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Reproduce the form's answers from the endpoint replies sent before the timeout."""
    decoded = decode_replies(replies).withColumnRenamed("error", "reply_error")
    timeout_error = when(col("reply_id").isNull(), "timeout")
    matched = match_replies(decode_unique_requests(requests, airlines), decoded)
    predictions = matched.withColumn(
        "error", coalesce("error", timeout_error, "reply_error")
    )
    return publish_answers(predictions, warehouse)
