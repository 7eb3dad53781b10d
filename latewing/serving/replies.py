"""Model endpoint logs: decode JSON replies and join them to their requests."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    floor,
    lit,
    map_contains_key,
    min_by,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from latewing.functions.basics import first_matching_rule
from latewing.operators.lookup import Lookup
from latewing.serving.trips import unless_error

# How long the form waits for a reply.
TIMEOUT_SECONDS = 60

# Accepted keys for each field of a prediction object, in order of precedence, and the default
# used when none is present.
LABEL_KEYS, DEFAULT_LABEL = ("label", "0"), 0
PROBABILITY_KEYS = ("probability", "1")
DEFAULT_PROBABILITY = 0.5

# Default delay probabilities for a bare label of 1 and for any other bare label.
BARE_DELAY_PROBABILITY = 0.75
BARE_ON_TIME_PROBABILITY = 0.25

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_DECIMAL_PATTERN = r"\A\s*+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\s*+\z"


def is_http_error(status: Column) -> Column:
    """Return true for a connection failure (null status) or a 4xx or 5xx status."""
    return status.isNull() | status.between(400, 599)


def decode_replies(replies: DataFrame) -> DataFrame:
    """Replace each reply's body with its ``prediction`` and ``probability``, or an ``error``.

    Only the first prediction is used. It may be an object or a bare label, and its numbers may be
    quoted. Unparseable replies get an ``endpoint_error``.

    Duplicate keys resolve to the last value. Spark only supports this through a session setting
    read at execution time, so this enables ``DUPLICATE_KEYS_SETTING`` and leaves it enabled.
    """
    replies.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    passthrough_cols = replies.drop("reply_body").columns
    entry = col("entry")
    label = when(
        entry.isNull(), _get_json_value(".predictions[0]", "string")
    ).otherwise(_get_first_present(entry, LABEL_KEYS, DEFAULT_LABEL))
    probability = (
        when(entry.isNotNull(), _parse_finite_number(col("stated_probability")))
        .when(col("prediction") == 1, BARE_DELAY_PROBABILITY)
        .otherwise(BARE_ON_TIME_PROBABILITY)
    )
    is_empty = _get_json_value("", "map<string, variant>").isNotNull() & (
        _get_json_value(".predictions", "string").isNull()
        | (array_size(_get_json_value(".predictions", "array<variant>")) == 0)
    )
    is_decoded = col("prediction").isNotNull() & col("probability").isNotNull()
    error = when(
        ~is_decoded, first_matching_rule({"empty_response": is_empty}, "endpoint_error")
    )
    return (
        _with_parsed_body(replies)
        .withColumn("entry", _get_json_value(".predictions[0]", "map<string, string>"))
        .withColumn("stated_label", label)
        .withColumn(
            "stated_probability",
            _get_first_present(entry, PROBABILITY_KEYS, DEFAULT_PROBABILITY),
        )
        .withColumn(
            "prediction", _parse_finite_number(col("stated_label")).try_cast("int")
        )
        .withColumn("probability", probability)
        .withColumn("error", error)
        .select(
            *passthrough_cols,
            unless_error("prediction"),
            unless_error("probability"),
            "error",
        )
    )


def match_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each request to its earliest reply within the timeout, adding latency as ``wait_ms``.

    ``requests`` must be unique by id; ``replies`` may contain duplicates. Timestamp ties are broken
    by the lowest reply id. The reply columns are null for requests that timed out.
    """
    request_lookup = Lookup.build(requests)
    request_times = request_lookup.narrow(
        lambda df: df.select("request_id", "requested_at")
    )
    latency = (col("replied_at") - col("requested_at")).cast("decimal(20, 6)")
    reply_columns = replies.drop("request_id").columns
    reply = struct(
        *reply_columns, floor(latency * 1000).cast("bigint").alias("wait_ms")
    )
    earliest = (
        request_times.attach(replies, ["request_id"], "inner")
        .filter(latency.between(0, TIMEOUT_SECONDS))
        .groupBy("request_id")
        .agg(min_by(reply, struct("replied_at", "reply_id")).alias("reply"))
    )
    return request_lookup.table.join(earliest, "request_id", "left").select(
        *requests.columns, "reply.*"
    )


def _with_parsed_body(replies: DataFrame) -> DataFrame:
    """Add the variant column that ``_get_json_value`` reads; null on HTTP errors or invalid JSON.

    Spark's parser ignores anything after the first complete value. To detect trailing content, the
    body is wrapped in an array ending in its checksum, which must parse as the second element.
    """
    checksum = xxhash64("reply_body")
    wrapped = concat(
        lit("["), "reply_body", lit(","), checksum.cast("string"), lit("]")
    )
    is_valid_json = try_variant_get("parsed", "$[1]", "bigint") == checksum
    return replies.withColumn("parsed", try_parse_json(wrapped)).withColumn(
        "parsed",
        when(is_valid_json & ~is_http_error(col("http_status")), col("parsed")),
    )


def _get_json_value(path: str, data_type: str) -> Column:
    """Extract the body's value at a JSON path; null if missing, null or of an incompatible type."""
    return try_variant_get("parsed", f"$[0]{path}", data_type)


def _get_first_present(entry: Column, keys: Sequence[str], default: float) -> Column:
    """Return the string value of the first key present, even if null, or else ``default``."""
    value = lit(str(default))
    for key in reversed(keys):
        value = when(map_contains_key(entry, key), entry[key]).otherwise(value)
    return value


def _parse_finite_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null on failure."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)
