"""Validate trip requests and decode their text fields into numeric model features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
)

from latewing.functions.basics import first_matching_rule
from latewing.functions.schedule import is_weekend
from latewing.layers.rates import RATE_SPECS
from latewing.schema import CODE_COLUMNS, FEATURE_COLUMNS, ROUTE, TRIP_FEATURES
from latewing.training.encoder import UNSEEN_CODE

# The form's menu options, in order from month 1 and weekday 1.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

LAST_HOUR = 23


def decode_requests(requests: DataFrame, airlines: DataFrame) -> DataFrame:
    """Decode each request into a trip with its first validation ``error``, or null if valid.

    Strings must match exactly. Airports outside the menu and implausible distances are accepted.
    ``airlines`` is the form's menu, which Spark broadcasts based on its file size. Rows are not
    deduplicated, so this also works on streaming DataFrames.
    """
    menu = airlines.select(
        "airline_name", "airline", col("list_position").alias("menu_position")
    )
    decoded = requests.join(menu, "airline_name", "left").withColumns(
        {
            "month": _position_in(MONTH_NAMES, col("month_name")),
            "day_of_week": _position_in(DAY_NAMES, col("day_name")),
            "distance": col("distance").cast("double"),
            "sched_duration": col("sched_duration").cast("double"),
        }
    )
    hour = col("dep_hour")
    error = first_matching_rule(
        {
            "same_airport": col("origin").eqNullSafe(col("dest")),
            "unknown_airline": col("airline").isNull(),
            "unknown_month": col("month").isNull(),
            "unknown_day": col("day_of_week").isNull(),
            "bad_hour": hour.isNull() | ~hour.between(0, LAST_HOUR),
            "missing_number": col("distance").isNull() | col("sched_duration").isNull(),
        }
    )
    trips = decoded.withColumns(
        {"error": error, "is_weekend": is_weekend(col("day_of_week"))}
    )
    return trips.select(
        "request_id",
        "requested_at",
        "error",
        *CODE_COLUMNS,
        *TRIP_FEATURES,
        "menu_position",
    )


def decode_unique_requests(requests: DataFrame, airlines: DataFrame) -> DataFrame:
    """Decode all requests and deduplicate by id, with partial aggregation before the shuffle."""
    return decode_requests(requests, airlines).dropDuplicates(["request_id"])


def valid_trips(requests: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return one decoded trip per valid request id."""
    valid = decode_requests(requests, airlines).filter(col("error").isNull())
    return valid.drop("error").dropDuplicates(["request_id"])


def unless_error(name: str, value: Column | None = None) -> Column:
    """Return column ``name``, or ``value`` aliased to it, set to null in rows with an ``error``."""
    return when(col("error").isNull(), col(name) if value is None else value).alias(
        name
    )


def build_form_inputs(trips: DataFrame, airports: DataFrame) -> DataFrame:
    """Build model inputs as the web form does, with fallback rates and menu positions as codes.

    These codes differ from the training codes. Use the model's own ``Encoder`` for scoring.
    """
    trips = trips.withColumns(
        {
            **{spec.column: lit(spec.fallback) for spec in RATE_SPECS},
            "airline_enc": col("menu_position"),
        }
    )
    for column in ROUTE:
        menu = airports.select("airport", "list_position").toDF(column, f"{column}_enc")
        trips = trips.join(menu, column, "left").fillna({f"{column}_enc": UNSEEN_CODE})
    return trips


def payload() -> Column:
    """Serialize a row's model inputs as the JSON request body for a serving endpoint."""
    return to_json(struct(array(struct(*FEATURE_COLUMNS)).alias("dataframe_records")))


def _position_in(names: tuple[str, ...], name: Column) -> Column:
    positions = map_from_arrays(lit(list(names)), sequence(lit(1), lit(len(names))))
    return try_element_at(positions, name)
