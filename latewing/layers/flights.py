"""Labelled flights: silver rows with the delay label and schedule features.

These are the row-level transformations of the gold layer, so they need no shuffle and also support
streaming. Downstream reports build on them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from latewing.functions import schedule
from latewing.functions.basics import has_missing_values
from latewing.layers.silver import build_silver
from latewing.schema import CODE_COLUMNS, LABEL, RECORD_ID, TRIP_FEATURES

# Columns that identify a flight and when it was reported. None are used as model features.
IDENTITY_COLUMNS = (RECORD_ID, "fl_date", "tail_number", "reported_at")


def add_schedule_features(flights: DataFrame) -> DataFrame:
    """Add schedule features, including duration both as an HHMM difference and in minutes."""
    departure = col("crs_dep_time")
    arrival = col("crs_arr_time")
    hour = schedule.dep_hour(departure)
    return flights.withColumns(
        {
            "dep_hour": hour,
            "time_of_day": schedule.time_of_day(hour),
            "is_weekend": schedule.is_weekend(col("day_of_week")),
            "sched_duration": schedule.clock_duration(departure, arrival),
            "sched_minutes": schedule.minutes_duration(departure, arrival),
        }
    )


def label_flights(
    silver: DataFrame, threshold: float = schedule.DELAY_THRESHOLD
) -> DataFrame:
    """Add the delay label and the schedule features to silver rows."""
    label = schedule.is_delayed(col("arr_delay"), threshold)
    return add_schedule_features(silver).withColumn(LABEL, label)


def is_gold_eligible(flights: DataFrame) -> Column:
    """Return a predicate matching labelled flights that have all required model inputs."""
    return ~has_missing_values(flights, (*TRIP_FEATURES, *CODE_COLUMNS))


def filter_gold_eligible(flights: DataFrame) -> DataFrame:
    """Filter labelled flights to those eligible for the gold layer."""
    return flights.filter(is_gold_eligible(flights))


def clean_flights(bronze: DataFrame) -> DataFrame:
    """Clean and label bronze rows, retaining their identifying columns."""
    return label_flights(build_silver(bronze, IDENTITY_COLUMNS))


def gold_flights(bronze: DataFrame) -> DataFrame:
    """Clean and label bronze rows and return those eligible for the gold layer."""
    return filter_gold_eligible(clean_flights(bronze))
