"""Column expressions for the delay label and flight schedule features.

Clock times are HHMM numbers: 830 is 08:30 and midnight is 2400. Weekdays run from Monday = 1 to
Sunday = 7. Results that overflow an integer are null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod

from latewing.functions.basics import first_matching_rule, nan_to_null

# A flight is delayed if it arrives more than this many minutes behind schedule.
DELAY_THRESHOLD = 15

# Exclusive end hour of each time-of-day bucket; anything else is "evening".
DAY_PARTS = {"night": 6, "morning": 12, "afternoon": 18}

# Saturday and Sunday.
WEEKEND_DAYS = (6, 7)

MINUTES_PER_DAY = 1440


def is_delayed(arr_delay: Column, threshold: float = DELAY_THRESHOLD) -> Column:
    """Return 1 if the arrival delay exceeds the threshold, else 0; null for a null or NaN delay."""
    return (nan_to_null(arr_delay) > threshold).cast("int")


def dep_hour(clock: Column) -> Column:
    """Extract the hour from an HHMM time; 2400 returns 24."""
    return (clock / 100).try_cast("int")


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket; a null hour defaults to evening."""
    return first_matching_rule(
        {part: hour < end for part, end in DAY_PARTS.items()}, "evening"
    )


def is_weekend(day_of_week: Column) -> Column:
    """Return 1 for Saturday or Sunday, and 0 for any other value, including null."""
    return coalesce(day_of_week.isin(*WEEKEND_DAYS).cast("int"), lit(0))


def clock_duration(departure: Column, arrival: Column) -> Column:
    """Return the raw numeric difference between two HHMM times, as published in the gold layer.

    This is not a number of minutes: 800 to 1030 gives 230, and 2300 to 130 gives -2170.
    """
    return ((arrival.cast("double") - departure) % 2400).try_cast("int")


def minute_of_day(clock: Column) -> Column:
    """Convert an HHMM time to minutes since midnight."""
    minutes = clock % 100
    return (clock - minutes) / 100 * 60 + minutes


def minutes_duration(departure: Column, arrival: Column) -> Column:
    """Return the minutes between two HHMM times, wrapping at midnight and ignoring time zones."""
    elapsed = minute_of_day(arrival) - minute_of_day(departure)
    return pmod(elapsed, lit(MINUTES_PER_DAY)).try_cast("int")
