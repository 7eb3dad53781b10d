"""Column expressions for user-facing output: the verdict, risk gauge and travel tips."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, concat_ws, format_string, rint, when

from latewing.functions.basics import first_matching_rule

# Verdict labels, and the probability threshold above which a predicted delay is high risk.
HIGH_RISK = "HIGH RISK OF DELAY"
MODERATE_RISK = "MODERATE DELAY RISK"
ON_TIME = "ON-TIME LIKELY"
HIGH_RISK_ABOVE = 0.75

# Exclusive upper probability bound of each risk band; anything else is "high".
RISK_BANDS = {"low": 0.4, "medium": 0.6}

# Tip rule parameters, tip messages in display order, and the fallback message.
EARLY_BEFORE_HOUR = 9
THURSDAY, FRIDAY = 4, 5
PEAK_MONTHS = (6, 7, 8, 12)
TIPS = {
    "early_morning": "Early morning departures typically see fewer delays.",
    "friday": "Fridays have higher delay rates — consider Thursday travel.",
    "peak_month": "Peak travel months (summer & December) inflate delay risk.",
}
NO_TIPS = "No specific tips for this route / time."


def verdict(prediction: Column, probability: Column) -> Column:
    """Return the verdict label for a predicted class (1 = delayed) and delay probability."""
    is_delayed = prediction == 1
    rules = {
        HIGH_RISK: is_delayed & (probability > HIGH_RISK_ABOVE),
        MODERATE_RISK: is_delayed,
    }
    return first_matching_rule(rules, ON_TIME)


def shown_percent(prediction: Column, probability: Column) -> Column:
    """Return the predicted class's probability as an integer percentage, rounded half to even."""
    confidence = when(prediction == 1, probability).otherwise(1 - probability)
    return rint(confidence * 100).try_cast("int")


def headline(prediction: Column, probability: Column) -> Column:
    """The verdict with its percentage, as in ``ON-TIME LIKELY (75% confidence)``."""
    suffix = when(prediction == 1, "probability").otherwise("confidence")
    format_args = (
        verdict(prediction, probability),
        shown_percent(prediction, probability),
        suffix,
    )
    return format_string("%s (%s%% %s)", *format_args)


def gauge(probability: Column) -> Column:
    """Return the delay probability as a percentage, rounded half to even to one decimal place."""
    return bround(probability * 100, 1)


def risk_band(probability: Column) -> Column:
    """Map a delay probability to its risk band; lower bounds are inclusive."""
    return first_matching_rule(
        {band: probability < upper for band, upper in RISK_BANDS.items()}, "high"
    )


def tip_conditions() -> dict[str, Column]:
    """Return each tip's condition. Requires ``dep_hour``, ``day_of_week`` and ``month`` columns."""
    return {
        "early_morning": col("dep_hour") < EARLY_BEFORE_HOUR,
        "friday": col("day_of_week") == FRIDAY,
        "peak_month": col("month").isin(*PEAK_MONTHS),
    }


def tip_count() -> Column:
    """Count the tips that apply to a trip."""
    return sum(condition.cast("int") for condition in tip_conditions().values())


def tips() -> Column:
    """Return the tips that apply to a trip, one per line, or ``NO_TIPS`` if none apply."""
    lines = (
        when(condition, TIPS[name]) for name, condition in tip_conditions().items()
    )
    return when(tip_count() > 0, concat_ws("\n", *lines)).otherwise(NO_TIPS)
