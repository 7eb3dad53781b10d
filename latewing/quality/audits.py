"""Audits of bronze flight reports, using the same rules that build silver and gold."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    get,
    isnan,
    lit,
    posexplode,
    struct,
    to_date,
    weekday,
    when,
)

from latewing.functions.basics import (
    any_of,
    first_matching_rule,
    has_missing_values,
    nan_to_null,
)
from latewing.functions.schedule import is_delayed
from latewing.layers.silver import is_completed
from latewing.operators.ordered import with_percentiles
from latewing.operators.split import TEST_SIZE
from latewing.schema import (
    CODE_COLUMNS,
    CORE_COLUMNS,
    MEASURE_COLUMNS,
    RECORD_ID,
    ROUTE,
    SCHEDULE_COLUMNS,
)

# Natural key: reports that match on these columns describe the same flight.
FLIGHT_KEY = ("fl_date", "airline", "flight_number", "origin")

_NOT_COMPLETED = ("cancelled", "diverted", "unknown_flag")


def drop_reason(reports: DataFrame) -> Column:
    """Return the reason a report is excluded from gold, or null if it is included."""
    return first_matching_rule(
        {
            "cancelled": col("cancelled") != 0,
            "diverted": col("diverted") != 0,
            "unknown_flag": ~is_completed(),
            "missing_measure": has_missing_values(reports, MEASURE_COLUMNS),
            "missing_feature": has_missing_values(reports, SCHEDULE_COLUMNS),
        }
    )


def dropped_reports(reports: DataFrame) -> DataFrame:
    """Return reports excluded from gold, with the rejecting layer, reason and missing columns."""
    required = (*MEASURE_COLUMNS, *SCHEDULE_COLUMNS)
    missing = concat_ws(
        ",", *(when(has_missing_values(reports, [name]), name) for name in required)
    )
    layer = when(col("reason") == "missing_feature", "gold").otherwise("silver")
    return (
        reports.withColumn("reason", drop_reason(reports))
        .filter(col("reason").isNotNull())
        .withColumns({"layer": layer, "missing_columns": missing})
        .select(RECORD_ID, "fl_date", "airline", "layer", "reason", "missing_columns")
    )


def reconcile_layers(reports: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Reconcile row counts from bronze to the train/test split in one scan, returning one row."""
    reason = col("reason")
    counts = reports.withColumn("reason", drop_reason(reports)).agg(
        count("*").alias("bronze_rows"),
        count_if(reason.isin(*_NOT_COMPLETED)).alias("not_completed"),
        count_if(reason == "missing_measure").alias("missing_measures"),
        count_if(reason.isNull() | (reason == "missing_feature")).alias("silver_rows"),
        count_if(reason == "missing_feature").alias("missing_features"),
        count_if(reason.isNull()).alias("gold_rows"),
        avg(when(reason.isNull(), is_delayed(col("arr_delay")))).alias(
            "overall_delay_rate"
        ),
    )
    test_fraction = Fraction(str(test_size))
    test_rows = ceil(
        col("gold_rows") * test_fraction.numerator / test_fraction.denominator
    )
    return counts.select(
        *counts.columns[:-1],
        (col("gold_rows") - test_rows).alias("train_rows"),
        test_rows.alias("test_rows"),
        "overall_delay_rate",
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Compute each core column's missing counts, exact distinct count and range in a single scan.

    Counts are pre-aggregated per distinct value, so only the partial counts are shuffled.
    """

    def to_struct(name: str) -> Column:
        number, text = (None, col(name)) if name in CODE_COLUMNS else (col(name), None)
        return struct(
            lit(number).cast("double").alias("number"),
            lit(text).cast("string").alias("text"),
        )

    value_counts = (
        reports.select(
            posexplode(array(*map(to_struct, CORE_COLUMNS))).alias("position", "cell")
        )
        .groupBy("position", "cell.number", "cell.text")
        .count()
    )
    # Zero-count placeholder rows keep every column in the profile even when the table is empty.
    placeholders = reports.sparkSession.range(
        0, len(CORE_COLUMNS), numPartitions=1
    ).select(col("id").cast("int").alias("position"), lit(0).alias("count"))
    number = nan_to_null(col("number"))
    has_value = number.isNotNull() | col("text").isNotNull()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(get(lit(list(CORE_COLUMNS)), "position").alias("column_name"))
        .agg(
            count_where(~has_value & ~isnan("number")).alias("null_count"),
            count_where(isnan("number")).alias("nan_count"),
            count_where(has_value).alias("value_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find flights reported more than once, flagging those whose reports disagree on the label."""
    arrival_order = struct("reported_at", RECORD_ID, "arr_delay")
    label = is_delayed(col("arr_delay"))
    return (
        reports.dropna(subset=list(FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("reports"),
            F.min(arrival_order).alias("first"),
            F.max(arrival_order).alias("last"),
            coalesce(F.min(label) < F.max(label), lit(False)).alias("label_conflict"),
        )
        .filter(col("reports") > 1)
        .select(
            *FLIGHT_KEY,
            "reports",
            col("first.record_id").alias("first_record_id"),
            col("last.record_id").alias("last_record_id"),
            nan_to_null(col("last.arr_delay")).alias("last_arr_delay"),
            "label_conflict",
        )
    )


def find_implausible_flights(flights: DataFrame) -> DataFrame:
    """Find gold flights with invalid values, which silver intentionally does not filter out."""

    def is_invalid_time(name: str) -> Column:
        return ~col(name).between(0, 2400) | (col(name) % 100 >= 60)

    month = col("month")
    day_of_week = col("day_of_week")
    checks = {
        "month_range": ~month.between(1, 12),
        "weekday_range": ~day_of_week.between(1, 7),
        "date_mismatch": (month != F.month("fl_date"))
        | (day_of_week != weekday("fl_date") + 1),
        "clock_time": is_invalid_time("crs_dep_time") | is_invalid_time("crs_arr_time"),
        "distance": col("distance") <= 0,
        "same_airport": col("origin") == col("dest"),
        "code_spelling": any_of(
            ~col(name).rlike(r"\A[A-Z0-9]+\z") for name in CODE_COLUMNS
        ),
    }
    problems = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    checked = flights.select(
        RECORD_ID, "fl_date", *CODE_COLUMNS, problems.alias("problems")
    )
    return checked.filter(col("problems") != "")


def reporting_lag(reports: DataFrame) -> DataFrame:
    """Compute percentiles of flight-to-report lag in days per airline; nulls form one group."""
    lag = datediff(to_date("reported_at"), "fl_date").alias("days")
    lag_counts = reports.dropna(subset=["fl_date"]).groupBy("airline", lag).count()
    percentiles = {"median_days": 50, "p99_days": 99, "max_days": 100}
    return (
        with_percentiles(lag_counts, ["airline"], "days", "count", percentiles)
        .groupBy("airline")
        .agg(
            F.sum("count").alias("reports"),
            *(F.min(name).alias(name) for name in percentiles),
        )
    )


def compare_durations(flights: DataFrame) -> DataFrame:
    """Compare the HHMM-based duration of gold flights with their duration in minutes, per route."""
    by_minutes = flights.groupBy(*ROUTE, "sched_minutes").agg(
        count("*").alias("flights"),
        count_if(col("crs_arr_time") < col("crs_dep_time")).alias("overnight"),
        count_if(col("sched_duration") != col("sched_minutes")).alias("mismatched"),
        F.sum("sched_duration").alias("stored"),
    )
    return (
        with_percentiles(by_minutes, ROUTE, "sched_minutes", "flights", {"median": 50})
        .groupBy(*ROUTE)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("flights", "overnight", "mismatched")
            ),
            (F.sum("stored") / F.sum("flights")).alias("mean_stored"),
            (F.sum(col("sched_minutes") * col("flights")) / F.sum("flights")).alias(
                "mean_minutes"
            ),
            F.min("median").alias("median_minutes"),
        )
    )
