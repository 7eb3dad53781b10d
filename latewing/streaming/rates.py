"""Streaming aggregations of delay metrics from flight reports.

State is limited to a few counters per route, airline, or airport and day. Reports are partially
aggregated before the shuffle, and each micro-batch writes only the rows that it changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from latewing.layers.flights import clean_flights
from latewing.layers.rates import RATE_SPECS, RateSpec, delay_counts, delay_rate
from latewing.schema import CODE_COLUMNS, LABEL
from latewing.sources import views
from latewing.sources.batches import UpsertTable
from latewing.sources.warehouse import Warehouse
from latewing.streaming.job import StreamJob

# An airport's daily window closes this many days after it starts.
WATERMARK_DELAY_DAYS = 3

_COUNT_FIELDS = "flights bigint, delayed bigint, delay_rate double"
_RATE_KEYS = ("level", *CODE_COLUMNS)


def live_rates_table(warehouse: Warehouse) -> UpsertTable:
    """Return the output table of ``track_rates``."""
    schema = ", ".join([*(f"{name} string" for name in _RATE_KEYS), _COUNT_FIELDS])
    return warehouse.gold.upsert_table("live_rates", schema, _RATE_KEYS)


def track_rates(reports: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain delay rates per route, per airline and per airline-route pair.

    The ``level`` column identifies the grouping set: 'route', 'airline' or 'service'. Code columns
    outside a row's grouping set are null.
    """
    grouping_sets = {spec.name: spec.keys for spec in RATE_SPECS} | {
        "service": CODE_COLUMNS
    }

    def build_grouping_key(level: str) -> Column:
        codes = (
            col(name) if name in grouping_sets[level] else lit(None)
            for name in CODE_COLUMNS
        )
        fields = (
            code.cast("string").alias(name) for code, name in zip(codes, CODE_COLUMNS)
        )
        has_all_keys = concat(*grouping_sets[level]).isNotNull()
        return when(has_all_keys, struct(lit(level).alias("level"), *fields))

    rates = (
        clean_flights(reports)
        .select(LABEL, inline(array(*map(build_grouping_key, grouping_sets))))
        .filter(col("level").isNotNull())
        .groupBy(*_RATE_KEYS)
        .agg(*delay_counts())
        .withColumn("delay_rate", delay_rate())
    )
    table = live_rates_table(warehouse)
    return StreamJob(rates, table.upsert, table)


def publish_live_rates(spec: RateSpec, warehouse: Warehouse) -> str:
    """Publish a view of the live route or airline rates and return its qualified name."""
    table = live_rates_table(warehouse)
    view_name = f"live_{spec.name}_rates"
    table.publish()
    query = (
        f"SELECT {', '.join(spec.keys)}, flights, delayed, delay_rate AS {spec.column} "
        f"FROM {views.quote_table_name(table.database, table.name)} WHERE level = '{spec.name}'"
    )
    views.publish(warehouse.spark, table.database, view_name, query)
    return f"{table.database}.{view_name}"


def live_rates(all_rates: DataFrame, spec: RateSpec) -> DataFrame:
    """Select the route or airline rates from the output of ``track_rates``."""
    rates = all_rates.filter(col("level") == spec.name).select(
        *spec.keys, "flights", "delay_rate"
    )
    return rates.toDF(*spec.keys, spec.flights_column, spec.column)


def get_rates_by_airline_route(all_rates: DataFrame) -> DataFrame:
    """Return the route and airline rates that scoring would use for each airline-route pair."""
    airline_routes = all_rates.filter(col("level") == "service").select(*CODE_COLUMNS)
    for spec in RATE_SPECS:
        airline_routes = airline_routes.join(
            live_rates(all_rates, spec), list(spec.keys)
        )
    return airline_routes.select(
        *CODE_COLUMNS, *airline_routes.drop(*CODE_COLUMNS).columns
    )


def track_daily_delays(
    reports: DataFrame, warehouse: Warehouse, closing_days: int = WATERMARK_DELAY_DAYS
) -> StreamJob:
    """Maintain daily delay metrics per origin, counting late reports separately.

    Lateness depends on a report's ``reported_at`` and ``fl_date`` rather than its arrival order, so
    results are independent of micro-batch boundaries and deterministic on replay.
    """
    keys = ("origin", "fl_date")
    is_late = datediff(to_date("reported_at"), "fl_date") >= closing_days
    daily_metrics = (
        clean_flights(reports)
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count_if(~is_late).alias("flights"),
            count_if(~is_late & (col(LABEL) == 1)).alias("delayed"),
            count_if(is_late).alias("late_reports"),
        )
        .withColumn("delay_rate", delay_rate())
    )
    schema = f"origin string, fl_date date, {_COUNT_FIELDS}, late_reports bigint"
    table = warehouse.gold.upsert_table("daily_origin_delays", schema, keys)
    return StreamJob(daily_metrics, table.upsert, table)
