"""Historical delay rates by route and airline.

Flights are aggregated once per service (an airline on a directed route). Route rates, airline rates
and the model's category codes are all derived from those counts without another scan. The counts
table scales with the size of the network rather than the number of flights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from latewing.functions.basics import ratio_or_null
from latewing.layers.flights import is_gold_eligible
from latewing.operators.lookup import Lookup
from latewing.schema import CODE_COLUMNS, LABEL, ROUTE
from latewing.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RateSpec:
    """The grouping keys for a delay rate and its fallback value for keys with no history."""

    name: str
    keys: tuple[str, ...]
    fallback: float

    @property
    def column(self) -> str:
        """The name of the delay rate column."""
        return f"{self.name}_delay_rate"

    @property
    def flights_column(self) -> str:
        """The name of the column holding the flight count used to compute the rate."""
        return f"{self.name}_flights"

    def table(self, counts: DataFrame) -> DataFrame:
        """Roll up ``flights`` and ``delayed`` by ``keys`` and add the rate, excluding null keys."""
        totals = sum_counts(counts.dropna(subset=list(self.keys)), self.keys)
        return totals.withColumn(self.column, delay_rate())

    def or_fallback(self, rate: Column) -> Column:
        """Replace nulls in ``rate`` with the fallback value."""
        return coalesce(rate, lit(self.fallback))


# Neutral fallback rates for unknown routes (0.20) and unknown airlines (0.18).
ROUTE_RATE = RateSpec("route", ROUTE, 0.20)
AIRLINE_RATE = RateSpec("airline", ("airline",), 0.18)
RATE_SPECS = (ROUTE_RATE, AIRLINE_RATE)


def delay_counts() -> list[Column]:
    """Return the ``flights`` and ``delayed`` aggregate expressions for labelled flights."""
    return [count("*").alias("flights"), count_if(col(LABEL) == 1).alias("delayed")]


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the ``flights`` and ``delayed`` counts by ``keys``."""
    return counts.groupBy(*keys).agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed")
    )


def delay_rate() -> Column:
    """Return the unsmoothed ratio of ``delayed`` to ``flights``, or null for zero flights."""
    return ratio_or_null("delayed", "flights")


def service_counts(flights: DataFrame) -> DataFrame:
    """Count labelled flights per service. Flights ineligible for gold still count toward rates."""
    gold_count = count_if(is_gold_eligible(flights)).alias("gold_flights")
    return flights.groupBy(*CODE_COLUMNS).agg(*delay_counts(), gold_count)


def overall_delay_rate(flights: DataFrame) -> float | None:
    """Return the fraction of labelled flights that are delayed, or ``None`` for empty input."""
    return flights.agg(avg(LABEL)).first()[0]


def publish_rates(
    flights: DataFrame, spec: RateSpec, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the gold route or airline rate table from ``flights`` and return it."""
    counts = flights.groupBy(*spec.keys).agg(*delay_counts())
    return warehouse.gold.table(f"{spec.column}s").replace(spec.table(counts))


@dataclass(frozen=True)
class DelayRates:
    """Lookup tables for route and airline delay rates."""

    lookups: dict[RateSpec, Lookup]

    @classmethod
    def from_counts(cls, counts: Lookup) -> DelayRates:
        """Derive route and airline rates from ``service_counts``."""
        return cls({spec: counts.derive(spec.table) for spec in RATE_SPECS})

    @classmethod
    def of_flights(cls, flights: DataFrame) -> DelayRates:
        """Compute delay rates from labelled flights."""
        return cls.from_counts(Lookup.build(service_counts(flights)))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join route and airline rates onto ``df``, using fallback values for unmatched rows."""
        for spec, lookup in self.lookups.items():
            rates = lookup.narrow(lambda table: table.drop("flights", "delayed"))
            df = rates.attach(df.drop(spec.column), spec.keys)
            df = df.withColumn(spec.column, spec.or_fallback(col(spec.column)))
        return df
