"""Encode flights and trip requests as numeric model features using shared lookup tables.

To avoid training/serving skew, requests must be encoded exactly like the training data. The delay
rates, category codes and duration unit therefore form one ``Encoder``, saved with the model.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    when,
)

from latewing.functions.basics import has_missing_values
from latewing.layers.flights import filter_gold_eligible
from latewing.layers.rates import RATE_SPECS, ROUTE_RATE, DelayRates, service_counts
from latewing.operators.lookup import Lookup, estimate_table_bytes
from latewing.operators.ordered import with_row_numbers
from latewing.schema import (
    CODE_COLUMNS,
    CODE_FEATURES,
    FEATURE_COLUMNS,
    LABEL,
    RECORD_ID,
    ROUTE,
    TRIP_FEATURES,
)
from latewing.sources import files

# Fallback code for categories not seen during training.
UNSEEN_CODE = 0

MAX_MAP_BYTES = 64 * 1024 * 1024

_MAP_KEYS = (*(f"{name}s" for name in CODE_COLUMNS), "features")


class DurationUnit(str, Enum):
    """The unit of a model's ``sched_duration`` feature. Trip requests always use minutes."""

    CLOCK = "clock"
    MINUTES = "minutes"


def category_codes(counts: Lookup) -> Lookup:
    """Assign ordinal codes to gold airlines, origins and destinations.

    Each column is indexed from 0 in code point order. ``counts`` holds the output of
    ``service_counts``. The result has ``column_name``, ``category``, ``code`` and the number of
    gold ``flights``.
    """
    category_by_column = map_from_arrays(lit(list(CODE_COLUMNS)), array(*CODE_COLUMNS))
    categories = counts.derive(
        lambda df: df.filter(col("gold_flights") > 0)
        .select(
            "gold_flights", explode(category_by_column).alias("column_name", "category")
        )
        .groupBy("column_name", "category")
        .agg(F.sum("gold_flights").alias("flights"))
    )
    numbered = with_row_numbers(categories, ["column_name"], ["category"], "place")
    code = (col("place") - 1).cast("int").alias("code")
    return numbered.narrow(
        lambda df: df.select("column_name", "category", code, "flights")
    )


@dataclass(frozen=True)
class Encoder:
    """The lookup tables and duration unit used to build a model's features."""

    # The columns of a labelled flight required for fitting and encoding.
    FLIGHT_COLUMNS: ClassVar = (
        RECORD_ID,
        LABEL,
        *TRIP_FEATURES,
        "sched_minutes",
        *CODE_COLUMNS,
    )

    rates: DelayRates
    codes: Lookup
    duration: DurationUnit

    @classmethod
    def fit(
        cls, flights: DataFrame, duration_unit: DurationUnit = DurationUnit.CLOCK
    ) -> Encoder:
        """Fit delay rates on all labelled flights and category codes on gold ones, in one scan."""
        return cls.from_counts(Lookup.build(service_counts(flights)), duration_unit)

    @classmethod
    def from_counts(cls, counts: Lookup, duration_unit: DurationUnit) -> Encoder:
        """Build an encoder from the output of ``service_counts``."""
        return cls(
            DelayRates.from_counts(counts), category_codes(counts), duration_unit
        )

    def with_rates_of(self, flights: DataFrame) -> Encoder:
        """Return a copy with the delay rates recomputed from only the given labelled flights."""
        return replace(self, rates=DelayRates.of_flights(flights))

    def encode_flights(self, flights: DataFrame) -> DataFrame:
        """Add the remaining model features to flights that already have schedule features."""
        if self.duration is DurationUnit.MINUTES:
            flights = flights.withColumn("sched_duration", col("sched_minutes"))
        return self._look_up(flights)

    def encode_trips(self, trips: DataFrame) -> DataFrame:
        """Add the remaining model features to decoded trip requests."""
        if self.duration is not DurationUnit.MINUTES:
            raise ValueError(
                "requests state minutes, but this model learned clock differences"
            )
        return self._look_up(trips)

    def flag_unseen(self, df: DataFrame) -> DataFrame:
        """Add ``unseen_route`` and ``unseen_code`` flags for rows that would get a fallback value."""
        routes = self.rates.lookups[ROUTE_RATE].narrow(
            lambda rates: rates.select(*ROUTE, "flights")
        )
        joined_df = routes.attach(df, ROUTE)
        for name in CODE_COLUMNS:
            joined_df = self._codes_of(name).attach(joined_df, [name])
        return joined_df.select(
            *df.columns,
            col("flights").isNull().alias("unseen_route"),
            has_missing_values(joined_df, CODE_FEATURES).alias("unseen_code"),
        )

    def feature_matrix(self, flights: DataFrame) -> DataFrame:
        """Return the ID, the eleven ordered features and the label of each gold-eligible flight."""
        return self.encode_flights(filter_gold_eligible(flights)).select(
            RECORD_ID, *FEATURE_COLUMNS, LABEL
        )

    def save(self, folder: str) -> None:
        """Write the lookup tables and the duration unit to a new folder."""
        for spec, lookup in self.rates.lookups.items():
            lookup.table.write.parquet(f"{folder}/{spec.column}s")
        self.codes.table.write.parquet(f"{folder}/category_codes")
        spark = self.codes.table.sparkSession
        files.write_json(
            spark, f"{folder}/encoder.json", {"duration": self.duration.value}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoder:
        """Load an encoder written by ``save``."""

        def read_lookup(name: str) -> Lookup:
            return Lookup.of_stored(spark.read.parquet(f"{folder}/{name}"))

        rates = DelayRates(
            {spec: read_lookup(f"{spec.column}s") for spec in RATE_SPECS}
        )
        duration_unit = DurationUnit(
            files.read_json(spark, f"{folder}/encoder.json")["duration"]
        )
        return cls(rates, read_lookup("category_codes"), duration_unit)

    def export_map(self, path: str) -> None:
        """Write the category lists, in code order, and the feature order as one JSON document."""
        if (
            not self.codes.small
            and estimate_table_bytes(self.codes.table) > MAX_MAP_BYTES
        ):
            raise ValueError(
                "too many categories for one document; use the saved code table"
            )

        def collect_categories(name: str) -> Column:
            category = when(col("column_name") == name, col("category"))
            return sort_array(collect_list(category))

        category_lists = self.codes.table.agg(
            *map(collect_categories, CODE_COLUMNS)
        ).first()
        files.write_json(
            self.codes.table.sparkSession,
            path,
            dict(zip(_MAP_KEYS, (*category_lists, FEATURE_COLUMNS))),
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        df = self.rates.attach(df)
        for name in CODE_COLUMNS:
            df = (
                self._codes_of(name)
                .attach(df, [name])
                .fillna({f"{name}_enc": UNSEEN_CODE})
            )
        return df

    def _codes_of(self, name: str) -> Lookup:
        return self.codes.narrow(
            lambda codes: codes.filter(col("column_name") == name)
            .select("category", "code")
            .toDF(name, f"{name}_enc")
        )


def read_encoder_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON document written by ``Encoder.export_map`` as a single row."""
    return spark.read.json(path, ", ".join(f"{key} array<string>" for key in _MAP_KEYS))
