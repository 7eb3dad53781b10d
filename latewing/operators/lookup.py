"""Many-to-one joins that broadcast small tables and salt hot keys for larger ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from latewing.functions.basics import quoted
from latewing.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    shuffle_partitions,
    spread,
    unless_set,
    materialize_parquet,
)

BROADCAST_LIMIT_SETTING = "spark.latewing.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Tables up to this size are coalesced to one partition, so aggregating them needs no shuffle.
TINY_TABLE_BYTES = 4 * 1024 * 1024

# A key with at least this fraction of the rows is hot, so there are at most 200 hot keys.
HOT_KEY_FRACTION = 0.005

_FIELD_BYTES = 16
_SALT = "_salt"


@dataclass(frozen=True)
class Lookup:
    """A size-checked lookup table; ``small`` indicates that it fits in one task's memory."""

    table: DataFrame
    small: bool

    @classmethod
    def build(cls, table: DataFrame) -> Lookup:
        """Materialize ``table`` and estimate its size."""
        return cls.of_stored(materialize(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> Lookup:
        """Estimate the size of a table that is already materialized, and so cheap to rescan."""
        configured_limit = table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
        limit = (
            DEFAULT_BROADCAST_LIMIT
            if configured_limit is None
            else int(configured_limit)
        )
        size = estimate_table_bytes(table)
        if size <= min(limit, TINY_TABLE_BYTES):
            table = table.coalesce(1)
        return cls(table, size <= limit)

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Apply a filter or projection, preserving the ``small`` flag."""
        return Lookup(transform(self.table), self.small)

    def derive(self, aggregate: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Aggregate this table, checking the result's size only if this table is large."""
        aggregated = aggregate(self.table)
        return Lookup(aggregated, True) if self.small else Lookup.build(aggregated)

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join ``rows`` to this table: left, inner, left_semi or left_anti. Nulls never match."""
        if self.small:
            return rows.join(broadcast(self.table), list(on), how)
        return salted_join(rows, self.table, on, how)

    def attach_by_id(
        self, rows: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like ``attach``, but skip hot key detection as the join key is unique in ``rows``."""
        return rows.join(
            broadcast(self.table) if self.small else self.table, list(on), how
        )

    def with_group_totals(
        self, keys: Sequence[str], totals: Mapping[str, Column]
    ) -> Lookup:
        """Add the per-group sums of ``totals`` to each row. Grouping keys must not be null.

        A window processes each group in a single task, so it is only safe for a small table.
        """
        if self.small:
            group_window = Window.partitionBy(*keys)
            sums = {
                name: F.sum(amount).over(group_window)
                for name, amount in totals.items()
            }
            return Lookup(self.table.withColumns(sums), True)
        aggregates = (F.sum(amount).alias(name) for name, amount in totals.items())
        # A checkpoint keeps its plan's size estimate, which repeated calls would square each time.
        group_totals = Lookup.of_stored(
            materialize_parquet(self.table.groupBy(*keys).agg(*aggregates))
        )
        return Lookup(
            materialize(group_totals.attach(self.table.drop(*totals), keys)), False
        )


def once_per_key(
    rows: DataFrame, keys: Sequence[str], compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add expensive columns that depend only on ``keys``, computing them once per distinct key.

    ``compute`` takes the distinct keys and returns one row per key. Rows with a null key get nulls.
    """
    with unless_set(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        stored = materialize_parquet(rows)
        distinct_keys = spread(stored.select(*keys).dropna().distinct(), *keys)
        computed = materialize_parquet(compute(distinct_keys))
    return Lookup.of_stored(computed).attach(stored, keys)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``rows`` to distribute them across all tasks.

    Hot keys are detected in one pass without a shuffle, and only their rows in ``table`` are
    replicated. The salt comes from the input partition id, so it separates even identical rows and
    is stable across task retries.
    """
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = when(
        key_hash.isin(hot_keys), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_rows = rows.withColumn(_SALT, pmod(spark_partition_id(), n_salts))
    salted_table = table.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(salted_table.hint("merge"), [*on, _SALT], how).drop(_SALT)


def estimate_table_bytes(table: DataFrame) -> int:
    """Conservatively estimate the in-memory size of ``table`` with a full scan."""
    return (
        table.agg(F.sum(sum(map(_estimate_field_bytes, table.schema)))).first()[0] or 0
    )


def _estimate_field_bytes(field: StructField) -> Column:
    column = col(quoted(field.name))
    data_type = field.dataType
    if isinstance(data_type, StringType):
        payload_bytes = octet_length(column)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(column) * 8
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        payload_bytes = octet_length(to_json(column)) * 2
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes.cast("bigint"), lit(0)) + _FIELD_BYTES
