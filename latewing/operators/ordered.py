"""Order-dependent operators that avoid sorting an entire group in one task.

A regular window sends each group to a single task. These operators instead range-partition rows
into evenly sized slices, process each slice in one task, and combine only the per-slice totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from latewing.operators.lookup import Lookup
from latewing.session import materialize, shuffle_partitions

SLICE = "_slice"

Order = Sequence[Column | str]


def with_range_slices(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition by ``keys`` and ``order``, and add the partition id as ``SLICE``.

    Spark resamples range boundaries for each query, so ``materialize`` the result before reading it
    twice. Rows that tie in ``order`` share a slice, so pre-aggregate frequent ties to avoid skew.
    """
    return rows.repartitionByRange(*keys, *order).withColumn(
        SLICE, spark_partition_id()
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Use ``SLICE`` as the partition id. Hash partitioning would give some tasks several slices."""
    return sliced.repartitionById(shuffle_partitions(sliced.sparkSession), col(SLICE))


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum for each of ``totals``, including the current row."""
    sliced = materialize(with_range_slices(rows.withColumns(dict(totals)), keys, order))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct(*keys, SLICE)
    slice_offsets = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .select(
            join_key.alias("_place"),
            struct(*(F.sum(name).over(preceding).alias(name) for name in totals)).alias(
                "_carry"
            ),
            count("*").over(preceding).alias("_earlier_slices"),
        )
        .filter(col("_earlier_slices") > 0)
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + coalesce(col("_carry")[name], lit(0))
        for name in totals
    }
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is
    # broadcast.
    return (
        repartition_by_slice(sliced)
        .join(broadcast(slice_offsets), join_key == col("_place"), "left")
        .withColumns(running_totals)
        .drop(SLICE, *slice_offsets.columns)
    )


def with_row_numbers(
    lookup: Lookup, keys: Sequence[str], order: Order, output_col: str
) -> Lookup:
    """Add 1-based row numbers within each group, skipping range partitioning for small tables."""
    if lookup.small:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return Lookup(
            lookup.table.withColumn(output_col, row_number.cast("bigint")), True
        )
    return Lookup(
        materialize(
            with_running_totals(lookup.table, keys, order, {output_col: lit(1)})
        ),
        False,
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key according to ``order``, along with any extra ``aggregates``.

    Unlike a ranking window, this partially aggregates before the shuffle and supports streaming.
    """
    values = struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        max_by(values, struct(*order)).alias("_row"), *aggregates
    )
    return latest.select("*", "_row.*").drop("_row")


def with_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Add exact nearest-rank percentiles of ``value_col`` to a histogram.

    ``counts`` must have one row per group and value, with values from a bounded range such as the
    minutes of a day. Null values are ignored.
    """
    group_window = Window.partitionBy(*keys)
    weight = when(col(value_col).isNotNull(), col(weight_col))
    cumulative_counts = counts.withColumns(
        {
            "_covered": F.sum(weight).over(group_window.orderBy(value_col)),
            "_all": F.sum(weight).over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("_covered") * 100 >= col("_all") * percent
        return F.min(when(meets_threshold, col(value_col))).over(group_window)

    percentiles = {name: percentile(percent) for name, percent in percents.items()}
    return cumulative_counts.withColumns(percentiles).drop("_covered", "_all")
