"""Helpers for processing Arrow batches with NumPy and materializing intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewing.llm import arrays
from latewing.operators.lookup import Lookup
from latewing.session import (
    ship_library,
    unless_set,
    materialize_parquet,
    write_aside_for_now,
)

# Texts are processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 1 << 20

ROW_KEY_TYPE = "struct<doc_id: bigint, content: int>"

_STEP_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return col("text").cast("string").cast("binary").alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a document join key whose content hash distinguishes duplicate or null ids."""
    content_hash = F.hash(*(col(name).cast("string") for name in ("text", *extra_cols)))
    return struct(doc_id(), content_hash.alias("content")).alias("key")


def pack_with_keys(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *keys)


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared directory and clean up its shuffle files.

    Forces AQE skew join optimization, even when it introduces an extra shuffle.
    """
    with unless_set(rows.sparkSession, _STEP_SETTINGS):
        return materialize_parquet(rows)


@contextmanager
def store_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``store``, but delete the output directory when the context exits."""
    with unless_set(rows.sparkSession, _STEP_SETTINGS), write_aside_for_now(
        rows
    ) as stored:
        yield stored


def materialize_lookup(rows: DataFrame) -> Lookup:
    """Materialize a table and estimate its size, so that it is broadcast only if it is small."""
    return Lookup.of_stored(store(rows))


def find_duplicate_hashes(rows: DataFrame, hash_col: str, weight: Column) -> DataFrame:
    """Return rows whose ``hash_col`` occurs more than once, counting each row ``weight`` times.

    Most hashes are unique, so they are counted without the other columns. Even and odd hashes are
    processed in separate passes, which halves peak shuffle disk usage.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        counts = df.groupBy(hash_col).agg(F.sum(weight).alias("copies"))
        duplicate_hashes = store(counts.where(col("copies") > 1).select(hash_col))
        return store(df.join(duplicate_hashes, hash_col, "left_semi"))

    is_even = col(hash_col) % 2 == 0
    with write_aside_for_now(rows) as stored:
        return find_duplicates(stored.where(is_even)).union(
            find_duplicates(stored.where(~is_even))
        )


def bounded_sample(rows: DataFrame, max_rows: int, key: Column, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key`` hashes, ordered by hash."""
    key_hash = xxhash64(key, lit(seed))
    fraction = (1.2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrow_columns = list(map(_as_arrow, columns, arrow_schema.types))
            yield pa.RecordBatch.from_arrays(arrow_columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``SLICE_BYTES`` of column ``by``."""
    return map_batches(
        rows, lambda batches: map(func, slice_by_length(batches, by)), schema
    )


def slice_by_length(batches: Batches, by: str = "text", item_bytes: int = 1) -> Batches:
    """Split batches into slices based on the value lengths of a text or list column."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        yield from slice_batch(
            batch, length_fn(batch[by]).fill_null(0).to_numpy() * np.int64(item_bytes)
        )


def slice_batch(batch: pa.RecordBatch, sizes: np.ndarray) -> Batches:
    """Split a batch into slices whose row ``sizes`` sum to about ``SLICE_BYTES``."""
    return runs(batch, arrays.lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)


def runs(batch: pa.RecordBatch, *keys: np.ndarray) -> Batches:
    """Split a batch into runs of consecutive rows with equal ``keys``."""
    starts = np.flatnonzero(arrays.changes(*keys)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def _as_arrow(column: Any, kind: pa.DataType) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)
