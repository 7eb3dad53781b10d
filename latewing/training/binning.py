"""Feature binning that stores each training value as a one-byte bin index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, least, lit, posexplode

from latewing.operators.ordered import with_running_totals
from latewing.schema import LABEL, RECORD_ID
from latewing.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    ship_library,
    unless_set,
)

# Bins per feature, matching MLlib's default ``maxBins``.
BINS = 32

# Sized so that a block fits in CPU cache and a task's blocks total about 64 MB.
BLOCK_ROWS = 1 << 15
MAX_TASK_ROWS = 4_000_000
MIN_TASK_ROWS = 50_000


class BinnedBlock(NamedTuple):
    """A block of records: ``bins`` with shape (features, records), labels and record ID hashes."""

    bins: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """A training set stored as serialized chunks, with each feature's bin edges in ``borders``."""

    stored: DataFrame
    borders: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: tuple[str, ...], size: int) -> BinnedRows:
        """Bin and materialize ``size`` rows, each with an ID, label and finite double features."""
        spark = df.sparkSession
        ship_library(spark)
        borders = _compute_bin_edges(df, features, size)
        parallelism = min(
            spark.sparkContext.defaultParallelism, math.ceil(size / MIN_TASK_ROWS)
        )
        num_partitions = parallelism * math.ceil(size / MAX_TASK_ROWS / parallelism)
        chunks = df.select(*features, LABEL, F.hash(RECORD_ID)).mapInArrow(
            partial(_serialize_batches, borders, num_partitions),
            "task int, lines binary, hashes binary",
        )
        with unless_set(spark, SHUFFLE_CLEANUP_SETTINGS):
            return cls(
                materialize(chunks.repartitionById(num_partitions, col("task"))),
                borders,
            )

    def blocks(self) -> RDD[BinnedBlock]:
        """Deserialize the stored chunks into an RDD of NumPy blocks."""
        return self.stored.rdd.mapPartitions(
            partial(_deserialize_blocks, len(self.borders))
        )


def _compute_bin_edges(
    df: DataFrame, features: tuple[str, ...], size: int
) -> np.ndarray:
    """Compute upper bin edges at exact quantiles, or per value for low-cardinality features."""
    values = df.select(posexplode(array(*features)).alias("feature", "value"))
    counts = values.groupBy("feature", "value").count()
    total_exprs = {"upto": col("count")}
    ranked = with_running_totals(
        counts, ["feature"], ["value"], total_exprs | {"rank": lit(1)}
    )
    quantile = floor((col("upto") - col("count") / 2) * BINS / size).alias("quantile")
    intervals = (
        ranked.groupBy("feature", least("rank", lit(BINS + 1)).alias("rank"), quantile)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .collect()
    )
    borders = np.full((len(features), BINS), np.inf)
    for feature_index, feature_borders in enumerate(borders):
        feature_intervals = sorted(
            interval for interval in intervals if interval.feature == feature_index
        )
        midpoints = [
            (lower.high + upper.low) / 2
            for lower, upper in pairwise(feature_intervals)
            if feature_intervals[-1].rank <= BINS or lower.quantile != upper.quantile
        ]
        feature_borders[: len(midpoints)] = midpoints
    return borders


def _serialize_batches(
    borders: np.ndarray, tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and serialize it into one chunk per target partition.

    Rows are hash-partitioned by record ID, so assignments are deterministic across retries.
    """
    for batch in batches:
        *feature_values, labels, hashes = (
            column.to_numpy() for column in batch.columns
        )
        matrix = np.array(
            [*map(np.searchsorted, borders, feature_values), labels], np.uint8
        )
        partition_ids = hashes % tasks
        indices_by_partition = np.split(
            partition_ids.argsort(),
            np.bincount(partition_ids, minlength=tasks).cumsum()[:-1],
        )
        yield pa.record_batch(
            {
                "task": np.arange(tasks, dtype=np.int32),
                "lines": [
                    matrix[:, indices].tobytes() for indices in indices_by_partition
                ],
                "hashes": [
                    hashes[indices].tobytes() for indices in indices_by_partition
                ],
            }
        )


def _deserialize_blocks(features: int, pieces: Iterator[Row]) -> Iterator[BinnedBlock]:
    matrices, hashes, buffered_rows = [], [], 0
    for chunk in chain(pieces, [None]):
        if chunk is not None:
            matrices.append(
                np.frombuffer(chunk.lines, np.uint8).reshape(features + 1, -1)
            )
            hashes.append(np.frombuffer(chunk.hashes, np.uint32))
            buffered_rows += len(hashes[-1])
        while buffered_rows >= (1 if chunk is None else BLOCK_ROWS):
            block_matrix, *matrices = np.hsplit(np.hstack(matrices), [BLOCK_ROWS])
            block_hashes, *hashes = np.hsplit(np.hstack(hashes), [BLOCK_ROWS])
            buffered_rows -= len(block_hashes)
            yield BinnedBlock(
                block_matrix[:-1].copy(), block_matrix[-1].copy(), block_hashes
            )
