"""Batch tables with idempotent writes: each batch is committed exactly once.

A write stores its files in a new folder, then commits a small numbered manifest listing all active
folders. A read loads the latest manifest and scans only the folders it lists.
"""

from __future__ import annotations

import re
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from latewing.session import create_local_df, unless_set
from latewing.sources import files, views
from latewing.sources.tables import UNSORTED_WRITE_SETTINGS

# Number of batches between compactions, for tables with numeric batch IDs.
COMPACTION_INTERVAL = 50

# Compaction rewrites a partition to the target file size if its average file size is below this.
SMALL_FILE_BYTES = 16_000_000
TARGET_FILE_BYTES = 128_000_000

# Partition value used for nulls and for unpartitioned tables.
NO_PARTITION = "none"

_commit_lock = threading.RLock()


@dataclass
class _Commit:
    """Manifest of committed batch names, the highest batch ID, and each active folder's batch."""

    number: int = 0
    names: list[str] = field(default_factory=list)
    last_batch: int = -1
    folders: dict[str, int | str | None] = field(default_factory=dict)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table, exposed as a SQL view, whose batch IDs are names or increasing integers.

    ``partition_by`` names a date or integer column; each file holds a single partition value.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    schema: str
    partition_by: str | None = None

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def batches(self) -> list[str]:
        """Return the committed named batches in ascending order."""
        return sorted(self._last_commit().names)

    def has(self, batch: int | str) -> bool:
        """Return whether a batch has been committed."""
        commit = self._last_commit()
        return (
            batch <= commit.last_batch
            if isinstance(batch, int)
            else batch in commit.names
        )

    def append(self, df: DataFrame, batch: int | str, overwrite: bool = False) -> bool:
        """Append ``df`` unless the batch is already committed, and return whether it was written.

        With ``overwrite``, the batch replaces all existing rows.
        """
        if not re.fullmatch(r"[\w.+-]+", str(batch)):
            raise ValueError(
                f"{batch!r} cannot name a batch: use letters, digits, dots and hyphens"
            )
        if self.has(batch):
            self.publish()
            return False
        if _is_compaction_batch(batch) and not overwrite:
            self.compact()
        replaced = self._last_commit().folders if overwrite else ()
        self._commit(self._write(df, f"batch-{batch}"), replaced, batch)
        return True

    def read(
        self,
        batches: Collection[int | str] | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to ``partitions`` or uncompacted ``batches``."""
        return self._read(
            [
                folder
                for folder, batch in self._last_commit().folders.items()
                if (batches is None or batch in batches)
                and (partitions is None or _parse_partition_value(folder) in partitions)
            ]
        )

    def partitions(self) -> list[str]:
        """Return the partition values as strings, in ascending order."""
        return sorted(set(map(_parse_partition_value, self._last_commit().folders)))

    def partition(self) -> Column:
        """Return a column expression for each row's partition value."""
        value = col(self.partition_by) if self.partition_by else lit(None)
        return coalesce(value.cast("string"), lit(NO_PARTITION))

    def file_sizes(self) -> dict[str, dict[str, list[int]]]:
        """Return data file sizes in bytes, grouped by partition and folder."""
        sizes: dict[str, dict[str, list[int]]] = defaultdict(dict)
        for folder in self._last_commit().folders:
            pattern = f"{files.escape_glob(self.folder)}/{folder}/part-*"
            sizes[_parse_partition_value(folder)][folder] = files.sizes(
                self.spark, pattern
            )
        return dict(sizes)

    def compact(
        self, small_bytes: int = SMALL_FILE_BYTES, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact small files without changing the data, and return the affected partitions.

        Compaction can shrink the data considerably, so it repeats if the new files are still small.
        """
        if target_bytes < 4 * small_bytes:
            raise ValueError(
                "the target size must be at least four times the small size"
            )
        replaced, file_counts = [], {}
        for partition, folders in self.file_sizes().items():
            sizes = sum(folders.values(), [])
            if len(sizes) > 1 and sum(sizes) < small_bytes * len(sizes):
                to_compact = [
                    f for f, s in folders.items() if 2 * sum(s) < target_bytes * len(s)
                ]
                file_counts[partition] = max(
                    sum(sum(folders[f]) for f in to_compact) // target_bytes, 1
                )
                replaced += to_compact
        if not replaced:
            return []
        counts = list(file_counts.values())
        num_files, end_offset = (
            map_from_arrays(lit(list(file_counts)), lit(values))[self.partition()]
            for values in (counts, list(accumulate(counts)))
        )
        # Use one task per output file; hash partitioning would assign several files to some tasks.
        task_id = (
            end_offset - num_files + pmod(xxhash64("_metadata.file_path"), num_files)
        )
        df = self._read(replaced).withColumn("_target", task_id.cast("int"))
        compacted_df = df.repartitionById(sum(counts), col("_target"))
        self._commit(self._write(compacted_df, "compacted"), replaced, None)
        self.compact(small_bytes, target_bytes)
        return sorted(file_counts)

    def publish(self) -> None:
        """Point the table's view at the latest commit, creating the database if needed."""
        with _commit_lock:
            folders = list(self._last_commit().folders)
            query = views.build_scan_query(
                self.folder, folders, "parquet", StructType.fromDDL(self.schema)
            )
            views.create_database(
                self.spark, self.database, self.folder.rpartition("/")[0]
            )
            views.publish(self.spark, self.database, self.name, query)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        paths = (f"{files.escape_glob(self.folder)}/{folder}" for folder in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, prefix: str) -> list[str]:
        schema = StructType.fromDDL(self.schema)
        conformed_df = df.selectExpr(*schema.names).to(schema)
        write_dir = f"{prefix}-{uuid.uuid4().hex}"
        if not self.partition_by:
            conformed_df.write.parquet(f"{self.folder}/{write_dir}")
            return [write_dir]
        # Partition by a copy so files keep the column and any set of folders can be read together.
        part_col = f"of_{self.partition_by}"
        writer = conformed_df.withColumn(part_col, self.partition()).write.partitionBy(
            part_col
        )
        with unless_set(df.sparkSession, UNSORTED_WRITE_SETTINGS):
            writer.parquet(f"{self.folder}/{write_dir}")
        paths = files.find(
            self.spark, f"{files.escape_glob(self.folder)}/{write_dir}/{part_col}=*"
        )
        return [f"{write_dir}/{path.rpartition('/')[2]}" for path in paths]

    def _commit(
        self, added: list[str], replaced: Collection[str], batch: int | str | None
    ) -> None:
        with _commit_lock:
            commit = self._last_commit()
            temp_path = f"{self.folder}/_drafts/{uuid.uuid4().hex}"
            commit.number += 1
            commit.folders |= dict.fromkeys(added, batch)
            for folder in replaced:
                del commit.folders[folder]
            if isinstance(batch, int):
                commit.last_batch = batch
            elif batch is not None:
                commit.names.append(batch)
            files.write_json(self.spark, temp_path, asdict(commit))
            files.move(self.spark, temp_path, self._commit_path(commit.number))
            self.publish()

    def _last_commit(self) -> _Commit:
        """Find the latest commit by binary search over contiguous numbers, avoiding a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if not latest:
            return _Commit()
        return _Commit(**files.read_json(self.spark, self._commit_path(latest)))

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, exposed as a SQL view, that upserts numbered batches by key.

    Each batch stores only its changes. Reads sum the ``summed`` columns per key and take the other
    columns from the latest row by ``order``, which defaults to batch order. A full snapshot is
    written every ``COMPACTION_INTERVAL`` batches, so reads never scan further back than that.
    """

    spark: SparkSession
    database: str
    name: str
    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    summed: Sequence[str] = ()

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return self._changes.has(batch)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df``, which must have one row per key. Replaying a batch has no effect."""
        batch_col = lit(batch).cast("bigint").alias("changed_in")
        changes = df.select(*self._columns, batch_col)
        if _is_compaction_batch(batch):
            changes = self._merged(self._changes.read().unionByName(changes)).select(
                "*", batch_col
            )
        self._changes.append(changes, batch, _is_compaction_batch(batch))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._changes.read())

    def publish(self) -> None:
        """Register the table in the catalog as a view over its changelog."""
        self._changes.publish()
        changes_view = views.quote_table_name(self.database, self._changes.name)
        columns = ", ".join(map(self._value_of, self._columns))
        keys = ", ".join(self.keys)
        query = f"SELECT {columns} FROM {changes_view} GROUP BY {keys}"
        views.publish(self.spark, self.database, self.name, query)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _changes(self) -> BatchTable:
        schema = f"{self.schema}, changed_in bigint"
        return BatchTable(
            self.spark, self.database, f"{self.name}_changes", self.folder, schema
        )

    def _merged(self, changes: DataFrame) -> DataFrame:
        aggs = (
            expr(self._value_of(name))
            for name in self._columns
            if name not in self.keys
        )
        return changes.groupBy(*self.keys).agg(*aggs).select(*self._columns)

    def _value_of(self, name: str) -> str:
        if name in self.keys:
            return name
        if name in self.summed:
            return f"sum({name}) AS {name}"
        value_cols = ", ".join(
            column for column in self._columns if column not in self.keys
        )
        order_cols = ", ".join(self.order or ["changed_in"])
        return f"max_by(struct({value_cols}), struct({order_cols})).{name} AS {name}"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2] or NO_PARTITION


def _is_compaction_batch(batch: int | str) -> bool:
    return isinstance(batch, int) and batch > 0 and batch % COMPACTION_INTERVAL == 0
