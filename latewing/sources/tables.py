"""Versioned tables with atomic full overwrites that are safe to interrupt and retry.

Spark's built-in overwrite deletes the old files before the new ones exist. Here every write goes to
a new folder and is committed by a success marker. Nothing is ever deleted: expiring superseded and
uncommitted folders is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from latewing.functions.basics import quoted
from latewing.session import shuffle_partitions, unless_set
from latewing.sources import files, views

# By default a task sorts its rows by partition, using many times their on-disk size in memory.
# These settings keep one writer open per partition, and fall back to sorting only above the limit.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_SUCCESS_MARKER = "_finished"
_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_notes.json"


@dataclass(frozen=True)
class BucketSpec:
    """A hash bucketing spec. Tables with the same spec can join on its key without a shuffle."""

    key: str
    count: int

    @classmethod
    def by(cls, spark: SparkSession, key: str) -> BucketSpec:
        """Create a spec with one bucket per shuffle partition."""
        return cls(key, shuffle_partitions(spark))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that each partition holds one bucket."""
        return df.repartition(self.count, self.key)


@dataclass(frozen=True)
class Table:
    """A versioned table, exposed as a SQL view, where each write replaces the data and schema."""

    spark: SparkSession
    database: str
    name: str
    folder: str
    file_format: str = "parquet"

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def version(self) -> str:
        """Return the name of the latest committed version."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(
                f"table {self} has not been written to {self.folder} yet"
            )
        return versions[-1]

    def notes(self, version: str | None = None) -> dict[str, Any]:
        """Return the metadata stored with a version."""
        path = f"{self.folder}/{version or self.version()}/{_METADATA_FILE}"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else {}
        )

    def buckets(self, version: str | None = None) -> BucketSpec | None:
        """Return a version's bucket spec, or ``None`` if it is not bucketed."""
        spec = self.notes(version).get("buckets")
        return BucketSpec(*spec) if spec else None

    def read(self, version: str | None = None) -> DataFrame:
        """Read a version, by default the latest, as a snapshot unaffected by later writes."""
        version = version or self.version()
        folder = f"{self.folder}/{version}"
        schema = self._schema(version)
        if buckets := self.buckets(version):
            df = self._read_buckets(folder, schema, buckets)
        else:
            df = self.spark.read.load(folder, self.file_format, schema)
        return df.select(*map(quoted, schema.names))

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may derive from it, and return the stored data.

        With ``buckets``, ``df`` should already be repartitioned by that spec or read from a table
        bucketed the same way. The metadata in ``notes`` is committed atomically with the data.
        """
        views.create_database(self.spark, self.database, self.folder.rpartition("/")[0])
        views.is_published(self.spark, self.database, self.name)
        next_version = (
            max((int(version[1:9]) for version in self._versions()), default=0) + 1
        )
        folder = f"{self.folder}/v{next_version:08d}-{uuid.uuid4().hex}"
        writer = df.write.format(self.file_format)
        notes = dict(notes or {})
        if buckets:
            notes["buckets"] = astuple(buckets)
            with self._passing_name() as temp_table:
                writer.bucketBy(buckets.count, buckets.key).saveAsTable(
                    temp_table, path=folder
                )
        else:
            with unless_set(
                df.sparkSession, UNSORTED_WRITE_SETTINGS if partition_by else {}
            ):
                writer.save(folder, partitionBy=list(partition_by))
        if notes:
            files.write_json(self.spark, f"{folder}/{_METADATA_FILE}", notes)
        files.write_json(self.spark, f"{folder}/{_SCHEMA_FILE}", df.schema.jsonValue())
        files.write_text(self.spark, f"{folder}/{_SUCCESS_MARKER}")
        self.publish()
        return self.read()

    def publish(self) -> None:
        """Point the table's view at the latest version, creating the database if needed."""
        version = self.version()
        dirs = (
            [version]
            if files.matches(self.spark, f"{self.folder}/{version}/[!_.]*")
            else []
        )
        query = views.build_scan_query(
            self.folder, dirs, self.file_format, self._schema(version)
        )
        views.create_database(self.spark, self.database, self.folder.rpartition("/")[0])
        views.publish(self.spark, self.database, self.name, query)

    def _versions(self) -> list[str]:
        markers = files.find(self.spark, f"{self.folder}/v*/{_SUCCESS_MARKER}")
        return [path.split("/")[-2] for path in markers]

    def _schema(self, version: str) -> StructType:
        schema_json = files.read_json(
            self.spark, f"{self.folder}/{version}/{_SCHEMA_FILE}"
        )
        return StructType.fromJson(schema_json).toNullable()

    def _read_buckets(
        self, folder: str, schema: StructType, buckets: BucketSpec
    ) -> DataFrame:
        location = files.qualify_path(self.spark, folder).replace("'", "\\'")
        with self._passing_name() as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema.toDDL()}) USING {self.file_format} "
                f"CLUSTERED BY ({quoted(buckets.key)}) INTO {buckets.count} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(temp_table)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name, and drop the table on exit.

        Bucketing requires a catalog table. Dropping an external table leaves its files in place.
        """
        temp_table = views.quote_table_name(
            self.database, f"buckets_{uuid.uuid4().hex}"
        )
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def list_stored_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the full-overwrite tables in ``folder`` that have a committed version."""
    return sorted(
        {
            path.split("/")[-3]
            for path in files.find(spark, f"{folder}/*/v*/{_SUCCESS_MARKER}")
        }
    )
