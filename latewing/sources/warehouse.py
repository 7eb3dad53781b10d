"""The warehouse: five databases under one root folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from latewing.session import new_scratch_dir
from latewing.sources.batches import BatchTable, UpsertTable
from latewing.sources.tables import Table, list_stored_tables

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Database:
    """A catalog database and the folder that holds its tables."""

    spark: SparkSession
    name: str
    folder: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        """Return the path of the named table or file."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return a table that is fully overwritten on each write."""
        return Table(self.spark, self.name, name, self.path(name), self.file_format)

    def publish_tables(self) -> None:
        """Register the full-overwrite tables, for catalogs that don't persist across sessions."""
        for table in map(self.table, list_stored_tables(self.spark, self.folder)):
            table.publish()

    def batch_table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> BatchTable:
        """Return a table that supports idempotent batch appends."""
        return BatchTable(
            self.spark, self.name, name, self.path(name), schema, partition_by
        )

    def upsert_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        summed: Sequence[str] = (),
    ) -> UpsertTable:
        """Return a table that supports upserts by key."""
        return UpsertTable(
            self.spark, self.name, name, self.path(name), schema, keys, order_by, summed
        )


class Warehouse:
    """The bronze, silver, gold, models and serving databases.

    Each is named ``<prefix>_<role>`` unless overridden in ``names``, for example
    ``names={"bronze": "landing_raw"}``. ``file_format`` applies only to full-overwrite tables.
    """

    ROLES = ("bronze", "silver", "gold", "models", "serving")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "latewing",
        names: Mapping[str, str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        db_names = {role: f"{prefix}_{role}" for role in self.ROLES} | dict(names or {})
        if unknown_roles := sorted(set(db_names) - set(self.ROLES)):
            raise ValueError(f"unknown database roles: {', '.join(unknown_roles)}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.bronze, self.silver, self.gold, self.models, self.serving = (
            Database(spark, name, f"{self.root}/{name}", file_format)
            for name in db_names.values()
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, with unique database names."""
        root = new_scratch_dir(spark)
        return cls(spark, root, prefix=f"latewing_{root[-12:]}")


@dataclass(frozen=True)
class TableReport:
    """A table's row count, schema and sample rows after a load."""

    table: str
    rows: int
    schema: str
    preview: list[Row]


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> list[Row]:
    """Return up to ``num_rows`` rows for inspection, in no particular order."""
    return df.take(num_rows)


def report_table(table: Table) -> TableReport:
    """Log and return a table's row count, schema and first rows."""
    df = table.read()
    report = TableReport(str(table), df.count(), df.schema.simpleString(), preview(df))
    logger.info("%s holds %d rows of %s", report.table, report.rows, report.schema)
    for row in report.preview:
        logger.info("%s: %s", report.table, row.asDict())
    return report


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``name`` and ``row_count`` of each table, computed in a single query."""
    count_dfs = (
        df.agg(lit(name).alias("name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)
