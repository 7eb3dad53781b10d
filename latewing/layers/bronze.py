"""Bronze layer: all data rows from the landed CSV files, with the union of their columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from latewing.functions.basics import quoted
from latewing.functions.csv_text import missing_column_names
from latewing.schema import CODE_COLUMNS, CORE_COLUMNS, RECORD_ID, REQUIRED_COLUMNS
from latewing.sources.landing import LandedFiles, infer_types
from latewing.sources.tables import Table
from latewing.sources.warehouse import TableReport, Warehouse, preview, report_table

logger = logging.getLogger(__name__)

MAX_LOGGED_FILES = 100

# Metadata columns added during ingestion. Source columns with the same name get a prefix.
_LOAD_COLUMNS = (RECORD_ID, "file_id")


def bronze_table(warehouse: Warehouse) -> Table:
    """Return the table of raw flight reports."""
    return warehouse.bronze.table("raw_flights")


def incomplete_files_table(warehouse: Warehouse) -> Table:
    """Return the table listing the required columns missing from files in the last load."""
    return warehouse.bronze.table("incomplete_files")


def read_bronze(landed_files: LandedFiles, schema: str | None = None) -> DataFrame:
    """Read the landed files as typed rows, each with a ``file_id`` and ``record_id``.

    Without a ``schema``, types are inferred from all rows in an extra pass; carrier and airport
    codes always remain strings. ``schema`` is a DDL string using the normalized column names.
    Values that fail to cast become null, and columns omitted from it remain strings.
    """
    columns = _map_stored_to_source_names([*landed_files.column_names(), *CORE_COLUMNS])
    raw_df = landed_files.read(columns)
    if schema is None:
        types = infer_types(
            raw_df, [name for name in columns if name not in CODE_COLUMNS]
        )
    else:
        types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    return raw_df.select(
        RECORD_ID,
        "file_id",
        *(
            col(quoted(name)).try_cast(types.get(name, "string")).alias(name)
            for name in columns
        ),
    )


def ingest_bronze(
    landing_dir: str,
    warehouse: Warehouse,
    schema: str | None = None,
    table: Table | None = None,
) -> TableReport:
    """Overwrite ``table`` with the CSV files under ``landing_dir`` and return a table report.

    ``table`` defaults to the bronze table. Files missing required columns are reported and loaded
    with nulls in those columns.
    """
    table = table or bronze_table(warehouse)
    landed_files = LandedFiles.open(warehouse.spark, landing_dir)
    table.replace(read_bronze(landed_files, schema))
    _report_incomplete_files(landed_files, incomplete_files_table(warehouse))
    return report_table(table)


def _map_stored_to_source_names(source_names: Sequence[str]) -> dict[str, str]:
    """Map each stored column name to its name in the source headers."""
    name_mapping = {}
    for source_name in dict.fromkeys(source_names):
        name = source_name
        while name in _LOAD_COLUMNS or (name != source_name and name in source_names):
            name = f"source_{name}"
        name_mapping[name] = source_name
    return name_mapping


def _report_incomplete_files(landed_files: LandedFiles, table: Table) -> None:
    missing = missing_column_names(REQUIRED_COLUMNS, col("column_names")).alias(
        "missing_required"
    )
    header_checks = landed_files.headers.table.select("file_id", "source_file", missing)
    incomplete_files = table.replace(header_checks.filter(size("missing_required") > 0))
    releases = incomplete_files.select("file_id", "missing_required").distinct()
    preview_rows = preview(releases.orderBy("file_id"), MAX_LOGGED_FILES)
    for release in preview_rows:
        logger.warning(
            "file %d lacks %s", release.file_id, ", ".join(release.missing_required)
        )
    if preview_rows:
        total = (
            len(preview_rows)
            if len(preview_rows) < MAX_LOGGED_FILES
            else releases.count()
        )
        logger.warning(
            "%d of %d incomplete releases named; all are in %s",
            len(preview_rows),
            total,
            table,
        )
