"""Silver layer: typed core columns for completed flights with known delays and distance.

Built in a single scan without a shuffle, in batch or streaming mode. Values are not trimmed or
range-checked, and flights are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, NumericType

from latewing.functions.basics import has_missing_values, quoted
from latewing.functions.csv_text import parse_flag, parse_number
from latewing.schema import (
    CORE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    RECORD_ID,
    REQUIRED_COLUMNS,
)
from latewing.sources.tables import Table
from latewing.sources.warehouse import TableReport, Warehouse, report_table


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by the next layer."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(f"missing required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores.

    If several columns normalize to the same name, only the first is kept.
    """
    index_by_name: dict[str, int] = {}
    for index, name in enumerate(rows.columns):
        index_by_name.setdefault(name.strip().lower().replace(" ", "_"), index)
    if list(index_by_name) == rows.columns:
        return rows
    indexed = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    deduplicated = indexed.select(
        *(f"column_{index}" for index in index_by_name.values())
    )
    return deduplicated.toDF(*index_by_name)


def require_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    if missing := [name for name in names if name not in rows.columns]:
        raise MissingColumnsError(missing)
    return rows


def select_existing(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that do not exist."""
    return rows.selectExpr(*(quoted(name) for name in names if name in rows.columns))


def cast_numeric(rows: DataFrame, names: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Cast the named columns to double where present. Unparseable values become null."""
    cast_exprs = {}
    for field in rows.schema:
        if field.name not in names or isinstance(field.dataType, DoubleType):
            continue
        column = col(quoted(field.name))
        if isinstance(field.dataType, NumericType):
            cast_exprs[field.name] = column.cast("double")
        else:
            parse = parse_flag if field.name in FLAG_COLUMNS else parse_number
            cast_exprs[field.name] = parse(column.cast("string"))
    return rows.withColumns(cast_exprs)


def is_completed() -> Column:
    """Return a null-safe predicate for flights known to be neither cancelled nor diverted."""
    return col("cancelled").eqNullSafe(0) & col("diverted").eqNullSafe(0)


def completed_flights(rows: DataFrame) -> DataFrame:
    """Filter to flights that reached their scheduled destination; only these have a delay value."""
    return rows.filter(is_completed())


def require_values(
    rows: DataFrame, names: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Drop rows with a missing value in any of the named columns.

    Unlike ``dropna``, this filter is pushed down to the scan.
    """
    return rows.filter(~has_missing_values(rows, names))


def build_silver(bronze: DataFrame, keep: Sequence[str] = (RECORD_ID,)) -> DataFrame:
    """Clean bronze rows, passing through the columns in ``keep`` where present."""
    return (
        bronze.transform(normalize_columns)
        .transform(require_columns, REQUIRED_COLUMNS)
        .transform(select_existing, (*keep, *CORE_COLUMNS))
        .transform(cast_numeric)
        .transform(completed_flights)
        .transform(require_values)
        .withColumns({flag: col(flag).try_cast("int") for flag in FLAG_COLUMNS})
    )


def silver_table(warehouse: Warehouse) -> Table:
    """Return the table of cleaned flights."""
    return warehouse.silver.table("flights_clean")


def write_silver(bronze: DataFrame, warehouse: Warehouse) -> TableReport:
    """Overwrite the silver table with cleaned ``bronze`` rows and return a table report."""
    table = silver_table(warehouse)
    table.replace(build_silver(bronze))
    return report_table(table)
