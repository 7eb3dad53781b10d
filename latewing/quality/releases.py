"""Line-level validation of CSV releases before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from latewing.functions import csv_text
from latewing.functions.basics import first_matching_rule
from latewing.functions.csv_text import TypeFlags
from latewing.schema import (
    CAUSE_COLUMNS,
    FLAG_COLUMNS,
    NUMERIC_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
)
from latewing.sources.line_archive import LineArchive
from latewing.sources.tables import Table
from latewing.sources.warehouse import Warehouse, report_table

# Flags come in several formats and no feature uses the causes, so neither triggers quarantine.
VALIDATED_NUMERIC_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name not in FLAG_COLUMNS + CAUSE_COLUMNS
]

_TYPE_NAMES = {
    "integer": TypeFlags.INTEGER,
    "double": TypeFlags.DOUBLE,
    "boolean": TypeFlags.BOOLEAN,
    "date": TypeFlags.DATE,
}


def check_headers(releases: LineArchive) -> DataFrame:
    """Return each file's normalised column names, missing core columns and ``usable`` flag."""
    column_names = col("column_names")
    missing_required = csv_text.missing_column_names(REQUIRED_COLUMNS, column_names)
    return releases.headers.table.select(
        "file_id",
        column_names,
        missing_required.alias("missing_required"),
        csv_text.missing_column_names(OPTIONAL_COLUMNS, column_names).alias(
            "missing_optional"
        ),
        (size(missing_required) == 0).alias("usable"),
        "data_lines",
    )


def infer_column_types(releases: LineArchive) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each column of each file."""
    fields = releases.data_lines().select(
        "file_id",
        posexplode(csv_text.raw_fields(col("line_text"))).alias("position", "field"),
    )
    type_stats = (
        fields.withColumn("text", csv_text.unquote(col("field")))
        .withColumn("fits", csv_text.infer_type_flags(col("text")))
        .groupBy("file_id", "position")
        .agg(bit_and("fits").alias("fits"), count("fits").alias("filled"))
    )
    header_columns = releases.headers.table.select(
        "file_id",
        posexplode(csv_text.raw_fields(col("header"))).alias("position", "name"),
    )
    return header_columns.join(type_stats, ["file_id", "position"], "left").select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        csv_text.unquote(col("name")).alias("column_name"),
        csv_text.narrowest_type(col("fits"), _TYPE_NAMES).alias("column_type"),
        coalesce("filled", lit(0)).alias("filled"),
    )


def faulty_lines(releases: LineArchive) -> DataFrame:
    """Return lines that a permissive load would silently corrupt, each with its first error."""

    def name_if_invalid(name: Column, field: Column) -> Column:
        text = csv_text.unquote(field)
        return when(
            name.isin(VALIDATED_NUMERIC_COLUMNS)
            & (text != "")
            & ~csv_text.is_number(text),
            name,
        )

    invalid_columns = array_compact(zip_with("column_names", "fields", name_if_invalid))
    field_count_diff = size("fields") - size("column_names")
    reason = first_matching_rule(
        {
            "open_quote": csv_text.has_unclosed_quote(col("line_text")),
            "too_few_fields": col("surplus") < 0,
            "too_many_fields": col("surplus") > 0,
            "bad_number": col("first_bad").isNotNull(),
        }
    )
    checks = struct(
        field_count_diff.alias("surplus"), get(invalid_columns, 0).alias("first_bad")
    )
    # Catalyst can't push the filter through the generator, so each line is split only once.
    return (
        releases.data_lines("column_names")
        .withColumn("fields", csv_text.raw_fields(col("line_text")))
        .select("file_id", "line_no", "line_text", inline(array(checks)))
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("bad_column", when(col("reason") == "bad_number", col("first_bad")))
        .select("file_id", "line_no", "reason", "bad_column", "line_text")
    )


def line_counts_table(warehouse: Warehouse) -> Table:
    """Return the table that splits each file's data line count into accepted and faulty, as last checked."""
    return warehouse.bronze.table("quarantine_counts")


def quarantine(releases: LineArchive, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bronze quarantine table and per-file counts, and return the faulty lines."""
    quarantined = warehouse.bronze.table("quarantine").replace(faulty_lines(releases))
    faulty_counts = quarantined.groupBy("file_id").agg(count("*").alias("faulty_lines"))
    line_counts = (
        releases.headers.table.select("file_id", "data_lines")
        .join(faulty_counts, "file_id", "left")
        .fillna({"faulty_lines": 0})
        .withColumn("accepted_lines", col("data_lines") - col("faulty_lines"))
    )
    line_counts_table(warehouse).replace(line_counts)
    report_table(line_counts_table(warehouse))
    return quarantined
