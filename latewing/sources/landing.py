"""Read CSV releases from a landing folder, parsing each file with its own header.

Column names, order and count drift between releases. Spark's CSV reader would apply one header to
all of them, so the files are read as text lines in a single scan, and each row's fields are
extracted using the column positions in its own file's header.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    rtrim,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
)

from latewing.functions import csv_text
from latewing.functions.basics import quoted
from latewing.functions.csv_text import TypeFlags
from latewing.operators.lookup import Lookup
from latewing.schema import RECORD_ID

# More distinct column names than this indicates missing headers; no table should be that wide.
MAX_COLUMNS = 10_000

_TASKS_PER_CORE = 8
_STORED_TYPES = {
    "bigint": TypeFlags.BIGINT,
    "double": TypeFlags.DOUBLE,
    "boolean": TypeFlags.BOOLEAN,
    "date": TypeFlags.DATE,
}


@dataclass(frozen=True)
class LandedFiles:
    """The non-blank ``lines`` of CSV files, with one metadata row per input split in ``splits``.

    A release's ID comes from a ``file_id=<number>`` folder in its path, so a large release can span
    several files. Other files are identified by a hash of their path. A line's ``record_id`` is its
    row number within the release plus an offset derived from the release ID, so it is independent
    of both task assignment and other releases.
    """

    lines: DataFrame
    splits: Lookup

    @classmethod
    def open(cls, spark: SparkSession, *paths: str) -> LandedFiles:
        """Count the lines in each input split at or under ``paths``, without parsing data lines.

        A file's header is the first line of its first non-empty split.
        """
        lines_df = _read_nonblank_lines(_with_fixed_splits(spark), paths)
        parsed_id = regexp_extract("source_file", r".*/file_id=(-?\d+)/", 1).try_cast(
            "bigint"
        )
        window = Window.partitionBy("file_id").orderBy("source_file", "split_start")
        has_header = ~lag("source_file").over(window).eqNullSafe(col("source_file"))
        row_count = col("last") - col("first") + (~col("has_header")).cast("int")
        last_id = shiftrightunsigned(xxhash64("file_id"), 2) + F.sum(row_count).over(
            window
        )
        splits_df = (
            lines_df.groupBy("source_file", "split_start")
            # Without a collection aggregate, Spark would use a sort-based aggregation on all lines.
            .agg(
                collect_set("split")[0].alias("split"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
                min_by("line", "position").alias("first_line"),
            )
            .withColumn("file_id", coalesce(parsed_id, xxhash64("source_file")))
            .withColumn("has_header", has_header)
            .withColumn("last_id", last_id)
            .withColumn("header", when(col("has_header"), col("first_line")))
            .withColumn("column_names", csv_text.parse_header(col("header")))
            .drop("first_line", "header")
        )
        return cls(lines_df, Lookup.build(splits_df))

    @property
    def headers(self) -> Lookup:
        """Each file's ``source_file``, ``file_id`` and ``column_names``."""
        return self.splits.narrow(
            lambda df: df.filter("has_header").select(
                "source_file", "file_id", "column_names"
            )
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by average position."""
        rows = (
            self.headers.table.select(
                posexplode("column_names").alias("position", "name")
            )
            .filter(col("name") != "")
            .groupBy("name")
            .agg(avg("position").alias("position"))
            .orderBy("position", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(rows) > MAX_COLUMNS:
            raise ValueError(
                f"the landed files name more than {MAX_COLUMNS} different columns"
            )
        return [row.name for row in rows]

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Parse each data line into ``record_id``, ``file_id`` and the requested string columns.

        ``columns`` maps output names to header names. For duplicate header names, the first is
        used. Missing columns and empty or missing fields become null; extra fields are ignored.
        """
        positions = transform(
            lit(list(columns.values())),
            lambda name: array_position("column_names", name) - 1,
        ).cast("array<int>")
        # Many splits share a few layouts; separate lookups let more splits fit the size limit.
        layout = when(col("column_names").isNotNull(), xxhash64(positions))
        file_layout = (
            F.max(layout).over(Window.partitionBy("source_file")).alias("layout")
        )
        split_cols = (
            "split",
            "file_id",
            "first",
            "last",
            "last_id",
            "has_header",
            file_layout,
        )
        splits = self.splits.derive(lambda df: df.select(*split_cols))
        layouts = self.headers.derive(
            lambda df: df.select(layout, positions)
            .toDF("layout", "positions")
            .distinct()
        )

        position = col("position")
        fields = csv_text.raw_fields(col("line")).alias("fields")
        is_data_line = when(
            position.between(col("first"), col("last")),
            ~col("has_header") | (position > col("first")),
        ).otherwise(
            raise_error("the files are no longer split as they were when opened")
        )
        lines_df = splits.attach(
            self.lines.select("split", position, fields), ["split"]
        )
        values = transform("positions", lambda i: csv_text.field_text(get("fields", i)))
        record_id = col("last_id") - (col("last") - position)
        return (
            layouts.attach(lines_df.filter(is_data_line), ["layout"])
            .select(record_id.alias(RECORD_ID), "file_id", values.alias("picked"))
            .selectExpr(
                RECORD_ID,
                "file_id",
                *(
                    f"get(picked, {i}) AS {quoted(name)}"
                    for i, name in enumerate(columns)
                ),
            )
        )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest Spark type that fits all values of each given string column."""

    def get_type_flags(value: Column) -> Column:
        may_overflow = octet_length(value) > sys.float_info.max_10_exp
        overflows = may_overflow & (F.abs(value.try_cast("double")) == math.inf)
        return when(overflows, 0).otherwise(csv_text.infer_type_flags(value))

    flags_df = df.select(
        transform(array(*map(quoted, columns)), get_type_flags).alias("fits")
    )
    agg_exprs = ", ".join(f"bit_and(fits[{i}])" for i in range(len(columns)))
    types_df = flags_df.agg(expr(f"array({agg_exprs})").alias("fits")).select(
        transform("fits", lambda flags: csv_text.narrowest_type(flags, _STORED_TYPES))
    )
    return dict(zip(columns, types_df.first()[0]))


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Copy the session so that later config changes cannot alter input splits between scans.

    Also default to several tasks per core: Spark packs the largest files into the same task, which
    would become a straggler in a medium-sized load.
    """
    session = spark.newSession()
    tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.files.minPartitionNum": str(tasks)} | spark.conf.getAll
    for name, value in settings.items() - session.conf.getAll.items():
        try:
            session.conf.set(name, value)
        except AnalysisException as error:
            # A builder can add application-level configs to a running session; skip those.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _read_nonblank_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-blank lines with their ``split`` ID and a consecutive ``position`` within it."""
    # Handle both LF and CRLF line endings; a bare CR is not a line separator.
    text_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    line = rtrim("value", lit("\r"))
    path = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    return text_df.filter(~csv_text.is_blank(line)).select(
        path.alias("source_file"),
        start.alias("split_start"),
        xxhash64(path, start, "_metadata.file_block_length").alias("split"),
        monotonically_increasing_id().alias("position"),
        line.alias("line"),
    )
