"""CSV releases stored as a table of lines: ``file_id``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from latewing.functions import csv_text
from latewing.operators.lookup import Lookup

LINES_PER_PART = 100_000


@dataclass(frozen=True)
class LineArchive:
    """Non-blank CSV ``lines``, plus a ``headers`` lookup with one row per non-empty file."""

    lines: DataFrame
    headers: Lookup

    @classmethod
    def open(cls, lines_df: DataFrame) -> LineArchive:
        """Find each file's header, and count the data lines that follow it."""
        nonblank_df = lines_df.filter(~csv_text.is_blank(col("line_text")))
        headers_df = (
            nonblank_df.groupBy("file_id")
            .agg(
                F.min("line_no").alias("header_no"),
                min_by("line_text", "line_no").alias("header"),
                (count("*") - 1).alias("data_lines"),
            )
            .withColumn("column_names", csv_text.parse_header(col("header")))
        )
        return cls(nonblank_df, Lookup.build(headers_df))

    def data_lines(self, *header_cols: str) -> DataFrame:
        """Return the lines after each header, joined with ``header_cols`` from ``headers``."""
        lookup = self.headers.derive(
            lambda df: df.select("file_id", "header_no", *header_cols)
        )
        lines_df = lookup.attach(self.lines, ["file_id"], "inner")
        return lines_df.filter(col("line_no") > col("header_no"))

    def land(
        self, folder: str, drops: int = 1, lines_per_part: int = LINES_PER_PART
    ) -> None:
        """Write the releases as CSV files to ``<folder>/drop=<n>/file_id=<id>/``.

        ``folder`` must not exist yet. A release with more than ``lines_per_part`` lines is split
        into several files that each repeat its header. Releases are distributed across ``drops``
        subfolders, which can be delivered one at a time. Output is deterministic across clusters.
        """
        n_parts = greatest(ceil(col("data_lines") / lines_per_part), lit(1))
        headers_df = self.headers.table.select(
            "file_id",
            explode(sequence(lit(0), n_parts - 1)).alias("part"),
            col("header_no").alias("line_no"),
            col("header").alias("line_text"),
        )
        data_df = self.data_lines("data_lines").select(
            "file_id",
            pmod(xxhash64("line_no"), n_parts).alias("part"),
            "line_no",
            "line_text",
        )
        partition_cols = ("drop", "file_id", "part")
        (
            headers_df.unionByName(data_df)
            .withColumn("drop", pmod(xxhash64("file_id"), lit(drops)))
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no")
            .select(*partition_cols, "line_text")
            .write.partitionBy(*partition_cols)
            .text(folder)
        )
