"""Input tables, stored as ``<name>.parquet`` (a file or a folder) in a single data folder."""

from pyspark.sql import DataFrame, SparkSession

from latewing.session import SHUFFLE_CLEANUP_SETTINGS, new_scratch_dir, unless_set
from latewing.sources.line_archive import LineArchive


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_releases(spark: SparkSession, data_dir: str) -> LineArchive:
    """Read the CSV releases from ``landing_lines``, which stores one row per line."""
    return LineArchive.open(read_table(spark, data_dir, "landing_lines"))


def land_releases(spark: SparkSession, data_dir: str, drops: int = 1) -> str:
    """Write the releases to a new landing folder as CSV files, and return its path."""
    landing_dir = new_scratch_dir(spark)
    with unless_set(spark, SHUFFLE_CLEANUP_SETTINGS):
        read_releases(spark, data_dir).land(landing_dir, drops)
    return landing_dir
