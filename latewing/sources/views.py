"""Spark catalog views for the stored tables.

Each table is exposed as a view over the files of its latest commit. A single statement updates the
view atomically, so readers see either the old or the new data, and never a missing view.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from latewing.functions.basics import quoted
from latewing.sources import files

_VIEW_COMMENT = "Stored by latewing"


def quote_table_name(database: str, name: str) -> str:
    """Return the database-qualified table name, quoted for SQL."""
    return f"{quoted(database)}.{quoted(name)}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database if it does not exist."""
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'")


def is_published(spark: SparkSession, database: str, name: str) -> bool:
    """Return whether a latewing view has this name. Raise if another view or table uses it."""
    if not spark.catalog.tableExists(quote_table_name(database, name)):
        return False
    details = spark.sql(
        f"DESCRIBE EXTENDED {quote_table_name(database, name)}"
    ).collect()
    if ("Comment", _VIEW_COMMENT) not in [row[:2] for row in details]:
        raise ValueError(
            f"{database}.{name} is taken by another view, or an external or managed table"
        )
    return True


def publish(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create or update the view as ``query``, which may change its schema."""
    view = quote_table_name(database, name)
    if is_published(spark, database, name):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view} COMMENT '{_VIEW_COMMENT}' AS {query}")


def build_scan_query(
    root: str, folders: Sequence[str], file_format: str, schema: StructType
) -> str:
    """Build SQL that scans ``folders`` under ``root``, or returns no rows if none are given."""

    def cast_column(name: str) -> str:
        sql_type = schema[name].dataType.simpleString()
        return f"CAST({quoted(name) if folders else 'NULL'} AS {sql_type}) AS {quoted(name)}"

    columns = ", ".join(map(cast_column, schema.names))
    if not folders:
        return f"SELECT {columns} WHERE false"
    pattern = f"{files.escape_glob(root)}/{{{','.join(folders)}}}"
    return f"SELECT {columns} FROM {file_format}.{quoted(pattern)}"
