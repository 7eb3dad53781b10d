"""Version history of flight reports with validity intervals (SCD Type 2).

The original report is always first, regardless of its timestamp, followed by corrections in issue
order. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A version
that is superseded immediately is retained with an empty interval.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from latewing.functions.basics import first_matching_rule
from latewing.layers.corrections import replace_rows, join_by_id, store_by_id
from latewing.operators.lookup import Lookup
from latewing.operators.ordered import with_running_totals
from latewing.schema import RECORD_ID, REPORT_COLUMNS
from latewing.session import materialize_parquet
from latewing.sources.tables import Table
from latewing.sources.warehouse import Warehouse

# A version's source columns, excluding those derived from its position in the history.
_VERSION_COLUMNS = (
    RECORD_ID,
    "correction_id",
    "stated_at",
    "withdrawn",
    *REPORT_COLUMNS,
)


def history_table(warehouse: Warehouse) -> Table:
    """Return the history table, which has one row per report version."""
    return warehouse.bronze.table("report_history")


def initialize_history(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the history with ``reports`` as the first version of each record."""
    originals = reports.withColumnRenamed("reported_at", "stated_at").withColumns(
        {"correction_id": lit(None).cast("bigint"), "withdrawn": lit(False)}
    )
    scd_columns = {
        "version_no": lit(1),
        "change": lit("added"),
        "valid_from": col("stated_at"),
        "valid_to": lit(None).cast(originals.schema["stated_at"].dataType),
    }
    return store_by_id(
        history_table(warehouse),
        originals.select(*_VERSION_COLUMNS).withColumns(scd_columns),
    )


def add_corrections(corrections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge corrections into the history and return it, handling late arrivals and duplicates.

    Only the affected records are resequenced.
    """
    table = history_table(warehouse)
    affected_ids = corrections.select(RECORD_ID).distinct()
    existing = join_by_id(table, affected_ids, "left_semi").select(*_VERSION_COLUMNS)
    incoming = corrections.withColumnRenamed("issued_at", "stated_at").fillna(
        {"withdrawn": False}
    )
    versions = existing.unionByName(incoming.select(*_VERSION_COLUMNS))
    deduplicated = materialize_parquet(
        versions.dropDuplicates([RECORD_ID, "correction_id"])
    )
    return replace_rows(table, affected_ids, _sequence_versions(deduplicated))


def bronze_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the reports as of ``timestamp``, a naive datetime in UTC."""
    as_of = lit(timestamp.isoformat()).cast("timestamp_ntz")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_effective = (valid_from <= as_of) & (valid_to.isNull() | (as_of < valid_to))
    reports = history_table(warehouse).read().filter(is_effective & ~col("withdrawn"))
    reported_at = col("stated_at").alias("reported_at")
    return reports.select(RECORD_ID, "correction_id", *REPORT_COLUMNS, reported_at)


def _sequence_versions(versions: DataFrame) -> DataFrame:
    """Assign version numbers, validity intervals and change types within each record.

    The number of versions per record is unbounded, so versions are numbered in slices and adjacent
    versions are found with self-joins on the version number instead of a window function.
    """
    version_no = col("version_no")
    is_correction = col("correction_id").isNotNull()
    sort_keys = (is_correction, "stated_at", "correction_id")
    original_times = versions.filter(~is_correction).select(
        RECORD_ID, col("stated_at").alias("earliest")
    )
    numbered = materialize_parquet(
        Lookup.of_stored(original_times)
        .attach(
            with_running_totals(
                versions, [RECORD_ID], sort_keys, {"version_no": lit(1)}
            ),
            [RECORD_ID],
        )
        .withColumn("valid_from", greatest("earliest", "stated_at"))
        .select(*_VERSION_COLUMNS, version_no.cast("int"), "valid_from")
    )
    join_keys = [RECORD_ID, "version_no"]
    following = numbered.select(RECORD_ID, version_no - 1, "valid_from").toDF(
        *join_keys, "valid_to"
    )
    preceding = numbered.select(RECORD_ID, version_no + 1, "withdrawn").toDF(
        *join_keys, "was_withdrawn"
    )
    change_rules = {
        "withdrawn": col("withdrawn"),
        "added": version_no == 1,
        "revived": col("was_withdrawn"),
    }
    return (
        numbered.join(following, join_keys, "left")
        .join(preceding.filter("was_withdrawn"), join_keys, "left")
        .withColumn("change", first_matching_rule(change_rules, "replaced"))
        .drop("was_withdrawn")
    )
