"""Apply carrier corrections, which update, insert or withdraw flight reports.

The most recently issued correction for a report takes precedence. The latest corrections, including
withdrawals, are stored in a separate table, so duplicate and out-of-order corrections are safe: a
late-arriving older correction never overwrites a newer one.

Tables that corrections are joined to are bucketed by ``record_id``. Only the corrections are
shuffled, regardless of their volume; reports are read and written bucket by bucket.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from latewing.functions.basics import ratio_or_null
from latewing.layers.bronze import bronze_table
from latewing.layers.flights import clean_flights
from latewing.layers.rates import delay_counts
from latewing.operators.ordered import last_per_key
from latewing.schema import LABEL, RECORD_ID, ROUTE
from latewing.sources.tables import BucketSpec, Table
from latewing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Sort order for a report's corrections; the last one takes precedence.
ISSUE_ORDER = ("issued_at", "correction_id")

_COUNTS = ("flights", "delayed")


@dataclass(frozen=True)
class MergeReport:
    """Counts of bronze rows changed by a merge."""

    replaced: int
    added: int
    withdrawn: int


def standing_corrections(corrections: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest correction for each report, breaking ties by highest ``correction_id``."""
    latest = last_per_key(corrections, [RECORD_ID], ISSUE_ORDER, *aggregates)
    return latest.fillna({"withdrawn": False})


def latest_corrections_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest correction for each corrected report."""
    return warehouse.bronze.table("standing_corrections")


def upsert_corrections(corrections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert corrections into the latest-corrections table and return its updated contents."""
    table = latest_corrections_table(warehouse)
    if table.exists():
        corrections = corrections.unionByName(table.read())
    return table.replace(standing_corrections(corrections))


def get_corrected_reports(latest_corrections: DataFrame) -> DataFrame:
    """Convert corrections to reports, dropping withdrawals and using issue time as report time."""
    active = latest_corrections.filter(~col("withdrawn")).drop("withdrawn")
    return active.withColumnRenamed("issued_at", "reported_at")


def store_by_id(table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a table with ``rows`` bucketed by ``record_id``, their only shuffle."""
    buckets = BucketSpec.by(table.spark, RECORD_ID)
    return table.replace(buckets.deal(rows), buckets=buckets)


def join_by_id(table: Table, other_df: DataFrame, how: str) -> DataFrame:
    """Join on ``record_id``, shuffling only ``other_df``. Bucket the table first if needed."""
    if not table.buckets():
        store_by_id(table, table.read())
    return table.read().join(
        table.buckets().deal(other_df).hint("shuffle_hash"), RECORD_ID, how
    )


def replace_rows(
    table: Table, changed_records: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Delete rows whose ``record_id`` is in ``changed_records`` and insert ``new_rows``."""
    unchanged = join_by_id(table, changed_records.select(RECORD_ID), "left_anti")
    buckets = table.buckets()
    merged = unchanged.unionByName(buckets.deal(new_rows), allowMissingColumns=True)
    return table.replace(merged, buckets=buckets)


def merge_corrections(corrections: DataFrame, warehouse: Warehouse) -> MergeReport:
    """Merge corrections into bronze, recording the ``correction_id`` on each changed row."""
    return merge_standing(upsert_corrections(corrections, warehouse), warehouse)


def merge_standing(latest_corrections: DataFrame, warehouse: Warehouse) -> MergeReport:
    """Apply the latest corrections to bronze, skipping the write if it is already up to date."""
    table = bronze_table(warehouse)
    report = _count_changes(table, latest_corrections)
    if report != MergeReport(0, 0, 0) or "correction_id" not in table.read().columns:
        replace_rows(
            table, latest_corrections, get_corrected_reports(latest_corrections)
        )
    logger.info("merged corrections into %s: %s", table, report)
    return report


def _count_changes(table: Table, latest: DataFrame) -> MergeReport:
    source = latest.select(RECORD_ID, "withdrawn", col("correction_id").alias("winner"))
    matched = join_by_id(table, source, "inner")
    applied_id = (
        col("correction_id") if "correction_id" in matched.columns else lit(None)
    )
    withdrawn = col("withdrawn")
    num_replaced, num_retained, num_deleted = matched.agg(
        count_if(~withdrawn & ~applied_id.eqNullSafe(col("winner"))),
        count_if(~withdrawn),
        count_if(withdrawn),
    ).first()
    return MergeReport(
        num_replaced, latest.filter(~withdrawn).count() - num_retained, num_deleted
    )


def route_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of per-route counts and delay rates before and after corrections."""
    return warehouse.gold.table("corrected_route_rates")


def counted_flights_table(warehouse: Warehouse) -> Table:
    """Return the table holding each flight's route and label as counted before corrections."""
    return warehouse.gold.table("counted_flights")


def store_route_counts(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store full route counts of uncorrected reports as the baseline for incremental updates."""
    counts = _count_by_route(
        store_by_id(
            counted_flights_table(warehouse), _select_countable_flights(reports)
        )
    )
    baseline = {
        f"{name}_{stage}": col(name)
        for stage in ("before", "after")
        for name in _COUNTS
    }
    return route_counts_table(warehouse).replace(
        _with_rates(counts.withColumns(baseline))
    )


def correct_route_counts(corrections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update route counts for reports whose latest correction has changed.

    Each report's previous contribution is subtracted and its new one added. The table metadata
    records the applied corrections version, so interrupted or repeated updates are idempotent.
    """
    table = route_counts_table(warehouse)
    latest = upsert_corrections(corrections, warehouse)
    checkpoint = table.notes().get("reflects")
    applied = (
        latest_corrections_table(warehouse).read(checkpoint)
        if checkpoint
        else latest.limit(0)
    )
    pending = latest.join(applied.select("correction_id"), "correction_id", "left_anti")
    newly_corrected_ids = pending.select(RECORD_ID).join(
        applied, RECORD_ID, "left_anti"
    )
    superseded = applied.join(pending.select(RECORD_ID), RECORD_ID, "left_semi")
    originals = join_by_id(
        counted_flights_table(warehouse), newly_corrected_ids, "left_semi"
    )

    def compute_deltas(flights: DataFrame, sign: int) -> DataFrame:
        signed_counts = ((col(name) * sign).alias(f"{name}_after") for name in _COUNTS)
        return _count_by_route(flights).select(*ROUTE, *signed_counts)

    deltas = compute_deltas(
        originals.unionByName(
            _select_countable_flights(get_corrected_reports(superseded))
        ),
        -1,
    ).union(
        compute_deltas(_select_countable_flights(get_corrected_reports(pending)), 1)
    )
    count_columns = (
        f"{name}_{stage}" for stage in ("before", "after") for name in _COUNTS
    )
    totals = (
        table.read()
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*ROUTE)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .filter(col("flights_before") + col("flights_after") > 0)
    )
    metadata = {"reflects": latest_corrections_table(warehouse).version()}
    return table.replace(_with_rates(totals), notes=metadata)


def _select_countable_flights(reports: DataFrame) -> DataFrame:
    return (
        clean_flights(reports)
        .dropna(subset=list(ROUTE))
        .select(RECORD_ID, *ROUTE, LABEL)
    )


def _count_by_route(flights: DataFrame) -> DataFrame:
    return flights.groupBy(*ROUTE).agg(*delay_counts())


def _with_rates(counts: DataFrame) -> DataFrame:
    columns: list[Column | str] = [*ROUTE]
    for stage in ("before", "after"):
        flights = f"flights_{stage}"
        delayed = f"delayed_{stage}"
        columns += [
            flights,
            delayed,
            ratio_or_null(delayed, flights).alias(f"rate_{stage}"),
        ]
    return counts.select(*columns)
