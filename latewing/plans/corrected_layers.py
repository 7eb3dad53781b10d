"""Propagate carrier corrections through the stored layers and record the changes to gold."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, count, struct, xxhash64

from latewing.functions.basics import any_of, first_matching_rule
from latewing.layers import corrections
from latewing.layers.bronze import bronze_table
from latewing.layers.gold import gold_table, write_gold
from latewing.layers.silver import build_silver, silver_table
from latewing.plans.stages import Stage, run_stages
from latewing.schema import GOLD_COLUMNS, LABEL, RATE_FEATURES, RECORD_ID
from latewing.sources import files
from latewing.sources.tables import Table
from latewing.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def gold_changes_table(warehouse: Warehouse) -> Table:
    """Return the table recording how the latest corrections changed each gold flight."""
    return warehouse.gold.table("feature_changes")


def rebuild_layers(reports: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild all three layers from ``reports``, bucketing bronze and silver for corrections."""
    bronze = corrections.store_by_id(bronze_table(warehouse), reports)
    buckets = bronze_table(warehouse).buckets()
    write_gold(
        silver_table(warehouse).replace(build_silver(bronze), buckets=buckets),
        warehouse,
    )


def correct_layers(new_corrections: DataFrame, warehouse: Warehouse) -> list[str]:
    """Apply corrections to bronze, silver and gold, and return the names of the stages that ran.

    Only corrected reports are cleaned again. Gold is fully rewritten because a correction also
    changes the delay rates of other flights. An interrupted job resumes at the first incomplete
    layer, and reapplying the same corrections is a no-op.
    """
    spark = warehouse.spark
    gold = gold_table(warehouse)
    silver = silver_table(warehouse)
    active_corrections = corrections.upsert_corrections(new_corrections, warehouse)
    digest = active_corrections.agg(
        count("*"), bit_xor(xxhash64("correction_id"))
    ).first()
    baseline_path = warehouse.gold.path("progress/version_before_corrections")

    def save_baseline_version(_: str) -> None:
        files.write_text(spark, baseline_path, gold.version())

    def correct_bronze(_: str) -> None:
        corrections.merge_standing(active_corrections, warehouse)

    def correct_silver(_: str) -> None:
        corrected_rows = build_silver(
            corrections.get_corrected_reports(active_corrections)
        )
        corrections.replace_rows(silver, active_corrections, corrected_rows)

    def correct_gold(_: str) -> None:
        write_gold(silver.read(), warehouse)

    def write_changes(_: str) -> None:
        old_gold = gold.read(files.read_text(spark, baseline_path))
        changes = gold_changes_table(warehouse).replace(
            compare_gold(old_gold, gold.read())
        )
        logger.info(
            "gold rows by change: %s", dict(changes.groupBy("change").count().collect())
        )

    return run_stages(
        [
            Stage(
                "baseline", warehouse.gold, save_baseline_version, repr(tuple(digest))
            ),
            Stage("corrected_bronze", warehouse.bronze, correct_bronze),
            Stage("corrected_silver", warehouse.silver, correct_silver),
            Stage("corrected_gold", warehouse.gold, correct_gold),
            Stage("changes", warehouse.gold, write_changes),
        ]
    )


def compare_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two gold snapshots, returning each flight's ``change``, old label and latest values."""

    def pack_columns(gold: DataFrame, name: str) -> DataFrame:
        return gold.select(RECORD_ID, struct(*GOLD_COLUMNS).alias(name))

    def differs(name: str) -> Column:
        return ~col("old")[name].eqNullSafe(col("new")[name])

    change_rules = {
        "added": col("old").isNull(),
        "removed": col("new").isNull(),
        "restated": any_of(
            differs(name) for name in GOLD_COLUMNS if name not in RATE_FEATURES
        ),
        "rerated": any_of(map(differs, RATE_FEATURES)),
    }
    return (
        pack_columns(old, "old")
        .join(pack_columns(new, "new"), RECORD_ID, "full")
        .select(
            RECORD_ID,
            first_matching_rule(change_rules, "unchanged").alias("change"),
            col("old")[LABEL].alias("was_delayed"),
            *(coalesce("new", "old")[name].alias(name) for name in GOLD_COLUMNS),
        )
    )
