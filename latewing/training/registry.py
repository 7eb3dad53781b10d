"""Training run log and model registry, stored as warehouse tables.

The run log is append-only. The registry is overwritten atomically, so an interrupted job leaves
either the old stages or the new ones. Only one job at a time may register or promote versions.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    when,
)

from latewing.evaluation.metrics import OUTCOMES
from latewing.functions.basics import nan_to_null
from latewing.operators.lookup import Lookup
from latewing.operators.ordered import with_row_numbers
from latewing.schema import FEATURE_COLUMNS
from latewing.session import create_local_df
from latewing.sources.warehouse import Warehouse, preview
from latewing.training.classifiers import ModelConfig
from latewing.training.model import DelayModel

logger = logging.getLogger(__name__)

DEFAULT_MODEL_NAME = "arrival_delay"

# Model version stages: newly registered, currently serving, and superseded.
UNSTAGED = "None"
PRODUCTION = "Production"
ARCHIVED = "Archived"

METRICS = ("accuracy", "f1", "roc_auc", "precision", "recall")
MAX_LOGGED_PROMOTIONS = 1000

RUN_SCHEMA = """
    run_id string, run_name string, started_at timestamp_ntz,
    params struct<model_type string, n_estimators int, max_depth int, class_weight string,
                  learning_rate double, fold int>,
    train_size bigint, test_size bigint, features array<string>,
    metrics struct<accuracy double, f1 double, roc_auc double, precision double, recall double>,
    outcomes struct<tp bigint, fp bigint, fn bigint, tn bigint>, model_folder string
"""
VERSION_SCHEMA = """
    model_name string, model_version bigint, run_id string, stage string, created_at timestamp_ntz,
    saved_in string
"""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, to match the ``timestamp_ntz`` columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def start_run(
    config: ModelConfig, run_id: str | None = None, **extra_params: Any
) -> dict[str, Any]:
    """Create the log record for a run starting now. Results are added later."""
    return {
        "run_id": run_id or uuid.uuid4().hex,
        "run_name": config.name,
        "started_at": utc_now(),
        "params": config.params() | extra_params,
        "features": list(FEATURE_COLUMNS),
    }


def build_run_results(train_size: int, eval_row: Row | None) -> dict[str, Any]:
    """Build a run record's result fields from its ``evaluation.ranking.evaluate`` row, if any."""
    if eval_row is None:
        return {"train_size": train_size, "test_size": 0}
    return {
        "train_size": train_size,
        "test_size": eval_row.examples,
        "metrics": {name: eval_row[name] for name in METRICS},
        "outcomes": {name: eval_row[name] for name in OUTCOMES},
    }


def logged_roc_auc() -> Column:
    """Return a run's ROC AUC for ranking, treating null and NaN as 0."""
    return coalesce(nan_to_null(col("metrics.roc_auc")), lit(0.0))


def build_leaderboard(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Rank all runs by ROC AUC, overall and per run name. Ties go to the earlier run."""
    version_counts = versions.groupBy("run_id").agg(
        count("*").alias("registered_versions")
    )
    entries = runs.join(version_counts, "run_id", "left").select(
        "run_id",
        "run_name",
        "params.n_estimators",
        "params.max_depth",
        array_size("features").alias("feature_count"),
        logged_roc_auc().alias("roc_auc"),
        "started_at",
        "registered_versions",
    )
    sort_keys = (desc("roc_auc"), "started_at", "run_id")
    ranked = with_row_numbers(Lookup.build(entries), [], sort_keys, "overall_rank")
    ranked = with_row_numbers(ranked, ["run_name"], sort_keys, "name_rank")
    return ranked.table.select(
        *entries.drop("started_at", "registered_versions").columns,
        col("overall_rank").cast("int"),
        col("name_rank").cast("int"),
        coalesce("registered_versions", lit(0)).alias("registered_versions"),
    )


def assign_stages(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign Production to each model's all-time best version and archive the one it replaces.

    Ties on ROC AUC go to the lowest version. Adds ``roc_auc`` and ``previous_stage`` columns.
    """
    auc_by_run = runs.select("run_id", logged_roc_auc().alias("roc_auc"))
    scored = (
        versions.drop("roc_auc")
        .join(auc_by_run, "run_id", "left")
        .fillna({"roc_auc": 0.0})
    )
    best_version = min_by("model_version", struct(-col("roc_auc"), "model_version"))
    return (
        scored.join(
            scored.groupBy("model_name").agg(best_version.alias("winner")), "model_name"
        )
        .withColumn("previous_stage", col("stage"))
        .withColumn("stage", _stage_after_promotion(col("winner")))
        .drop("winner")
    )


def _stage_after_promotion(promoted_version: Column) -> Column:
    return (
        when(col("model_version") == promoted_version, PRODUCTION)
        .when(col("stage") == PRODUCTION, ARCHIVED)
        .otherwise(col("stage"))
    )


class ModelRegistry:
    """Registry of a warehouse's runs, versions and saved models, scoped to one model name."""

    def __init__(
        self, warehouse: Warehouse, model_name: str = DEFAULT_MODEL_NAME
    ) -> None:
        self.spark = warehouse.spark
        self.database = warehouse.models
        self.model_name = model_name
        self.runs = self.database.batch_table("runs", RUN_SCHEMA)
        self._versions = self.database.table("versions")

    def log_runs(self, records: Sequence[Mapping[str, Any]]) -> None:
        """Append runs to the log, skipping the batch if its first run is already logged."""
        self.runs.append(
            create_local_df(self.spark, records, RUN_SCHEMA), records[0]["run_id"]
        )

    def import_runs(self, runs: DataFrame, batch_id: str) -> None:
        """Append externally logged runs, skipping the batch if ``batch_id`` already exists."""
        empty_df = create_local_df(self.spark, [], RUN_SCHEMA)
        self.runs.append(empty_df.unionByName(runs, allowMissingColumns=True), batch_id)

    def save_model(self, model: DelayModel) -> str:
        """Save a model to a new folder and return its ``model_folder`` for the run log."""
        model_folder = f"saved/{uuid.uuid4().hex}"
        model.save(self.database.path(model_folder))
        return model_folder

    def register(self, run_id: str, model_folder: str | None = None) -> int:
        """Return a run's model version, registering it as the next version if it has none.

        Pass ``model_folder`` if the run will not be logged until after evaluation.
        """
        run_version = when(col("run_id") == run_id, col("model_version"))
        existing, latest = (
            self.versions().agg(F.min(run_version), F.max("model_version")).first()
        )
        if existing is not None:
            return existing
        record = {
            "model_name": self.model_name,
            "model_version": (latest or 0) + 1,
            "run_id": run_id,
            "stage": UNSTAGED,
            "created_at": utc_now(),
            "saved_in": model_folder,
        }
        new_df = create_local_df(self.spark, [record], VERSION_SCHEMA)
        self._versions.replace(
            self._all_versions().unionByName(new_df, allowMissingColumns=True)
        )
        return record["model_version"]

    def add(self, config: ModelConfig, model: DelayModel) -> int:
        """Save, log and register a model that was fitted without a test set; return its version."""
        run = start_run(config) | build_run_results(model.classifier.train_size, None)
        self.log_runs([run | {"model_folder": self.save_model(model)}])
        return self.register(run["run_id"])

    def promote(
        self, versions: DataFrame | None = None, runs: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``assign_stages`` to all models, then write and return the updated versions.

        Uses the registry's own versions and runs by default. Passing ``versions`` replaces the
        stored ones.
        """
        versions = self._all_versions() if versions is None else versions
        runs = self.runs.read() if runs is None else runs
        staged = self._versions.replace(assign_stages(versions, runs))
        promoted = staged.filter(col("stage") == PRODUCTION)
        log_rows = preview(promoted.orderBy("model_name"), MAX_LOGGED_PROMOTIONS)
        for row in log_rows:
            message = "%s version %d is in Production, with ROC area %.4f"
            logger.info(message, row.model_name, row.model_version, row.roc_auc)
        total = (
            len(log_rows) if len(log_rows) < MAX_LOGGED_PROMOTIONS else promoted.count()
        )
        logger.info(
            "%d of %d models named; all are in %s", len(log_rows), total, self._versions
        )
        return staged

    def put_in_production(self, version: int) -> None:
        """Promote the given version and archive the one it replaces, in a single write."""
        is_target = col("model_name") == self.model_name
        stage = when(is_target, _stage_after_promotion(lit(version))).otherwise(
            col("stage")
        )
        self._versions.replace(self._all_versions().withColumn("stage", stage))

    def versions(self) -> DataFrame:
        """Return the registered versions of this model."""
        return self._all_versions().filter(col("model_name") == self.model_name)

    def version_runs(self) -> DataFrame:
        """Return the logged run for each version, with its ``model_version`` and ``stage``."""
        versions = self.versions().select("run_id", "model_version", "stage")
        return self.runs.read().join(versions, "run_id")

    def folder(self, version: int | None = None) -> str:
        """Where a version is saved; by default the one in Production."""
        predicate = (
            col("model_version") == version if version else col("stage") == PRODUCTION
        )
        matches = (
            self.versions().filter(predicate).join(self.runs.read(), "run_id", "left")
        )
        row = matches.select(
            coalesce("saved_in", "model_folder").alias("model_folder")
        ).first()
        if row is None:
            raise LookupError(
                f"{self.model_name} has no version {version or 'in Production'}"
            )
        return self.database.path(row.model_folder)

    def load(self, version: int | None = None) -> DelayModel:
        """Load a version from storage; by default the one in Production."""
        return DelayModel.load(self.spark, self.folder(version))

    def _all_versions(self) -> DataFrame:
        empty_df = create_local_df(self.spark, [], VERSION_SCHEMA)
        if not self._versions.exists():
            return empty_df
        return self._versions.read().unionByName(empty_df, allowMissingColumns=True)
