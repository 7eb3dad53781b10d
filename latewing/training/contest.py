"""Training job: fit and evaluate candidate models on one split, then promote the best version."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from latewing.evaluation.metrics import OUTCOMES, class_report
from latewing.evaluation.ranking import evaluate
from latewing.operators.split import TEST, TRAIN, stratified_split
from latewing.schema import FEATURE_COLUMNS, LABEL, RECORD_ID
from latewing.session import run_concurrently, materialize_parquet_chunks
from latewing.sources import files
from latewing.training.classifiers import (
    CANDIDATES,
    Classifier,
    ModelConfig,
    TrainingSet,
)
from latewing.training.encoder import Encoder
from latewing.training.model import DelayModel
from latewing.training.registry import (
    PRODUCTION,
    ModelRegistry,
    build_run_results,
    start_run,
)

logger = logging.getLogger(__name__)

NUM_INPUT_EXAMPLES = 3


@dataclass(frozen=True)
class Holdout:
    """Materialized labelled rows with a ``split`` column marking a stratified 20% test set."""

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Holdout:
        """Create a train/test split from rows that have a ``record_id`` and a label."""
        return cls(stratified_split(materialize_parquet_chunks(df), LABEL, RECORD_ID))

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(col("split") == TEST)


def evaluate_by_group(
    classifier: Classifier, features_df: DataFrame, group_col: str
) -> DataFrame:
    """Compute a classifier's metrics for each group of labelled rows."""
    predictions = classifier.predict(features_df).select(
        group_col,
        col(LABEL).alias("true_label"),
        "prediction",
        col("probability").alias("score"),
    )
    return evaluate(predictions, [group_col])


def evaluate_classifier(classifier: Classifier, features_df: DataFrame) -> Row | None:
    """Return a classifier's metrics on labelled rows, or ``None`` if there are no rows."""
    return evaluate_by_group(
        classifier, features_df.withColumn("rows", lit("all")), "rows"
    ).first()


def train_and_promote(
    gold: DataFrame,
    encoder: Encoder,
    registry: ModelRegistry,
    candidates: Sequence[ModelConfig] = CANDIDATES,
    job_id: str | None = None,
) -> DataFrame:
    """Fit, evaluate, log and register each candidate, promote the best, and return a run summary.

    Candidates are fitted concurrently. Rerunning with the same ``job_id``, e.g. after an
    interruption, skips runs that are already logged and never registers a run twice. The best
    version may come from an earlier job; the exported encoder map and class report always belong
    to the promoted version.
    """
    job_id = job_id or uuid.uuid4().hex
    run_configs = {
        f"{job_id}-{index}": config for index, config in enumerate(candidates, start=1)
    }
    if pending := sorted(set(run_configs) - set(registry.runs.batches())):
        holdout = Holdout.of(encoder.feature_matrix(gold))
        training_set = TrainingSet.of(holdout.train)

        def train_candidate(run_id: str) -> Row:
            run = start_run(run_configs[run_id], run_id)
            classifier = training_set.fit(run_configs[run_id])
            return _evaluate_and_log_run(
                run, DelayModel(classifier, encoder), holdout.test, registry
            )

        _log_class_distribution(
            training_set, run_concurrently(registry.spark, train_candidate, pending)[0]
        )
    for run_id in run_configs:
        registry.register(run_id)
    registry.promote()
    _publish_best_model(registry)
    return (
        registry.version_runs()
        .filter(col("run_id").isin(*run_configs))
        .select(
            "run_name",
            "model_version",
            "train_size",
            "test_size",
            *(f"outcomes.{name}" for name in OUTCOMES),
            *(
                f"metrics.{name}"
                for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
            ),
            "stage",
        )
    )


def _log_class_distribution(training_set: TrainingSet, test_metrics: Row) -> None:
    counts = Counter(training_set.class_sizes) + Counter(
        {0: test_metrics.negatives, 1: test_metrics.positives}
    )
    fractions = {label: count / counts.total() for label, count in counts.most_common()}
    logger.info("gold has %d rows, by class: %s", counts.total(), fractions)


def _evaluate_and_log_run(
    run: dict[str, Any], model: DelayModel, test_df: DataFrame, registry: ModelRegistry
) -> Row:
    test_metrics = evaluate_classifier(model.classifier, test_df)
    results = build_run_results(model.classifier.train_size, test_metrics)
    model_folder = registry.save_model(model)
    examples = (
        test_df.orderBy(RECORD_ID).select(*FEATURE_COLUMNS).take(NUM_INPUT_EXAMPLES)
    )
    examples_path = registry.database.path(f"{model_folder}/input_example.json")
    files.write_json(registry.spark, examples_path, [row.asDict() for row in examples])
    registry.log_runs([run | results | {"model_folder": model_folder}])
    logger.info("run %s, %s: %s", run["run_id"], run["run_name"], results)
    return test_metrics


def _publish_best_model(registry: ModelRegistry) -> None:
    encoder = Encoder.load(registry.spark, registry.folder())
    encoder.export_map(registry.database.path("encoder_map.json"))
    production_run = registry.version_runs().filter(col("stage") == PRODUCTION)
    report = class_report(
        production_run.select("model_version", "outcomes.*"), ["model_version"]
    )
    registry.database.table("class_report").replace(report)
