"""Model monitoring and champion/challenger retraining on new data releases."""

from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when, zeroifnull

from latewing.evaluation.ranking import evaluate
from latewing.layers.bronze import ingest_bronze
from latewing.layers.flights import clean_flights, filter_gold_eligible
from latewing.layers.rates import delay_counts
from latewing.plans.stages import Stage, run_stages
from latewing.schema import CODE_COLUMNS, FEATURE_COLUMNS, LABEL, RECORD_ID
from latewing.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    run_concurrently,
    spread,
    unless_set,
    materialize_parquet,
)
from latewing.sources import files
from latewing.sources.tables import Table
from latewing.sources.warehouse import Warehouse
from latewing.training.classifiers import Forest, ModelConfig
from latewing.training.contest import evaluate_classifier
from latewing.training.encoder import DurationUnit, Encoder
from latewing.training.model import DelayModel
from latewing.training.registry import (
    PRODUCTION,
    ModelRegistry,
    build_run_results,
    start_run,
)

_MONTHS = list(range(1, 13))


def releases_table(warehouse: Warehouse) -> Table:
    """Return the bronze table of newly released reports, stored alongside the historical table."""
    return warehouse.bronze.table("released_flights")


def ingest_releases(landing: str, warehouse: Warehouse) -> DataFrame:
    """Ingest the CSV files under ``landing`` and return the stored reports."""
    ingest_bronze(landing, warehouse, table=releases_table(warehouse))
    return releases_table(warehouse).read()


def predictions_table(warehouse: Warehouse) -> Table:
    """Return the table of each new flight's features, label, probability and model version."""
    return warehouse.serving.table("release_predictions")


def score_releases(flights: DataFrame, version: int, warehouse: Warehouse) -> DataFrame:
    """Score labelled flights with a saved model version, and return the stored predictions.

    The model uses its own saved encodings and delay rates, so new labels cannot leak into the
    predictions. A model whose training data lacked one of the classes produces no probabilities.
    """
    model = ModelRegistry(warehouse).load(version)
    gold = spread(
        filter_gold_eligible(flights).select(*Encoder.FLIGHT_COLUMNS), RECORD_ID
    )
    encoded = model.encoder.encode_flights(model.encoder.flag_unseen(gold))
    scored = model.classifier.predict_if_informed(encoded)
    output_columns = ("unseen_code", "unseen_route", LABEL, "probability", "prediction")
    predictions = scored.select(
        RECORD_ID, *CODE_COLUMNS, *FEATURE_COLUMNS, *output_columns
    )
    predictions = predictions.withColumn("model_version", lit(version))
    with unless_set(warehouse.spark, SHUFFLE_CLEANUP_SETTINGS):
        return predictions_table(warehouse).replace(predictions)


def compute_monthly_metrics(predictions: DataFrame) -> DataFrame:
    """Compute monthly model metrics and unseen code/route counts. Invalid months share one row."""
    with_month = predictions.withColumn("month", _calendar_month())
    counts = with_month.groupBy("month").agg(
        *delay_counts(),
        count_if("unseen_code").alias("unseen_codes"),
        count_if("unseen_route").alias("unseen_routes"),
        avg("probability").alias("mean_probability"),
    )
    scored = with_month.dropna(subset="probability").select(
        "month", LABEL, "prediction", "probability"
    )
    metrics = evaluate(
        scored.toDF("of_month", "true_label", "prediction", "score"), ["of_month"]
    )
    return counts.join(
        metrics, col("month").eqNullSafe(col("of_month")), "left"
    ).select(
        *counts.drop("mean_probability").columns,
        "tp",
        "fp",
        "mean_probability",
        "roc_auc",
    )


def retrain_on_releases(
    history: DataFrame,
    landing: str,
    warehouse: Warehouse,
    recipe: ModelConfig = Forest(),
) -> DataFrame:
    """Train a challenger on ``history`` and the releases, and compare it to the Production model.

    ``history`` holds labelled flights; if there is no Production version yet, a model trained on
    those alone is promoted first. The latest month of the releases is held out from training and
    used to test both models. The challenger is promoted only if its ROC AUC is strictly higher. An
    interrupted job resumes at the incomplete stage. Returns each version with its first evaluation.
    """
    spark = warehouse.spark
    registry = ModelRegistry(warehouse)
    results = warehouse.models.table("retraining_results")
    challenger_run_id = f"releases-{files.fingerprint(spark, landing)}"

    @cache
    def load_new_flights() -> tuple[DataFrame, int | None]:
        """Return the new flights, materialized to parse numbers only once, and their last month."""
        reports = releases_table(warehouse).read()
        flights = materialize_parquet(
            clean_flights(reports).select(*Encoder.FLIGHT_COLUMNS)
        )
        return (
            flights,
            filter_gold_eligible(flights).agg(F.max(_calendar_month())).first()[0],
        )

    def get_champion() -> Row | None:
        return registry.versions().filter(col("stage") == PRODUCTION).first()

    def fit(run_id: str, flights: DataFrame) -> int:
        model = DelayModel.fit(recipe, flights, DurationUnit.CLOCK, allow_empty=True)
        return registry.register(run_id, registry.save_model(model))

    def ensure_champion(_: str) -> None:
        if get_champion() is None:
            registry.put_in_production(fit("history", history))

    def ingest(_: str) -> None:
        ingest_releases(landing, warehouse)

    def fit_challenger(_: str) -> None:
        flights, test_month = load_new_flights()
        train_flights = flights.filter(col("month") < test_month)
        fit(
            challenger_run_id,
            history.select(*Encoder.FLIGHT_COLUMNS).unionByName(train_flights),
        )

    def compare_and_promote(_: str) -> None:
        flights, test_month = load_new_flights()
        test = spread(
            filter_gold_eligible(flights).filter(col("month") == test_month), RECORD_ID
        )
        run_ids = get_champion().run_id, challenger_run_id
        runs = run_concurrently(
            spark, lambda run_id: _evaluate_run(run_id, recipe, test, registry), run_ids
        )
        for run in runs:
            registry.log_runs([run])
        old_auc, new_auc = (run.get("metrics", {}).get("roc_auc") for run in runs)
        if old_auc is not None and new_auc is not None and new_auc > old_auc:
            registry.put_in_production(registry.register(challenger_run_id))
        results.replace(_summarize_versions(registry, test_month))

    run_stages(
        [
            Stage("incumbent", warehouse.models, ensure_champion),
            Stage("releases", warehouse.bronze, ingest, challenger_run_id),
            Stage("challenger", warehouse.models, fit_challenger),
            Stage("comparison", warehouse.models, compare_and_promote),
        ]
    )
    return results.read()


def _evaluate_run(
    run_id: str, recipe: ModelConfig, test: DataFrame, registry: ModelRegistry
) -> dict[str, Any]:
    """Load and evaluate a run's registered model version, and return its run log entry."""
    model = registry.load(registry.register(run_id))
    evaluation = evaluate_classifier(
        model.classifier, model.encoder.encode_flights(test)
    )
    run = start_run(recipe, run_id) | build_run_results(
        model.classifier.train_size, evaluation
    )
    if evaluation and not model.classifier.is_informed:
        run["metrics"]["roc_auc"] = None
    return run


def _summarize_versions(registry: ModelRegistry, test_month: int | None) -> DataFrame:
    return registry.version_runs().select(
        "model_version",
        lit(test_month).cast("int").alias("test_month"),
        "train_size",
        "test_size",
        zeroifnull(col("outcomes.tp") + col("outcomes.fn")).alias("test_delayed"),
        "metrics.roc_auc",
        "stage",
    )


def _calendar_month() -> Column:
    return when(col("month").isin(_MONTHS), col("month").cast("int"))
