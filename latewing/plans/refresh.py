"""The full pipeline: landing files to bronze, silver and gold, then train, promote and score."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from latewing.layers.bronze import bronze_table, ingest_bronze
from latewing.layers.gold import gold_table, service_counts_table, write_gold
from latewing.layers.rates import overall_delay_rate
from latewing.layers.silver import silver_table, write_silver
from latewing.operators.lookup import Lookup
from latewing.plans.stages import Stage, run_stages
from latewing.serving.answers import answers_table, score_requests
from latewing.sources import files
from latewing.sources.warehouse import Warehouse, row_counts
from latewing.training.classifiers import CANDIDATES, ModelConfig
from latewing.training.contest import train_and_promote
from latewing.training.encoder import DurationUnit, Encoder
from latewing.training.registry import PRODUCTION, ModelRegistry

logger = logging.getLogger(__name__)

LAYER_STAGES = ("bronze", "silver", "gold")
ALL_STAGES = (*LAYER_STAGES, "train", "score")


@dataclass(frozen=True)
class LayersReport:
    """Summary of a refresh: the stages executed, row counts per layer and overall delay rate."""

    ran: list[str]
    rows: dict[str, int]
    delay_rate: float | None


def refresh_layers(
    landing: str, warehouse: Warehouse, schema: str | None = None
) -> LayersReport:
    """Refresh bronze, silver and gold from the CSV files under ``landing``.

    An interrupted job resumes at the first incomplete layer. If the landing files have changed,
    all layers are overwritten.
    """
    executed_stages = run_stages(_build_layer_stages(landing, warehouse, schema))
    layers = _read_layers(warehouse)
    layer_counts = dict(row_counts(layers).collect())
    report = LayersReport(
        executed_stages, layer_counts, overall_delay_rate(layers["gold"])
    )
    logger.info(
        "rows per layer: %s; overall delay rate: %s", report.rows, report.delay_rate
    )
    return report


def refresh_all(
    landing: str,
    requests: str,
    airlines: str,
    warehouse: Warehouse,
    only: str | None = None,
    schema: str | None = None,
    candidates: Sequence[ModelConfig] = CANDIDATES,
) -> list[str]:
    """Refresh the layers, train and promote a model, and use it to score the requests.

    ``requests`` and ``airlines`` are the Parquet paths of the request log and the form's airline
    options. Completed stages are skipped, so new requests alone do not trigger retraining;
    ``only`` runs a single named stage. Returns the names of the stages that ran.
    """
    spark = warehouse.spark
    registry = ModelRegistry(warehouse)

    def train(job_id: str) -> None:
        counts = Lookup.of_stored(service_counts_table(warehouse).read())
        encoder = Encoder.from_counts(counts, DurationUnit.MINUTES)
        train_and_promote(
            gold_table(warehouse).read(), encoder, registry, candidates, job_id
        )

    def score(_: str) -> None:
        requests_df = spark.read.parquet(requests)
        airlines_df = spark.read.parquet(airlines)
        score_requests(requests_df, airlines_df, registry.load(), warehouse)

    stages = [
        *_build_layer_stages(landing, warehouse, schema),
        Stage("train", warehouse.models, train, repr(tuple(candidates))),
        Stage(
            "score",
            warehouse.serving,
            score,
            files.fingerprint(spark, requests, airlines),
        ),
    ]
    return run_stages(stages, only)


def summarize_outputs(warehouse: Warehouse) -> DataFrame:
    """How many rows each stage has stored, with the test ROC area of the model in Production."""
    versions = ModelRegistry(warehouse).version_runs()
    production = versions.filter(col("stage") == PRODUCTION)
    responses = answers_table(warehouse).read()
    counts = row_counts(
        {
            **_read_layers(warehouse),
            "versions": versions,
            "scored": responses.filter(col("probability").isNotNull()),
            "rejected": responses.filter(col("error").isNotNull()),
        }
    ).toDF("stage_output", "row_count")
    model_stats = production.agg(
        F.max("train_size").alias("train"),
        F.max("test_size").alias("test"),
        count("*").alias("production"),
        F.max("metrics.roc_auc").alias("roc_auc"),
    ).unpivot("roc_auc", None, "stage_output", "row_count")
    roc_auc = when(col("stage_output") == "production", col("roc_auc"))
    return counts.unionByName(
        model_stats.withColumn("roc_auc", roc_auc), allowMissingColumns=True
    )


def _read_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = (bronze_table(warehouse), silver_table(warehouse), gold_table(warehouse))
    return {stage: table.read() for stage, table in zip(LAYER_STAGES, tables)}


def _build_layer_stages(
    landing: str, warehouse: Warehouse, schema: str | None
) -> list[Stage]:
    def refresh_bronze(_: str) -> None:
        ingest_bronze(landing, warehouse, schema)

    def refresh_silver(_: str) -> None:
        write_silver(bronze_table(warehouse).read(), warehouse)

    def refresh_gold(_: str) -> None:
        write_gold(silver_table(warehouse).read(), warehouse)

    input_fingerprint = f"{files.fingerprint(warehouse.spark, landing)}/{schema}"
    return [
        Stage("bronze", warehouse.bronze, refresh_bronze, input_fingerprint),
        Stage("silver", warehouse.silver, refresh_silver),
        Stage("gold", warehouse.gold, refresh_gold),
    ]
