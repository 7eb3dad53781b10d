"""End-to-end pipelines as queries over a directory of input tables. Each uses a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession

from latewing.layers.flights import clean_flights
from latewing.layers.gold import gold_table
from latewing.plans import corrected_layers, publication, refresh, releases
from latewing.schema import GOLD_COLUMNS
from latewing.sources.datasets import land_releases, read_table, table_path
from latewing.sources.warehouse import Warehouse
from latewing.training.classifiers import Forest
from latewing.training.encoder import DurationUnit
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable refresh on the CSV releases and return gold's 13 published columns."""
    warehouse = Warehouse.fresh(spark)
    refresh.refresh_layers(land_releases(spark, data_dir), warehouse)
    return gold_table(warehouse).read().select(*GOLD_COLUMNS)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from CSV releases to scored requests, and summarize stage outputs.

    The ``production`` row also includes the test ROC AUC of the model used for scoring.
    """
    warehouse = Warehouse.fresh(spark)
    refresh.refresh_all(
        land_releases(spark, data_dir),
        table_path(data_dir, "trip_requests"),
        table_path(data_dir, "form_airlines"),
        warehouse,
    )
    return refresh.summarize_outputs(warehouse)


def corrections_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to all stored layers and return the change to each flight's gold row.

    A flight with no correction is still 'rerated' if its route or airline delay rate changed.
    """
    warehouse = Warehouse.fresh(spark)
    corrected_layers.rebuild_layers(
        read_table(spark, data_dir, "raw_flights"), warehouse
    )
    corrected_layers.correct_layers(
        read_table(spark, data_dir, "flight_corrections"), warehouse
    )
    return corrected_layers.gold_changes_table(warehouse).read()


def catalog_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish eight tables covering every table type, and return their catalog names and counts."""
    input_names = ("raw_flights", "flight_corrections", "model_runs")
    inputs = (read_table(spark, data_dir, name) for name in input_names)
    catalog_names = publication.populate_warehouse(*inputs, Warehouse.fresh(spark))
    return publication.count_catalog_rows(spark, catalog_names)


def release_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a random forest trained on historical flights against the new releases.

    Returns monthly performance metrics and counts of flights with unseen codes or routes.
    """
    warehouse = Warehouse.fresh(spark)
    history = clean_flights(read_table(spark, data_dir, "raw_flights"))
    model = DelayModel.fit(Forest(), history, DurationUnit.CLOCK, allow_empty=True)
    version = ModelRegistry(warehouse).add(Forest(), model)
    new_flights = clean_flights(
        releases.ingest_releases(land_releases(spark, data_dir), warehouse)
    )
    return releases.compute_monthly_metrics(
        releases.score_releases(new_flights, version, warehouse)
    )


def release_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the new releases and return the old and new models' test results and stages."""
    history = clean_flights(read_table(spark, data_dir, "raw_flights"))
    landing = land_releases(spark, data_dir)
    return releases.retrain_on_releases(history, landing, Warehouse.fresh(spark))
