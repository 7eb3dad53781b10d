"""Feature engineering, training and model registry queries over a directory of input tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latewing.layers.flights import clean_flights, filter_gold_eligible
from latewing.operators import split
from latewing.schema import LABEL, RECORD_ID, SCHEDULE_COLUMNS
from latewing.session import spread
from latewing.sources.datasets import read_table
from latewing.sources.warehouse import Warehouse
from latewing.training import classifiers, contest, experiments, honest_rates
from latewing.training.classifiers import LIGHT_FOREST, Boosting, Forest, ModelConfig
from latewing.training.contest import Holdout
from latewing.training.encoder import DurationUnit, Encoder, read_encoder_map
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry, build_leaderboard


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and balanced class weight of on-time and delayed gold flights."""
    return classifiers.class_balance(filter_gold_eligible(_flights(spark, data_dir)))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal code of each airline, origin and destination in gold.

    Each column is indexed independently, from 0, in code point order.
    """
    return Encoder.fit(_flights(spark, data_dir)).codes.table


def encoder_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the encoder map (three category lists and the feature order) and read it back.

    The map lets a client outside Spark encode requests the same way as the training data.
    """
    path = Warehouse.fresh(spark).models.path("encoder_map.json")
    Encoder.fit(_flights(spark, data_dir)).export_map(path)
    return read_encoder_map(spark, path)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven numeric features and the label of each gold flight."""
    flights = _flights(spark, data_dir)
    return Encoder.fit(flights).feature_matrix(flights)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each gold flight to train or test, holding out 20% of each class by exact row count.

    The split is deterministic and independent of how the data is stored.
    """
    labels = filter_gold_eligible(_flights(spark, data_dir)).select(RECORD_ID, LABEL)
    return split.stratified_split(labels, LABEL, RECORD_ID)


def out_of_fold_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver flight's route and airline delay rates from the other four folds.

    Unlike the gold rates, these cannot leak a flight's own label.
    """
    return honest_rates.out_of_fold_rates(_flights(spark, data_dir))


def point_in_time_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated silver flight's delay rates from reports received before its date.

    These are the rates that would have been available to a model in production.
    """
    return honest_rates.point_in_time_rates(_flights(spark, data_dir))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold flight's split and delay probability from the primary random forest."""
    return _score_holdout(Forest(), feature_matrix(spark, data_dir))


def boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold flight's split and delay probability from the gradient-boosted challenger."""
    return _score_holdout(Boosting(), feature_matrix(spark, data_dir))


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training on an empty registry and return each candidate's version, metrics and stage."""
    flights = _flights(spark, data_dir)
    registry = ModelRegistry(Warehouse.fresh(spark))
    return contest.train_and_promote(
        filter_gold_eligible(flights), Encoder.fit(flights), registry
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of both candidate models by impurity-based importance."""
    folder = Warehouse.fresh(spark).models.path("feature_importances")
    holdout = Holdout.of(feature_matrix(spark, data_dir))
    return experiments.compute_impurity_importances(holdout.train, folder)


def saved_model_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold flight's delay probability before and after a model save/load round trip.

    The reloaded model uses only schedule data, so matching probabilities show that the saved
    version is self-contained.
    """
    flights = _flights(spark, data_dir)
    registry = ModelRegistry(Warehouse.fresh(spark))
    fitted_model = DelayModel.fit(
        LIGHT_FOREST, flights, DurationUnit.CLOCK, allow_empty=True
    )
    loaded_model = registry.load(registry.add(LIGHT_FOREST, fitted_model))
    input_cols = (RECORD_ID, LABEL, *SCHEDULE_COLUMNS, "distance")
    schedule_df = spread(filter_gold_eligible(flights).select(*input_cols), RECORD_ID)
    scored_df = fitted_model.score_flights(schedule_df).select(
        *input_cols, col("probability").alias("as_fitted")
    )
    rescored_df = loaded_model.score_flights(scored_df).select(
        RECORD_ID, LABEL, "as_fitted", "probability"
    )
    return rescored_df.toDF(RECORD_ID, LABEL, "probability", "reloaded_probability")


def leak_free_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gold flight's delay rates and probability, computed without any test labels.

    The test rows therefore measure the model's performance on unseen flights.
    """
    return experiments.score_without_leakage(_flights(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flights of each of the last three months with a model trained on prior months.

    A random split leaks future data into training; the backtest estimates production performance.
    """
    return experiments.monthly_backtest(_flights(spark, data_dir))


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forest depths 4, 7 and 10 on 3 folds; ``chosen`` flags the best mean ROC AUC."""
    registry = ModelRegistry(Warehouse.fresh(spark))
    return experiments.tune_max_depth(feature_matrix(spark, data_dir), registry)


def shuffled_feature_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ROC AUC before and after permuting each feature across the test rows.

    Impurity-based importance favours high-cardinality features; permutation importance measures
    what the predictions actually depend on.
    """
    holdout = Holdout.of(feature_matrix(spark, data_dir))
    config = replace(LIGHT_FOREST, max_depth=Forest.max_depth)
    forest = classifiers.fit(config, holdout.train, allow_empty=True)
    return experiments.compute_permutation_importances(forest, holdout.test)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parameters, ranks and registration count, by descending ROC AUC.

    A missing ROC AUC is treated as 0, so failed runs still appear at the bottom.
    """
    runs = read_table(spark, data_dir, "model_runs")
    return build_leaderboard(runs, read_table(spark, data_dir, "model_versions"))


def promote_best_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's best version and return every version's old and new stage.

    Afterwards every model has exactly one version in Production: the best of all its versions.
    """
    versions = ModelRegistry(Warehouse.fresh(spark)).promote(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "model_runs"),
    )
    return versions.select(
        "model_name",
        "model_version",
        "roc_auc",
        col("previous_stage").alias("old_stage"),
        col("stage").alias("new_stage"),
    )


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(read_table(spark, data_dir, "raw_flights"))


def _score_holdout(config: ModelConfig, features_df: DataFrame) -> DataFrame:
    holdout = Holdout.of(features_df)
    scored_df = classifiers.fit(config, holdout.train, allow_empty=True).predict(
        holdout.rows
    )
    return scored_df.select(RECORD_ID, LABEL, "split", "probability", "prediction")
