"""Compare ensembles trained on binned data with MLlib models on the same synthetic data."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from latewing.training import binning, boosting, classifiers, growing
from latewing.training.classifiers import Boosting, Classifier, Forest, TrainingSet, fit
from tests.support import collect_stage_metrics, values

FEATURE_COLUMNS = ("hour", "day", "noise")


def make_synthetic_df(spark, num_rows):
    def hash_bucket(salt, num_buckets):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    hour, day = hash_bucket(1, 24), hash_bucket(2, 7)
    is_delayed = (hash_bucket(4, 100) < 2 * hour + day * day).cast("int")
    df = spark.range(num_rows).select("id", hour, day, hash_bucket(3, 5), is_delayed)
    return df.toDF("record_id", *FEATURE_COLUMNS, "is_delayed")


def make_binned_training_set(rows, feature_columns=FEATURE_COLUMNS):
    with mock.patch.object(classifiers, "MAX_MLLIB_ROWS", 0):
        return TrainingSet.of(rows, feature_columns)


def predict_probabilities(classifier, rows):
    return np.array(values(classifier.predict(rows), "record_id", "probability"))[:, 1]


@pytest.fixture(scope="module")
def rows(spark):
    return make_synthetic_df(spark, 6000)


@pytest.fixture(scope="module")
def training(rows):
    return make_binned_training_set(rows)


def test_large_training_set_uses_all_rows_without_per_row_per_tree_state(spark):
    num_rows = 150_000
    training = TrainingSet.of(make_synthetic_df(spark, num_rows), FEATURE_COLUMNS)
    stages = collect_stage_metrics(spark, training.fit, Forest(max_depth=2))
    assert max(stage.inputBytes() for stage in stages) < 30 * num_rows
    assert (
        training.examples.blocks().map(lambda block: len(block.labels)).sum()
        == num_rows
    )


def test_forest_matches_mllib_within_sampling_noise(rows, training):
    config = Forest(max_depth=4, min_leaf_rows=20)
    binned_model = training.fit(config)
    mllib_model = fit(config, rows, FEATURE_COLUMNS)
    assert len(binned_model.ensemble.trees) == 200
    assert max(len(tree.left) for tree in binned_model.ensemble.trees) <= 31
    assert (
        np.abs(
            predict_probabilities(binned_model, rows)
            - predict_probabilities(mllib_model, rows)
        ).mean()
        < 0.015
    )
    assert binned_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.03
    )


def test_boosted_trees_match_mllib(rows, training):
    config = Boosting(stages=7, max_depth=3)
    with mock.patch.object(boosting, "CHECKPOINT_EVERY", 3):
        binned_model = training.fit(config)
        mllib_model = fit(config, rows, FEATURE_COLUMNS)
    assert predict_probabilities(binned_model, rows) == pytest.approx(
        predict_probabilities(mllib_model, rows), abs=1e-5
    )
    assert binned_model.importances() == pytest.approx(
        mllib_model.importances(), abs=1e-5
    )


def test_trees_are_independent_of_partitioning_and_node_batch_size(rows, training):
    with mock.patch.object(binning, "MIN_TASK_ROWS", 1500):
        repartitioned_set = make_binned_training_set(
            rows.orderBy(desc("hour")).repartition(7)
        )
    for config in (Forest(6, 4), Boosting(3, 3)):
        with mock.patch.object(growing, "NODES_PER_JOB", 16):
            classifier = repartitioned_set.fit(config)
        np.testing.assert_equal(
            classifier.ensemble.trees, training.fit(config).ensemble.trees
        )


def test_bins_are_equal_frequency_and_separate_low_cardinality_values(spark):
    columns = (
        "id AS record_id",
        "id * id AS many",
        "least(id, 2) AS few",
        "0 AS is_delayed",
    )
    continuous_edges, discrete_edges = make_binned_training_set(
        spark.range(3200).selectExpr(*columns), ("many", "few")
    ).examples.borders
    assert (
        np.bincount(np.searchsorted(continuous_edges, np.arange(3200) ** 2)).tolist()
        == [100] * 32
    )
    assert discrete_edges[:3].tolist() == [0.5, 1.5, np.inf]


def test_handles_single_class_and_missing_or_infinite_features(spark):
    edge_case_expr = "double(elt(id % 4 + 1, NULL, 'NaN', 'Infinity', '1')) AS x"
    df = spark.range(40).selectExpr(
        "id AS record_id", edge_case_expr, "0 AS is_delayed"
    )
    training = make_binned_training_set(df, ("x",))
    for config in (Forest(3, 2), Forest(3, 0), Boosting(2, 2)):
        classifier = training.fit(config)
        assert predict_probabilities(
            classifier, df
        ).max() < 0.5 and classifier.importances() == {"x": 0}


@pytest.mark.parametrize("recipe", [Forest(6, 4), Boosting(3, 3)], ids=lambda r: r.name)
def test_save_and_load_preserves_scores_and_importances(
    rows, training, warehouse, recipe
):
    fitted = training.fit(recipe)
    model_dir = warehouse.models.path("saved")
    fitted.save(model_dir)
    loaded = Classifier.load(warehouse.spark, model_dir)
    assert (
        predict_probabilities(loaded, rows).tolist()
        == predict_probabilities(fitted, rows).tolist()
    )
    assert loaded.importances() == fitted.importances()
