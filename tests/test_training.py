"""Tests for model training: holdout performance, save/load round trips and data leakage."""

import math
from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from latewing.layers.flights import clean_flights, filter_gold_eligible
from latewing.layers.sql import FLIGHTS
from latewing.schema import FEATURE_COLUMNS
from latewing.session import run_concurrently
from latewing.sources import files
from latewing.sources.datasets import read_table
from latewing.training import contest, experiments, queries
from latewing.training.classifiers import (
    CANDIDATES,
    Boosting,
    Forest,
    NoTrainingRowsError,
    TrainingSet,
    fit,
)
from latewing.training.encoder import DurationUnit, Encoder
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry
from tests.support import (
    QUICK_CANDIDATES,
    QUICK_FOREST,
    SimulatedCrash,
    make_flight_rows,
    pairwise_auc,
    make_reports_df,
    run_sql,
    stop_at_call,
    values,
)

ROUTE = ["origin", "dest"]
GOLD_FLIGHTS = (
    f"WITH {FLIGHTS} SELECT record_id, fl_date, origin, dest, is_delayed FROM gold"
)


@pytest.fixture(scope="module")
def flights(spark, tiny_data):
    return clean_flights(read_table(spark, tiny_data, "raw_flights"))


def to_pandas(df):
    return df.toArrow().to_pandas()


def with_codes(pdf, data_dir):
    codes = run_sql(
        data_dir, "SELECT record_id, airline, origin, dest FROM raw_flights"
    )
    return pdf.merge(codes.to_pandas(), how="left", on="record_id")


def compute_historical_rates(history, pdf, join_keys, default_rate):
    delay_rates = history.groupby(join_keys).is_delayed.mean().rename("known")
    return pdf.join(delay_rates, on=join_keys).known.fillna(default_rate).tolist()


class TestClassifiers:
    def test_candidate_hyperparameters_are_passed_to_mllib(self, spark):
        forest, boosting = (config.estimator() for config in CANDIDATES)
        assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
            200,
            10,
            42,
        )
        assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getSeed()) == (
            150,
            5,
            42,
        )
        assert boosting.getStepSize() == 0.1
        assert forest.isSet("weightCol") and not boosting.isSet("weightCol")

    def test_fit_is_independent_of_row_order_and_partitioning(self, flights):
        features_df = Encoder.fit(flights).feature_matrix(flights)
        shuffled_df = features_df.orderBy(desc("distance")).repartition(7)
        assert (
            fit(QUICK_FOREST, features_df).importances()
            == fit(QUICK_FOREST, shuffled_df).importances()
        )

    def test_balanced_class_weights_offset_class_imbalance(self, spark):
        imbalanced_label = (col("id") % 10 == 0).cast("int").alias("is_delayed")
        features_df = spark.range(5000).select(
            col("id").alias("record_id"), lit(1).alias("x"), imbalanced_label
        )
        probability = (
            fit(Forest(20, 2), features_df, ("x",))
            .predict(features_df)
            .first()
            .probability
        )
        assert probability == pytest.approx(0.5, abs=0.02)

    @pytest.mark.parametrize(
        "recipe", [Forest(3, 2), Boosting(2, 2)], ids=lambda r: r.name
    )
    def test_handles_single_class_and_missing_or_infinite_features(self, spark, recipe):
        edge_case_col = expr(
            "double(elt(id % 4 + 1, NULL, 'NaN', 'Infinity', '1'))"
        ).alias("x")
        features_df = spark.range(20).select(
            col("id").alias("record_id"), edge_case_col
        )
        features_df = features_df.withColumn("is_delayed", lit(0))
        scored_df = fit(recipe, features_df, ("x",)).predict(features_df)
        assert values(scored_df.select("prediction").distinct()) == [(0,)]

    def test_fit_raises_on_empty_training_set(self, spark):
        with pytest.raises(NoTrainingRowsError):
            DelayModel.fit(
                QUICK_FOREST, clean_flights(make_reports_df(spark)), DurationUnit.CLOCK
            )


@pytest.mark.parametrize("count", [0, 1])
def test_queries_return_defaults_for_empty_training_set(spark, data_with, count):
    data_dir = data_with(raw_flights=make_flight_rows(*[{}] * count))
    default_scores = [(1, 0, "test", 0.5, 0)] * count
    expected = {
        queries.forest_scores: default_scores,
        queries.boosting_scores: default_scores,
        queries.leak_free_scores: [(1, 0, "test", 0.2, 0.18, 0.5)] * count,
        queries.saved_model_rescore: [(1, 0, 0, 0)] * count,
        queries.shuffled_feature_loss: sorted(
            (name, None, None, None) for name in FEATURE_COLUMNS
        ),
        queries.feature_importances: sorted(
            (config.name, name, n, 0, n + 1)
            for config in CANDIDATES
            for n, name in enumerate(FEATURE_COLUMNS)
        ),
    }
    results = run_concurrently(
        spark, lambda query: values(query(spark, data_dir)), list(expected)
    )
    assert results == list(expected.values())


class TestRegistry:
    def test_training_resumes_after_crash_and_saves_serving_artifacts(
        self, flights, warehouse
    ):
        registry = ModelRegistry(warehouse)
        spark = warehouse.spark
        job_args = (
            filter_gold_eligible(flights),
            Encoder.fit(flights),
            registry,
            QUICK_CANDIDATES,
            "job",
        )
        with stop_at_call(ModelRegistry, "register", after=True), pytest.raises(
            SimulatedCrash
        ):
            contest.train_and_promote(*job_args)
        with stop_at_call(TrainingSet, "fit"):
            runs = (
                contest.train_and_promote(*job_args).orderBy("model_version").collect()
            )

        assert [run.run_name for run in runs] == ["RandomForest", "GradientBoosting"]
        assert values(registry.versions(), "model_version") == [(1,), (2,)]
        gold_count = filter_gold_eligible(flights).count()
        best_run = max(runs, key=lambda run: run.roc_auc)
        for run in runs:
            assert (
                run.test_size
                == run.tp + run.fp + run.fn + run.tn
                == math.ceil(gold_count / 5)
            )
            assert run.train_size == gold_count - run.test_size
            assert run.accuracy == (run.tp + run.tn) / run.test_size
            assert run.stage == ("Production" if run is best_run else "None")
            model_dir = registry.folder(run.model_version)
            importances = files.read_json(
                spark, f"{model_dir}/feature_importances.json"
            )
            assert tuple(importances) == FEATURE_COLUMNS and sum(
                importances.values()
            ) == pytest.approx(1)
            examples = files.read_json(spark, f"{model_dir}/input_example.json")
            assert [tuple(example) for example in examples] == [FEATURE_COLUMNS] * 3
        encoder_map = files.read_json(spark, warehouse.models.path("encoder_map.json"))
        assert (
            len(encoder_map["origins"]) > 32
            and tuple(encoder_map["features"]) == FEATURE_COLUMNS
        )
        report_df = (
            warehouse.models.table("class_report")
            .read()
            .where("report_row = 'Delayed'")
        )
        assert values(report_df, "model_version", "f1") == [
            (best_run.model_version, best_run.f1)
        ]

    def test_promotes_only_versions_that_outperform_production(
        self, flights, warehouse
    ):
        registry = ModelRegistry(warehouse)
        encoder = Encoder.fit(flights)
        baseline_config = replace(QUICK_FOREST, max_depth=0)
        for config in (baseline_config, QUICK_FOREST, baseline_config):
            contest.train_and_promote(
                filter_gold_eligible(flights), encoder, registry, [config]
            )
        expected_stages = [(1, "Archived"), (2, "Production"), (3, "None")]
        assert values(registry.versions(), "model_version", "stage") == expected_stages
        assert values(registry.promote(), "model_version", "stage") == expected_stages
        assert sum(registry.load().classifier.importances().values()) == pytest.approx(
            1
        )
        assert sum(registry.load(1).classifier.importances().values()) == 0
        with pytest.raises(LookupError, match="in Production"):
            ModelRegistry(warehouse, "another_model").load()

    @pytest.mark.parametrize("data", ["small_data", "awkward"])
    def test_reloaded_model_scores_match_fitted_model(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        scored = to_pandas(queries.saved_model_rescore(spark, data_dir))
        assert scored.record_id.is_unique
        assert len(scored) == queries.stratified_split(spark, data_dir).count()
        assert scored.reloaded_probability.tolist() == pytest.approx(
            scored.probability, abs=1e-12
        )
        assert pairwise_auc(scored.is_delayed, scored.probability) >= 0.62


class TestExperiments:
    def test_leak_free_rates_use_only_training_rows(self, spark, large_data):
        scored = with_codes(
            to_pandas(queries.leak_free_scores(spark, large_data)), large_data
        )
        train = scored[scored.split == "train"]
        test = scored[scored.split == "test"]
        assert list(scored.route_delay_rate) == compute_historical_rates(
            train, scored, ROUTE, 0.20
        )
        assert list(scored.airline_delay_rate) == compute_historical_rates(
            train, scored, ["airline"], 0.18
        )
        assert len(test) == math.ceil(len(scored) / 5)
        assert pairwise_auc(test.is_delayed, test.probability) >= 0.6

    def test_backtest_trains_only_on_earlier_months(self, spark, large_data):
        gold = run_sql(large_data, GOLD_FLIGHTS).to_pandas().dropna(subset="fl_date")
        scored = to_pandas(queries.monthly_backtest(spark, large_data))
        assert set(scored.record_id) == set(
            gold[gold.fl_date >= date(2023, 10, 1)].record_id
        )
        for month, test in with_codes(scored, large_data).groupby("test_month"):
            train = gold[gold.fl_date < month]
            assert set(test.train_size) == {len(train)}
            assert test.route_delay_rate.tolist() == compute_historical_rates(
                train, test, ROUTE, 0.20
            )
            assert pairwise_auc(test.is_delayed, test.probability) >= 0.58

    @pytest.mark.parametrize("months", [[], [6], [2, 6]])
    def test_backtest_never_scores_earliest_month(self, spark, months):
        date_overrides = [{"fl_date": date(2023, month, 9)} for month in months]
        flights = clean_flights(
            make_reports_df(spark, {"fl_date": None}, *date_overrides)
        )
        scored_df = experiments.monthly_backtest(flights, recipe=QUICK_FOREST)
        expected = [(date(2023, month, 1), 1) for month in months[1:]]
        assert values(scored_df, "test_month", "train_size") == expected

    def test_selects_depth_with_highest_mean_auc(self, spark, small_data):
        trials = to_pandas(queries.forest_depth_search(spark, small_data))
        mean_aucs = trials.groupby("max_depth").roc_auc.mean()
        assert len(trials) == 9 and trials.roc_auc.min() >= 0.6
        assert trials.mean_roc_auc.tolist() == pytest.approx(
            mean_aucs[trials.max_depth].tolist()
        )
        assert (trials.chosen == (trials.max_depth == mean_aucs.idxmax())).all()
        assert set(trials.train_size + trials.test_size) == {trials.test_size.sum() / 3}

    def test_tuning_builds_one_training_set_per_fold(self, flights, warehouse):
        features_df = Encoder.fit(flights).feature_matrix(flights)
        with mock.patch.object(
            TrainingSet, "of", wraps=TrainingSet.of
        ) as training_set_spy:
            trials_df = experiments.tune_max_depth(
                features_df, ModelRegistry(warehouse), (1, 2), 2, QUICK_FOREST
            )
        assert (training_set_spy.call_count, trials_df.dropna().count()) == (2, 4)

    def test_trials_with_empty_train_or_test_split_are_logged_unscored(
        self, spark, warehouse
    ):
        flights = clean_flights(
            make_reports_df(spark, {"record_id": 3}, {"record_id": -6})
        )
        registry = ModelRegistry(warehouse)
        trials_df = experiments.tune_max_depth(
            Encoder.fit(flights).feature_matrix(flights), registry
        )
        assert values(trials_df.where("chosen")) == [
            (4, 0, 0, 2, None, None, True),
            (4, 1, 2, 0, None, None, True),
            (4, 2, 2, 0, None, None, True),
        ]
        assert registry.runs.read().count() == 9

    def test_permutation_importance_ranks_dep_hour_above_is_weekend(
        self, spark, small_data
    ):
        importances = to_pandas(
            queries.shuffled_feature_loss(spark, small_data)
        ).set_index("feature")
        assert sorted(importances.index) == sorted(FEATURE_COLUMNS)
        assert (
            importances.base_roc_auc.nunique() == 1
            and importances.base_roc_auc.min() >= 0.62
        )
        assert importances.auc_loss["dep_hour"] > max(
            0.01, importances.auc_loss["is_weekend"]
        )

    def test_permutation_importance_is_nonzero_only_for_used_feature(
        self, spark, at_scale
    ):
        constant_cols = {name: lit(1) for name in FEATURE_COLUMNS}
        features_df = spark.range(2000).toDF("record_id").withColumns(constant_cols)
        features_df = features_df.withColumn("month", col("record_id") % 2)
        features_df = features_df.withColumn("is_delayed", col("month").cast("int"))
        importances_df = experiments.compute_permutation_importances(
            fit(Boosting(1, 1), features_df), features_df
        )
        expected = dict.fromkeys(FEATURE_COLUMNS, 0) | {
            "month": pytest.approx(0.5, abs=0.04)
        }
        assert dict(values(importances_df, "feature", "auc_loss")) == expected
