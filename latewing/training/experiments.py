"""Model experiments: leakage checks, backtesting, hyperparameter tuning and feature importance."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from latewing.layers.flights import filter_gold_eligible
from latewing.operators.ordered import with_running_totals
from latewing.operators.split import SEED
from latewing.schema import FEATURE_COLUMNS, LABEL, RATE_FEATURES, RECORD_ID
from latewing.session import (
    run_concurrently,
    create_local_df,
    spread,
    materialize_parquet,
    materialize_parquet_chunks,
)
from latewing.sources import files
from latewing.training.classifiers import (
    CANDIDATES,
    LIGHT_FOREST,
    Classifier,
    Forest,
    ModelConfig,
    TrainingSet,
    fit,
)
from latewing.training.contest import Holdout, evaluate_by_group, evaluate_classifier
from latewing.training.encoder import Encoder
from latewing.training.registry import ModelRegistry, build_run_results, start_run

_BACKTEST_SCHEMA = (
    "record_id bigint, test_month date, train_size bigint, is_delayed int, "
    "route_delay_rate double, airline_delay_rate double, probability double"
)


def compute_impurity_importances(
    train_df: DataFrame, folder: str, candidates: Sequence[ModelConfig] = CANDIDATES
) -> DataFrame:
    """Fit each candidate, write its feature importances as JSON to ``folder``, and rank them."""
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)

    def fit_and_export_importances(recipe: ModelConfig) -> list[dict[str, Any]]:
        importances = training_set.fit(recipe, allow_empty=True).importances()
        files.write_json(spark, f"{folder}/{recipe.name}.json", importances)
        return [
            {
                "run_name": recipe.name,
                "feature": name,
                "feature_no": index,
                "importance": importance,
            }
            for index, (name, importance) in enumerate(importances.items())
        ]

    records = [
        record
        for run in run_concurrently(spark, fit_and_export_importances, candidates)
        for record in run
    ]
    schema = "run_name string, feature string, feature_no int, importance double"
    rank_window = Window.partitionBy("run_name").orderBy(
        desc("importance"), "feature_no"
    )
    rank = row_number().over(rank_window)
    return create_local_df(spark, records, schema).withColumn("importance_rank", rank)


def score_without_leakage(
    flights: DataFrame, recipe: ModelConfig = LIGHT_FOREST
) -> DataFrame:
    """Score all gold flights with a model whose delay rates come from the training set only."""
    holdout = Holdout.of(filter_gold_eligible(flights).select(*Encoder.FLIGHT_COLUMNS))
    encoder = Encoder.fit(holdout.rows).with_rates_of(holdout.train)
    classifier = fit(recipe, encoder.encode_flights(holdout.train), allow_empty=True)
    scored_df = classifier.predict(encoder.encode_flights(holdout.rows))
    return scored_df.select(RECORD_ID, LABEL, "split", *RATE_FEATURES, "probability")


def monthly_backtest(
    flights: DataFrame, months: int = 3, recipe: ModelConfig = LIGHT_FOREST
) -> DataFrame:
    """Score each of the last ``months`` with a model and delay rates fitted on all prior months.

    The earliest month in the data has no training history, so it is never tested.
    """
    spark = flights.sparkSession
    flight_month = trunc("fl_date", "month").alias("test_month")
    gold = filter_gold_eligible(flights).select(*Encoder.FLIGHT_COLUMNS, flight_month)
    gold = materialize_parquet_chunks(gold)
    base_encoder = Encoder.fit(gold)
    months_df = (
        gold.select("test_month").dropna().distinct().orderBy(desc("test_month"))
    )
    test_months = [row.test_month for row in months_df.take(months + 1)[:-1]]

    def score_month(month: date) -> DataFrame:
        month_start = lit(month.isoformat()).cast("date")
        train_df = gold.filter(col("test_month") < month_start)
        encoder = base_encoder.with_rates_of(train_df)
        classifier = fit(recipe, encoder.encode_flights(train_df))
        test_df = encoder.encode_flights(gold.filter(col("test_month") == month_start))
        return classifier.predict(test_df).withColumn(
            "train_size", lit(classifier.train_size)
        )

    empty_df = create_local_df(spark, [], _BACKTEST_SCHEMA)
    scored_dfs = (
        df.select(*empty_df.columns)
        for df in run_concurrently(spark, score_month, test_months)
    )
    return reduce(DataFrame.unionByName, scored_dfs, empty_df)


def tune_max_depth(
    features_df: DataFrame,
    registry: ModelRegistry,
    depths: Sequence[int] = (4, 7, 10),
    num_folds: int = 3,
    base_config: Forest = LIGHT_FOREST,
) -> DataFrame:
    """Cross-validate the random forest at each depth, log every trial, and flag the best depth.

    Each fold reuses one training set across all depths. Ties on mean ROC AUC go to the smallest
    depth.
    """
    fold_col = pmod(RECORD_ID, lit(num_folds))
    folds_df = materialize_parquet(
        spread(features_df, RECORD_ID).withColumn("fold", fold_col)
    )
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    search_id = uuid.uuid4().hex

    def run_trial(
        depth: int, test_fold: int, training_set: TrainingSet
    ) -> dict[str, Any]:
        config = replace(base_config, max_depth=depth)
        run = start_run(config, f"{search_id}-{depth}-{test_fold}", fold=test_fold)
        test_size = fold_sizes.get(test_fold, 0)
        train_size = sum(fold_sizes.values()) - test_size
        if not (train_size and test_size):
            return run | {"train_size": train_size, "test_size": test_size}
        test_metrics = evaluate_classifier(
            training_set.fit(config), folds_df.filter(col("fold") == test_fold)
        )
        return run | build_run_results(train_size, test_metrics)

    def run_fold_trials(test_fold: int) -> list[dict[str, Any]]:
        training_set = TrainingSet.of(folds_df.filter(col("fold") != test_fold))
        return [
            run_trial(depth, test_fold, training_set)
            for depth in sorted(depths, reverse=True)
        ]

    trials = sum(
        run_concurrently(registry.spark, run_fold_trials, range(num_folds)), []
    )
    registry.log_runs(trials)
    rank_window = Window.orderBy(desc_nulls_last("mean_roc_auc"), "max_depth")
    return (
        registry.runs.read([trials[0]["run_id"]])
        .select(
            "params.max_depth",
            "params.fold",
            "train_size",
            "test_size",
            "metrics.roc_auc",
        )
        .withColumn(
            "mean_roc_auc", avg("roc_auc").over(Window.partitionBy("max_depth"))
        )
        .withColumn("chosen", F.rank().over(rank_window) == 1)
    )


def compute_permutation_importances(
    classifier: Classifier, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature in turn is permuted across all test rows.

    The rows are numbered in two independent random orders and self-joined on the row number. The
    join key is unique, so the result is an exact permutation. The baseline and all permuted
    variants are then scored in one pass.
    """

    def add_random_row_number(df: DataFrame, salt: str) -> DataFrame:
        hashed_df = df.withColumn("draw", xxhash64(lit(f"{salt}-{seed}"), RECORD_ID))
        return with_running_totals(hashed_df, [], ["draw"], {"seat": lit(1)}).drop(
            "draw", RECORD_ID
        )

    def permute_if_selected(name: str) -> Column:
        return when(col("feature") == name, col("donor")[name]).otherwise(col(name))

    original_df = add_random_row_number(
        test_df.select(RECORD_ID, LABEL, *FEATURE_COLUMNS), "take"
    )
    permuted_df = add_random_row_number(
        test_df.select(RECORD_ID, struct(*FEATURE_COLUMNS).alias("donor")), "give"
    )
    baseline_key = ""
    variants_df = (
        spread(original_df, "seat")
        .join(permuted_df, "seat")
        .withColumn("feature", explode(lit([baseline_key, *FEATURE_COLUMNS])))
        .withColumns({name: permute_if_selected(name) for name in FEATURE_COLUMNS})
    )
    variant_keys = [{"feature": name} for name in (baseline_key, *FEATURE_COLUMNS)]
    auc = col("roc_auc")
    baseline_auc = F.max(when(col("feature") == baseline_key, auc)).over(
        Window.partitionBy()
    )
    return (
        create_local_df(test_df.sparkSession, variant_keys, "feature string")
        .join(evaluate_by_group(classifier, variants_df, "feature"), "feature", "left")
        .select(
            "feature",
            baseline_auc.alias("base_roc_auc"),
            auc.alias("shuffled_roc_auc"),
            (baseline_auc - auc).alias("auc_loss"),
        )
        .filter(col("feature") != baseline_key)
    )
