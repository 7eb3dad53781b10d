"""Ranking metrics: ROC AUC, its standard error, and threshold curves.

All public functions take the output of ``filter_valid_predictions``. Rows are first aggregated by
score, and each run's distinct scores are then range-partitioned into slices, so neither a large
run nor heavily tied scores overload a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
)

from latewing.evaluation.metrics import OUTCOMES, outcome_counts, with_metrics
from latewing.functions.basics import clamp, ratio_or_null, ratio_or_zero
from latewing.operators.lookup import Lookup
from latewing.operators.ordered import (
    SLICE,
    with_range_slices,
    with_running_totals,
    repartition_by_slice,
)

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

_CLASSES = {"positives": 1, "negatives": 0}


def evaluate(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix, accuracy, precision, recall, F1 and exact ROC AUC.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null for a single-class group. The pairs are never materialized.
    """
    score_counts = predictions.groupBy(*keys, "score").agg(
        *_class_counts(), *outcome_counts()
    )
    count_cols = (*_CLASSES, *OUTCOMES)
    partitioned = repartition_by_slice(
        with_range_slices(_with_tied_wins(score_counts), keys, ["score"])
    )
    slice_totals = _merge_cells(partitioned, [*keys, SLICE], "score", count_cols)
    group_totals = _merge_cells(slice_totals, keys, SLICE, count_cols)
    return (
        with_metrics(group_totals)
        .withColumn("roc_auc", _auc_from_wins(col("wins")))
        .drop("wins")
    )


def estimate_roc_auc(
    predictions: DataFrame, keys: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Estimate ROC AUC to within ``1.5 / num_quantiles`` in one scan, shuffling only sketches.

    Each class is summarized by ``num_quantiles`` evenly spaced quantiles of its scores. Quantiles
    adapt to the score density and preserve ties, so the error bound holds for any distribution.
    """
    midpoints = ", ".join(
        f"{(step + 0.5) / num_quantiles}D" for step in range(num_quantiles)
    )
    levels = expr(f"array({midpoints})")

    def estimate_quantiles(label: int) -> Column:
        scores = when(col("true_label") == label, col("score"))
        return transform(
            coalesce(percentile_approx(scores, levels, 4 * num_quantiles), array()),
            lambda score: struct(score.alias("score"), lit(label).alias("true_label")),
        )

    summaries = predictions.groupBy(*keys).agg(
        struct(*_class_counts()).alias("sizes"),
        concat(estimate_quantiles(0), estimate_quantiles(1)).alias("stand_ins"),
    )
    score_counts = (
        summaries.select(*keys, "sizes", inline("stand_ins"))
        .groupBy(*keys, "sizes", "score")
        .agg(*_class_counts())
    )
    group_totals = _merge_cells(
        _with_tied_wins(score_counts), [*keys, "sizes"], "score", list(_CLASSES)
    )
    return group_totals.select(
        *keys, "sizes.*", _auc_from_wins(col("wins")).alias("roc_auc")
    )


def roc_auc_interval(
    predictions: DataFrame, keys: Sequence[str], min_per_class: int = 10
) -> DataFrame:
    """Compute the exact ROC AUC with DeLong's standard error and a 95% confidence interval.

    The standard error is derived from the variance of the placement values (each row's rank within
    the other class). Groups with fewer than ``min_per_class`` rows in either class are dropped
    because their variance estimate is unreliable.
    """
    positives = col("positives")
    negatives = col("negatives")
    score_counts = predictions.groupBy(*keys, "score").agg(*_class_counts())
    running_totals = {"pos_so_far": positives, "neg_so_far": negatives}
    ranked = with_running_totals(score_counts, keys, ["score"], running_totals)
    negatives_below = col("neg_so_far") - negatives / 2
    positives_below = col("pos_so_far") - positives / 2

    def variance_of_mean(rank: Column, weight: Column, other_class: Column) -> Column:
        size, total = F.sum(weight), F.sum(rank * weight)
        raw_sum_squares = F.sum(rank * rank * weight) - ratio_or_null(
            total * total, size
        )
        has_variance = F.min(when(weight > 0, rank)) < F.max(when(weight > 0, rank))
        sum_squares = when(has_variance, greatest(raw_sum_squares, lit(0.0))).otherwise(
            0.0
        )
        return ratio_or_null(
            sum_squares, (size - 1.0) * size * F.pow(F.sum(other_class), 2)
        )

    variance = variance_of_mean(
        negatives_below, positives, negatives
    ) + variance_of_mean(positives_below, negatives, positives)
    auc = _auc_from_wins(col("wins"))
    margin = Z_95 * col("std_error")
    return (
        ranked.groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in _CLASSES),
            F.sum(positives * negatives_below).alias("wins"),
            sqrt(variance).alias("std_error"),
        )
        .filter(least(positives, negatives) >= min_per_class)
        .select(
            *keys,
            *_CLASSES,
            auc.alias("roc_auc"),
            "std_error",
            clamp(auc - margin, 0.0, 1.0).alias("lower_bound"),
            clamp(auc + margin, 0.0, 1.0).alias("upper_bound"),
        )
    )


def threshold_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves at every distinct score and flag the best F1.

    ``keys`` columns must not contain nulls. F1 ties are broken by the highest threshold.
    """
    tp, fp = col("tp"), col("fp")
    score_counts = predictions.groupBy(*keys, col("score").alias("threshold")).agg(
        *_class_counts()
    )
    cumulative_counts = with_running_totals(
        score_counts,
        keys,
        [desc("threshold")],
        {"tp": col("positives"), "fp": col("negatives")},
    ).drop(*_CLASSES)
    class_sizes = Lookup.build(predictions.groupBy(*keys).agg(*_class_counts()))
    curve = class_sizes.attach(cumulative_counts, keys).select(
        *keys,
        "threshold",
        tp,
        fp,
        ratio_or_zero(tp, "positives").alias("recall"),
        ratio_or_zero(fp, "negatives").alias("false_positive_rate"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(2 * tp, tp + fp + col("positives")).alias("f1"),
    )
    best_threshold = max_by("threshold", struct("f1", "threshold")).alias("best")
    joined = Lookup.build(curve.groupBy(*keys).agg(best_threshold)).attach(curve, keys)
    return joined.withColumn("is_best", col("threshold") == col("best")).drop("best")


def _class_counts() -> list[Column]:
    true_label = col("true_label")
    return [
        count_if(true_label == label).alias(name) for name, label in _CLASSES.items()
    ]


def _with_tied_wins(score_counts: DataFrame) -> DataFrame:
    """Initialize ``wins`` (Mann-Whitney U), counting each tied positive-negative pair as half."""
    return score_counts.withColumn("wins", col("positives") / 2 * col("negatives"))


def _merge_cells(
    buckets: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Aggregate score buckets per group, crediting each positive one win per lower negative."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(window), lit(0)).cast("double")
    return (
        buckets.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("wins", *count_cols)))
    )


def _auc_from_wins(wins: Column) -> Column:
    return ratio_or_null(wins, col("positives").cast("double") * col("negatives"))
