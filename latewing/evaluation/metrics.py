"""Classification metrics derived from the confusion matrix.

Predictions have a ``true_label`` and a ``prediction``, where 1 means delayed and is the positive
class. A metric whose denominator is zero is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, inline, lit, struct

from latewing.functions.basics import nan_to_null, ratio_or_null, ratio_or_zero

# Maps each confusion matrix outcome to its (true label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Display names for classes 0 and 1 in reports.
CLASS_NAMES = ("On-Time", "Delayed")

_CLASS_METRICS = ("precision", "recall", "f1")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a binary label and prediction, and add a ``score`` column for ranking.

    The score is the probability, falling back to the predicted class when that is null or NaN.
    """
    valid = predictions.filter(
        col("true_label").isin(0, 1) & col("prediction").isin(0, 1)
    )
    score = coalesce(nan_to_null(col("probability")), col("prediction").cast("double"))
    return valid.withColumn("score", score)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        count_if((col("true_label") == label) & (col("prediction") == predicted)).alias(
            name
        )
        for name, (label, predicted) in OUTCOMES.items()
    ]


def compute_confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts for each group."""
    return predictions.groupBy(*keys).agg(*outcome_counts())


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add the example count, accuracy, and positive-class precision, recall and F1."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    examples = tp + fp + fn + tn
    accuracy = ratio_or_zero(tp + tn, examples)
    return counts.withColumns(
        {
            "examples": examples,
            "accuracy": accuracy,
            **_compute_class_metrics(tp, fp, fn),
        }
    )


def class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a classification report from confusion matrix counts.

    Each group has five rows: one per class, accuracy, macro average and weighted average.
    """
    tp, fp, fn, tn = map(col, OUTCOMES)
    on_time = _compute_class_metrics(tn, fn, fp)
    delayed = _compute_class_metrics(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    examples = negatives + positives

    def average_metrics(
        on_time_weight: Column, delayed_weight: Column
    ) -> dict[str, Column]:
        total = on_time_weight + delayed_weight
        return {
            name: ratio_or_null(
                on_time[name] * on_time_weight + delayed[name] * delayed_weight, total
            )
            for name in _CLASS_METRICS
        }

    def build_row(title: str, metrics: dict[str, Column], support: Column) -> Column:
        values = (
            lit(metrics.get(name)).cast("double").alias(name) for name in _CLASS_METRICS
        )
        return struct(lit(title).alias("report_row"), *values, support.alias("support"))

    report_rows = array(
        build_row(CLASS_NAMES[0], on_time, negatives),
        build_row(CLASS_NAMES[1], delayed, positives),
        build_row("accuracy", {"f1": ratio_or_zero(tp + tn, examples)}, examples),
        build_row("macro avg", average_metrics(lit(1), lit(1)), examples),
        build_row("weighted avg", average_metrics(negatives, positives), examples),
    )
    return counts.select(*keys, inline(report_rows))


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
