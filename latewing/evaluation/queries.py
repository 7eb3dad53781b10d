"""Named queries that evaluate the logged holdout predictions in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from latewing.evaluation import calibration, comparison, metrics, ranking
from latewing.sources.datasets import read_table

_RUN_KEYS = ["run_id"]


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, accuracy, and delayed-class precision, recall and F1."""
    run_metrics = metrics.with_metrics(
        metrics.compute_confusion_matrix(_read_predictions(spark, data_dir), _RUN_KEYS)
    )
    return run_metrics.select(
        *_RUN_KEYS,
        "examples",
        *metrics.OUTCOMES,
        "accuracy",
        "precision",
        "recall",
        "f1"
    )


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics, accuracy, and macro and weighted averages in five rows per run.

    Most flights are on time, so accuracy alone hides a model that never predicts a delay.
    """
    return metrics.class_report(
        metrics.compute_confusion_matrix(_read_predictions(spark, data_dir), _RUN_KEYS),
        _RUN_KEYS,
    )


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each run.

    Model promotion is based on this metric. It is null for a run with only one class.
    """
    run_metrics = ranking.evaluate(_read_predictions(spark, data_dir), _RUN_KEYS)
    return run_metrics.select(*_RUN_KEYS, "positives", "negatives", "roc_auc")


def metrics_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and ROC AUC per run and airline.

    A run that performs well overall may still perform poorly for one carrier. Null airlines form
    one group.
    """
    keys = [*_RUN_KEYS, "airline"]
    return ranking.evaluate(_read_predictions(spark, data_dir), keys).select(
        *keys, "examples", "positives", "accuracy", "precision", "recall", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.003, for test sets too large to sort."""
    return ranking.estimate_roc_auc(_read_predictions(spark, data_dir), _RUN_KEYS)


def roc_auc_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC with its standard error and 95% confidence interval.

    If two runs' intervals overlap widely, a promotion decision between them may reflect noise.
    """
    return ranking.roc_auc_interval(_read_predictions(spark, data_dir), _RUN_KEYS)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC and precision-recall curves at every distinct score threshold.

    Scores at or above the threshold count as predicted delays. ``is_best`` marks the threshold
    with the highest F1, which is rarely 0.5.
    """
    return ranking.threshold_curve(_read_predictions(spark, data_dir), _RUN_KEYS)


def run_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on their shared examples using McNemar's test.

    A chi-square statistic above 3.84 indicates a significant difference at the 5% level.
    """
    return comparison.compare_runs(_read_predictions(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted and observed delay rates in ten equal-width probability bins.

    Travellers are shown the predicted probabilities, and balanced class weights inflate them.
    """
    return calibration.compute_reliability_bins(
        _read_probabilities(spark, data_dir), _RUN_KEYS
    )


def monotone_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's distinct probabilities with isotonic regression.

    The fit preserves score order while matching the observed delay rates.
    """
    return calibration.fit_isotonic_calibration(
        _read_probabilities(spark, data_dir), _RUN_KEYS
    )


def verdict_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed delay rate per run, verdict and risk band."""
    return calibration.summarize_verdict_outcomes(
        _read_probabilities(spark, data_dir), _RUN_KEYS
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_predictions(
        read_table(spark, data_dir, "holdout_scores")
    )


def _read_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.filter_valid_probabilities(
        read_table(spark, data_dir, "holdout_scores")
    )
