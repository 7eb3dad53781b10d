"""Calibration diagnostics and isotonic calibration for predicted delay probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from latewing.functions import advice
from latewing.operators.isotonic import isotonic_fit


def filter_valid_probabilities(predictions: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability in [0, 1]."""
    return predictions.filter(
        col("true_label").isin(0, 1) & col("probability").between(0, 1)
    )


def compute_reliability_bins(
    predictions: DataFrame, keys: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed delay rates in equal-width probability bins.

    Each row also includes the bin's Brier score and the group's expected calibration error (ECE).
    """
    probability = col("probability")
    label = col("true_label")
    bin_no = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    binned = predictions.groupBy(*keys, bin_no.alias("bin_no")).agg(
        count("*").alias("examples"),
        avg(probability).alias("mean_probability"),
        avg(label).alias("delayed_share"),
        avg((probability - label) * (probability - label)).alias("brier_score"),
    )
    window = Window.partitionBy(*keys)
    abs_error = F.abs(col("mean_probability") - col("delayed_share"))
    ece = F.sum(abs_error * col("examples")).over(window) / F.sum("examples").over(
        window
    )
    return binned.withColumn("run_calibration_error", ece)


def summarize_verdict_outcomes(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the observed delay rate per group, verdict and risk band."""
    prediction = col("prediction")
    probability = col("probability")
    return (
        predictions.filter(prediction.isin(0, 1))
        .groupBy(
            *keys,
            advice.verdict(prediction, probability).alias("verdict"),
            advice.risk_band(probability).alias("risk_band"),
        )
        .agg(
            count("*").alias("examples"),
            avg(probability).alias("mean_probability"),
            avg("true_label").alias("delayed_share"),
        )
    )


def fit_isotonic_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each distinct probability to a ``calibrated`` value by per-group isotonic regression."""
    points = predictions.groupBy(*keys, "probability").agg(
        count("*").alias("examples"), F.sum("true_label").alias("delayed")
    )
    return isotonic_fit(
        points, keys, "probability", "delayed", "examples", "calibrated"
    )
