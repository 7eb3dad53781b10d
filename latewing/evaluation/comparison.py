"""Pairwise comparison of runs using McNemar's test."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from latewing.functions.basics import ratio_or_null


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compute each run pair's contingency table and McNemar's statistic on shared examples.

    A run scores an example at most once, so each vote array is bounded by the number of runs.
    Examples are aggregated by vote pattern, and run pairs are generated from those few patterns.
    This shuffles the predictions only once and avoids a self-join.
    """
    is_correct = col("prediction") == col("true_label")
    vote = struct("run_id", "prediction", is_correct.alias("right"))
    patterns = (
        predictions.groupBy("example_id")
        .agg(sort_array(collect_list(vote)).alias("votes"))
        .groupBy("votes")
        .agg(count("*").alias("examples"))
    )
    remaining_votes = F.slice("votes", col("place") + 2, size("votes"))
    run_pairs = patterns.select("*", posexplode("votes").alias("place", "a")).select(
        "examples", "a", explode(remaining_votes).alias("b")
    )

    def count_examples_if(condition: Column) -> Column:
        return F.sum(when(condition, col("examples")).otherwise(0))

    a_correct = col("a.right")
    b_correct = col("b.right")
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return (
        run_pairs.groupBy(
            col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
        )
        .agg(
            F.sum("examples").alias("shared_examples"),
            count_examples_if(col("a.prediction") != col("b.prediction")).alias(
                "disagreements"
            ),
            count_examples_if(a_correct & b_correct).alias("both_right"),
            count_examples_if(a_correct & ~b_correct).alias("only_a_right"),
            count_examples_if(~a_correct & b_correct).alias("only_b_right"),
            count_examples_if(~a_correct & ~b_correct).alias("both_wrong"),
        )
        .withColumn(
            "chi_square", ratio_or_null(F.pow(only_a - only_b, 2), only_a + only_b)
        )
    )
