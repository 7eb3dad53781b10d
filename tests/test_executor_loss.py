"""Check that results can be recomputed after losing an executor's shuffle files and caches."""

import pytest

from latewing.evaluation.queries import (
    holdout_roc_auc,
    monotone_calibration,
    threshold_curve,
)
from latewing.reports.queries import most_reliable_connections
from latewing.training.queries import feature_matrix
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        holdout_roc_auc,
        threshold_curve,
        monotone_calibration,
        most_reliable_connections,
        feature_matrix,
    ],
    ids=lambda query: query.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, at_scale, query):
    result_df = query(spark, awkward)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
