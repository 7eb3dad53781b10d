"""Check queries with no exact SQL equivalent against reference results and error bounds."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from latewing.evaluation import queries as evaluation
from latewing.evaluation import ranking
from latewing.evaluation.metrics import filter_valid_predictions
from latewing.evaluation.sql import HOLDOUT_ROC_AUC
from latewing.layers.sql import FLIGHTS
from latewing.reports import queries as reports
from latewing.session import create_local_df
from tests.support import pairwise_auc, run_sql


@pytest.fixture(params=["awkward", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_delay_quantiles_are_within_rank_error(spark, data):
    sql = f"""
        WITH {FLIGHTS}
        SELECT origin, list_sort(list(arr_delay)) AS delays
        FROM clean WHERE origin IS NOT NULL GROUP BY ROLLUP (origin)
    """
    delays_by_origin = {
        row["origin"]: row["delays"] for row in run_sql(data, sql).to_pylist()
    }
    estimates = reports.approx_delay_quantiles(spark, data).collect()
    assert len(estimates) == len(delays_by_origin)
    for row in estimates:
        delays = delays_by_origin[row.origin]
        assert row.flights == len(delays)
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect.bisect_left(delays, value) + 1
            max_rank = bisect.bisect_right(delays, value)
            tolerance = len(delays) / 2000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_approx_network_size_is_within_error_bound(spark, data):
    sql = """
        SELECT airline, month, count(*) AS reports,
               count(DISTINCT fl_date || '/' || flight_number || '/' || origin) AS flights,
               count(DISTINCT origin || '/' || dest) AS routes,
               count(DISTINCT tail_number) AS aircraft
        FROM raw_flights WHERE airline IS NOT NULL AND month IS NOT NULL
        GROUP BY GROUPING SETS ((airline, month), (airline))
    """
    exact = {
        (row["airline"], row["month"]): row for row in run_sql(data, sql).to_pylist()
    }
    estimates = reports.approx_network_size(spark, data).collect()
    assert len(estimates) == len(exact)
    for airline, month, count, *approx_distinct in estimates:
        _, _, exact_count, *exact_distinct = exact[airline, month].values()
        assert count == exact_count
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.03, abs=1)


def test_approx_roc_auc_is_within_error_bound(spark, data):
    exact = {row["run_id"]: row for row in run_sql(data, HOLDOUT_ROC_AUC).to_pylist()}
    estimates = evaluation.approx_roc_auc(spark, data).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.asDict() == pytest.approx(exact[row.run_id], abs=0.003)


def test_calibration_is_least_squares_isotonic_fit(spark, data):
    fitted = evaluation.monotone_calibration(spark, data).toArrow().to_pandas()
    sql = """
        SELECT count(*) AS examples, count(DISTINCT (run_id, abs(probability))) AS points
        FROM holdout_scores
        WHERE true_label IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
    """
    assert run_sql(data, sql).to_pylist() == [
        {"examples": fitted.examples.sum(), "points": len(fitted)}
    ]
    # An isotonic fit is optimal if and only if its cumulative residual is never negative and is
    # zero wherever the fitted value increases.
    for _, run in fitted.sort_values("probability").groupby("run_id"):
        steps = np.diff(run.calibrated, append=2)
        cumulative_residual = (
            (run.delayed - run.calibrated * run.examples).cumsum().to_numpy()
        )
        assert (steps >= 0).all() and (cumulative_residual > -1e-7).all()
        assert cumulative_residual[steps > 0] == pytest.approx(0, abs=1e-7)


def test_metrics_match_hand_computed_values(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 0]
    scores = [0.9, 0.6, 0.4, 0.6, 0.7, 0.2, 0.1, 0.3]
    rows = [
        {
            "run": "a",
            "true_label": label,
            "prediction": int(score > 0.5),
            "probability": score,
        }
        for label, score in zip(labels, scores)
    ]
    schema = "run string, true_label int, prediction int, probability double"
    row = ranking.evaluate(
        filter_valid_predictions(create_local_df(spark, rows, schema)), ["run"]
    ).first()
    metrics = (row.accuracy, row.precision, row.recall, row.f1, row.roc_auc)
    assert metrics == pytest.approx((5 / 8, 1 / 2, 2 / 3, 4 / 7, 11.5 / 15))
    assert row.roc_auc == pytest.approx(pairwise_auc(labels, scores))


def test_exact_roc_auc_across_partitions_matches_pairwise_auc(spark, at_scale):
    label = (xxhash64("id") % 3 == 0).cast("int")
    predictions_df = spark.range(3000).select(
        lit("a").alias("run"),
        label.alias("true_label"),
        lit(0).alias("prediction"),
        (pmod(F.hash("id"), lit(500)) + 100.0 * label).alias("score"),
    )
    arrow_table = predictions_df.toArrow()
    expected = pairwise_auc(arrow_table["true_label"], arrow_table["score"])
    assert ranking.evaluate(predictions_df, ["run"]).first().roc_auc == pytest.approx(
        expected, rel=1e-12
    )
