"""Check that ensemble queries pass the model quality tests when trained on binned rows."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from latewing import catalog
from latewing.training import classifiers
from latewing.training.classifiers import Boosting, Forest
from tests import test_full_size_models as promises
from tests.support import pairwise_auc

pytestmark = pytest.mark.slow

LONGEST_FIRST = (
    "full_refresh",
    "train_and_promote",
    "stream_live_rate_scoring",
    "release_retraining",
    "feature_importances",
    "boosting_scores",
    "release_monitoring",
    "score_requests",
    "request_model_attributions",
    "form_skew_impact",
    "forest_scores",
)


@pytest.fixture(scope="module")
def result(spark, small_data):
    """Run the queries with binned training forced and return a lookup of pandas results by name."""

    def run_query(name):
        return catalog.get_all_queries()[name](spark, small_data).toArrow().to_pandas()

    with (
        mock.patch.object(classifiers, "MAX_MLLIB_ROWS", 0),
        mock.patch.object(Forest, "estimator", None),
        mock.patch.object(Boosting, "estimator", None),
        ThreadPoolExecutor(4) as pool,
    ):
        futures = {name: pool.submit(run_query, name) for name in LONGEST_FIRST}
    return lambda name: futures[name].result()


def test_feature_importances(result):
    promises.test_route_and_hour_matter_more_than_the_weekend(result)


def test_forest_scores(result):
    promises.test_the_forest_finds_delays_in_unseen_flights(result)


def test_score_requests(result, small_data):
    promises.test_evenings_are_riskier_than_mornings(result, small_data)


def test_form_skew_impact(result):
    served_counts = result("score_requests").verdict.value_counts()
    impact_counts = result("form_skew_impact").groupby("verdict").requests.sum()
    assert impact_counts.to_dict() == served_counts.to_dict()


def test_request_model_attributions(result):
    promises.test_attributions_explain_the_served_answers_and_blame_late_departures(
        result
    )


def test_release_monitoring(result):
    assert result("release_monitoring").roc_auc.median() > 0.55


def test_release_retraining(result, small_data):
    check = (
        promises.test_new_releases_are_all_monitored_and_their_last_month_tests_both_models
    )
    check(result, small_data)


def test_stream_live_rate_scoring(result, small_data):
    promises.test_live_rates_are_exact_and_evenings_stay_riskier(result, small_data)


def test_train_and_promote(result):
    promises.test_the_better_of_the_two_candidates_is_promoted(result)


def test_boosting_scores(result):
    promises.test_boosting_ranks_unseen_flights_and_is_calibrated(result)


def test_monthly_backtest(spark, large_data):
    """The minimum ROC AUC applies only to datasets with at least 100,000 gold flights."""
    with mock.patch.object(Forest, "estimator", None):
        scored_df = catalog.get_all_queries()["monthly_backtest"](spark, large_data)
    assert scored_df.inputFiles()
    by_month = scored_df.toArrow().to_pandas().groupby("test_month")
    assert len(by_month) == 3
    assert all(
        pairwise_auc(rows.is_delayed, rows.probability) >= 0.58 for _, rows in by_month
    )


def test_full_refresh(result, small_data):
    promises.test_the_full_refresh_accounts_for_all_flights_and_requests(
        result, small_data
    )
