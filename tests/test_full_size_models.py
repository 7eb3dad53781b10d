"""Test the queries that train the primary random forest and its challenger on the sample tables."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from latewing import catalog
from latewing.plans.sql import LANDING_TO_GOLD
from latewing.serving.sql import REQUEST_VALIDATION
from latewing.streaming.sql import RATES_AT_REQUEST
from tests.support import pairwise_auc, run_sql

pytestmark = pytest.mark.slow

LONGEST_FIRST = (
    "full_refresh",
    "train_and_promote",
    "feature_importances",
    "boosting_scores",
    "stream_live_rate_scoring",
    "release_retraining",
    "release_monitoring",
    "score_requests",
    "request_model_attributions",
    "forest_scores",
    "safest_departure_hour",
)


@pytest.fixture(scope="module")
def result(spark, small_data):
    """Run the queries and return a lookup of pandas results by name.

    The queries run concurrently because gradient boosting spends most of its time waiting.
    """

    def run_query(name):
        return catalog.get_all_queries()[name](spark, small_data).toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in LONGEST_FIRST}
    return lambda name: futures[name].result()


def test_the_forest_finds_delays_in_unseen_flights(result):
    scored = result("forest_scores")
    test = scored[scored.split == "test"]
    assert scored.probability.between(0, 1).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert pairwise_auc(test.is_delayed, test.probability) >= 0.62
    assert test[test.is_delayed == 1].prediction.mean() >= 0.35


def test_boosting_ranks_unseen_flights_and_is_calibrated(result):
    scored = result("boosting_scores")
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert pairwise_auc(test.is_delayed, test.probability) >= 0.62
    assert train.probability.mean() == pytest.approx(train.is_delayed.mean(), abs=0.03)


def test_the_better_of_the_two_candidates_is_promoted(result):
    runs = result("train_and_promote").sort_values("roc_auc")
    assert runs.roc_auc.min() >= 0.62 and list(runs.stage) == ["None", "Production"]
    assert set(runs.test_size) == {math.ceil(len(result("forest_scores")) / 5)}


def test_route_and_hour_matter_more_than_the_weekend(result):
    importances = result("feature_importances")
    assert len(importances) == 22
    for _, run in importances.set_index("feature").groupby("run_name"):
        rank = run.importance_rank
        assert run.importance.sum() == pytest.approx(1) and sorted(rank) == list(
            range(1, 12)
        )
        assert max(rank["route_delay_rate"], rank["dep_hour"]) < rank["is_weekend"]


def test_the_full_refresh_accounts_for_all_flights_and_requests(result, small_data):
    counts = result("full_refresh").set_index("stage_output").row_count
    assert (
        counts["train"] + counts["test"]
        == run_sql(small_data, LANDING_TO_GOLD).num_rows
    )
    assert (
        counts["scored"] + counts["rejected"]
        == run_sql(small_data, REQUEST_VALIDATION).num_rows
    )
    assert (counts["versions"], counts["production"]) == (2, 1)


def test_evenings_are_riskier_than_mornings(result, small_data):
    hours = "SELECT DISTINCT request_id, dep_hour FROM trip_requests"
    requests = run_sql(
        small_data, f"FROM ({REQUEST_VALIDATION}) JOIN ({hours}) USING (request_id)"
    )
    responses = result("score_requests").merge(
        requests.to_pandas(), on=["request_id", "error"]
    )
    assert len(responses) == len(result("score_requests")) == requests.num_rows
    probability = responses.probability
    assert (
        probability[responses.dep_hour >= 18].mean()
        > probability[responses.dep_hour < 9].mean()
    )


def test_most_safest_hours_are_before_noon(result):
    assert (result("safest_departure_hour").best_hour < 12).mean() > 0.5


def test_attributions_explain_the_served_answers_and_blame_late_departures(result):
    attributions = result("request_model_attributions")
    by_request = attributions.groupby("request_id")
    reconstructed_scores = (
        by_request.base_probability.first() + by_request.contribution.sum()
    )
    served_scores = (
        result("score_requests").set_index("request_id").probability.dropna()
    )
    assert reconstructed_scores.to_dict() == pytest.approx(served_scores.to_dict())
    hour_attributions = attributions[attributions.feature == "dep_hour"]
    assert hour_attributions.feature_value.corr(hour_attributions.contribution) > 0.5


def test_live_rates_are_exact_and_evenings_stay_riskier(result, small_data):
    scored = result("stream_live_rate_scoring").set_index("request_id").sort_index()
    hours = "SELECT DISTINCT request_id, dep_hour FROM trip_requests"
    rates_sql = f"FROM ({RATES_AT_REQUEST}) JOIN ({hours}) USING (request_id) ORDER BY request_id"
    expected = run_sql(small_data, rates_sql).to_pandas().set_index("request_id")
    hour = expected.pop("dep_hour")
    assert scored[expected.columns].to_numpy() == pytest.approx(expected.to_numpy())
    assert (scored.probability != scored.frozen_probability).any()
    assert scored.probability[hour >= 18].mean() > scored.probability[hour < 9].mean()


def test_new_releases_are_all_monitored_and_their_last_month_tests_both_models(
    result, small_data
):
    monthly_metrics = result("release_monitoring")
    assert (
        monthly_metrics.flights.sum() == run_sql(small_data, LANDING_TO_GOLD).num_rows
    )
    assert monthly_metrics.roc_auc.median() > 0.55
    latest_month = monthly_metrics.loc[monthly_metrics.month.idxmax()]
    old, new = result("release_retraining").sort_values("model_version").itertuples()
    assert (old.test_size, new.test_delayed) == (
        latest_month.flights,
        latest_month.delayed,
    )
    assert old.train_size < new.train_size
    assert (
        (new.stage == "Production")
        == (old.stage == "Archived")
        == (new.roc_auc > old.roc_auc)
    )
