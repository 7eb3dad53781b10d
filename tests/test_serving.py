"""Test predictions and explanations against hand-computed values and direct model scoring."""

import json
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sign

from latewing.functions import advice
from latewing.layers.flights import clean_flights
from latewing.schema import FEATURE_COLUMNS
from latewing.serving import answers, explain, monitoring, queries, trips
from latewing.serving.sql import FORM_INPUTS
from latewing.session import create_local_df
from latewing.sources.datasets import read_table
from latewing.training.classifiers import Boosting
from latewing.training.encoder import DurationUnit, Encoder
from latewing.training.model import DelayModel
from tests.support import (
    AIRPORT_LOOKUP_SCHEMA,
    QUICK_FOREST,
    make_airline_lookup_df,
    assert_same_rows,
    make_reports_df,
    make_requests_df,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def flights(spark, awkward):
    return clean_flights(read_table(spark, awkward, "raw_flights"))


@pytest.fixture(scope="module")
def model(flights):
    return DelayModel.fit(QUICK_FOREST, flights, DurationUnit.MINUTES)


@pytest.fixture(scope="module")
def valid(spark, awkward):
    return trips.valid_trips(
        read_table(spark, awkward, "trip_requests"), make_airline_lookup_df(spark)
    )


class TestAFridayMorningInJune:
    @pytest.fixture
    def trip(self, spark):
        return trips.valid_trips(
            make_requests_df(spark, {}), make_airline_lookup_df(spark)
        )

    def test_form_inputs_use_default_rates_and_list_positions(self, spark, trip):
        airports_df = create_local_df(
            spark, [{"airport": "BBB", "list_position": 4}], AIRPORT_LOOKUP_SCHEMA
        )
        inputs_df = trips.build_form_inputs(trip, airports_df)
        assert values(inputs_df, *FEATURE_COLUMNS) == [
            (6, 5, 8, 0, 2475.0, 330.0, 0.20, 0.18, 1, 0, 4)
        ]

    def test_chart_has_eight_contributions_in_ascending_order(self, trip):
        rows = values(
            answers.chart_contributions(trip), "sort_order", "feature", "contribution"
        )
        assert [(feature, round(value, 6)) for _, feature, value in rows] == [
            ("is_weekend", 0),
            ("day_of_week", 0.028571),
            ("sched_duration", 0.0385),
            ("airline_delay_rate", 0.0396),
            ("month", 0.045),
            ("dep_hour", 0.055652),
            ("route_delay_rate", 0.056),
            ("distance", 0.0594),
        ]


def test_payloads_contain_form_inputs(spark, awkward):
    payloads_df = queries.request_payloads(spark, awkward)
    assert_same_rows(payloads_df.drop("payload"), run_sql(awkward, FORM_INPUTS))
    for row in payloads_df.collect():
        record = {name: row[name] for name in FEATURE_COLUMNS}
        assert json.loads(row.payload) == {"dataframe_records": [record]}


def test_request_encoding_matches_training_encoding(spark):
    overnight = {
        "airline": "AE",
        "crs_dep_time": 2300,
        "crs_arr_time": 130,
        "arr_delay": 20.0,
    }
    flights_df = clean_flights(
        make_reports_df(spark, overnight, {}, {"origin": "A", "dest": "A"})
    )
    encoder = Encoder.fit(flights_df, DurationUnit.MINUTES)
    request_df = make_requests_df(spark, {"dep_hour": 23, "sched_duration": 150})
    trip_df = trips.valid_trips(request_df, make_airline_lookup_df(spark))
    train_df = encoder.feature_matrix(flights_df).where("record_id = 1")
    assert values(encoder.encode_trips(trip_df), *FEATURE_COLUMNS) == values(
        train_df, *FEATURE_COLUMNS
    )
    with pytest.raises(ValueError, match="minutes"):
        Encoder.fit(flights_df, DurationUnit.CLOCK).encode_trips(trip_df)


def test_scores_valid_requests_and_reports_errors_for_invalid_ones(
    spark, model, warehouse
):
    requests_df = make_requests_df(
        spark, {}, {}, {"request_id": 1}, {"dest": "AAA"}, {"origin": None}
    )
    scored_df = answers.score_requests(
        requests_df, make_airline_lookup_df(spark), model, warehouse
    )
    first, same_trip, invalid, unknown_airport = scored_df.orderBy(
        "request_id"
    ).collect()
    assert first[1:] == same_trip[1:] and first.tips.count("\n") == 2
    assert first.prediction == (first.probability > 0.5)
    assert tuple(invalid) == (4, "same_airport", *[None] * 8)
    assert 0 <= unknown_airport.probability <= 1
    counts_df = (
        answers.contributions_table(warehouse).read().groupBy("request_id").count()
    )
    assert values(counts_df) == [(1, 8), (2, 8), (5, 8)]


def test_best_departure_hour_matches_brute_force_search(model, valid, at_scale):
    all_hours_df = valid.withColumn("dep_hour", explode(lit(list(range(24)))))
    rows = (
        model.score_trips(all_hours_df)
        .select("request_id", "dep_hour", "probability")
        .collect()
    )
    probs = {(request_id, hour): probability for request_id, hour, probability in rows}
    expected = []
    for request_id, hour in values(valid, "request_id", "dep_hour"):
        min_prob, best_hour = min((probs[request_id, h], h) for h in range(24))
        expected.append(
            (request_id, hour, probs[request_id, hour], best_hour, min_prob)
        )
    assert values(explain.find_best_departure_hours(valid, model)) == expected


def test_training_serving_skew_matches_scoring_inputs_separately(
    spark, awkward, model, valid
):
    airports_df = read_table(spark, awkward, "form_airports")
    columns = (
        "request_id",
        advice.verdict(col("prediction"), col("probability")),
        "probability",
    )
    reference_scores = values(model.score_trips(valid), *columns)
    form_scores = values(
        model.classifier.predict(trips.build_form_inputs(valid, airports_df)), *columns
    )
    errors_by_verdicts = defaultdict(list)
    for (_, verdict, prob), (_, form_verdict, form_prob) in zip(
        reference_scores, form_scores
    ):
        errors_by_verdicts[verdict, form_verdict].append(form_prob - prob)
    assert values(
        monitoring.measure_training_serving_skew(valid, airports_df, model)
    ) == [
        (
            *verdicts,
            len(errors),
            pytest.approx(sum(errors) / len(errors)),
            max(map(abs, errors)),
        )
        for verdicts, errors in sorted(errors_by_verdicts.items())
    ]


class TestAttributions:
    @pytest.mark.parametrize(
        "recipe", [QUICK_FOREST, Boosting(3, 2)], ids=lambda r: r.name
    )
    def test_contributions_sum_to_predicted_probability(
        self, recipe, flights, valid, tmp_path
    ):
        model = DelayModel.fit(recipe, flights, DurationUnit.MINUTES)
        model.save(str(tmp_path))
        attributions_pdf = (
            explain.forest_attributions(valid, str(tmp_path)).toArrow().to_pandas()
        )
        probs = dict(values(model.score_trips(valid), "request_id", "probability"))
        assert len(attributions_pdf) == len(FEATURE_COLUMNS) * len(probs)
        for request_id, group in attributions_pdf.sort_values("influence_rank").groupby(
            "request_id"
        ):
            total = group.base_probability.iloc[0] + group.contribution.sum()
            assert [total, group.probability.iloc[0]] == pytest.approx(
                [probs[request_id]] * 2
            )
            assert group.contribution.abs().is_monotonic_decreasing

    def test_only_predictive_feature_has_nonzero_contribution(self, spark, tmp_path):
        history = [{"month": 6, "arr_delay": 60.0}, {"month": 1}] * 50
        flights_df = clean_flights(make_reports_df(spark, *history))
        DelayModel.fit(QUICK_FOREST, flights_df, DurationUnit.MINUTES).save(
            str(tmp_path)
        )
        requests_df = make_requests_df(
            spark, {"month_name": "June"}, {"month_name": "January"}
        )
        attributions_df = explain.forest_attributions(
            trips.valid_trips(requests_df, make_airline_lookup_df(spark)), str(tmp_path)
        )
        nonzero_df = attributions_df.where("contribution <> 0")
        assert values(nonzero_df, "request_id", "feature", sign("contribution")) == [
            (1, "month", 1.0),
            (2, "month", -1.0),
        ]
