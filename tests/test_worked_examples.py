"""Tests that check queries on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from latewing import catalog
from latewing.quality.releases import line_counts_table, quarantine
from latewing.session import create_local_df
from latewing.sources.line_archive import LineArchive
from tests.support import (
    DELAYED_OVERRIDES,
    make_correction_rows,
    make_flight_rows,
    make_request_rows,
    values,
)


@pytest.fixture
def answer(spark, data_with):
    """Provide a function that runs a named query on the given tables and returns sorted rows.

    Each query runs in a new session with no session-level config.
    """

    def run_query(query_name, *columns, **tables):
        return values(
            catalog.get_all_queries()[query_name](
                spark.newSession(), data_with(**tables)
            ),
            *columns,
        )

    return run_query


def scores(run_id, *outcomes):
    columns = ("true_label", "prediction", "probability")
    return [
        {"run_id": run_id, "example_id": n, **dict(zip(columns, o))}
        for n, o in enumerate(outcomes)
    ]


def test_decodes_all_reply_formats_and_status_codes(answer):
    failed = (None, None, "endpoint_error")
    empty = (None, None, "empty_response")
    expected_by_body = {
        '{"predictions": [{"label": 1, "probability": 0.81}]}': (1, 0.81, None),
        '{"predictions": [{"0": "1", "1": "0.6"}]}': (1, 0.6, None),
        '{"predictions": [{"0": 1, "label": 0, "1": 0.9, "probability": 0.2}]}': (
            0,
            0.2,
            None,
        ),
        '{"predictions": [{"Label": 1}]}': (0, 0.5, None),
        '{"predictions": [{"label": null, "0": 1}]}': failed,
        '{"predictions": [{"label": -1.9, "probability": 7}]}': (-1, 7.0, None),
        '{"predictions": [1.9, 0]}': (1, 0.75, None),
        '{"predictions": [2]}': (2, 0.25, None),
        '{"predictions": [3000000000]}': failed,
        '{"predictions": [[1]]}': failed,
        '{"predictions": []}': empty,
        '{"predictions": null}': empty,
        "{}": empty,
        '{"predictions": [1]} more': failed,
        "[1]": failed,
        None: failed,
        '{"predictions": [1, {"a": 1, "a": 2}]}': (1, 0.75, None),
        '{"predictions": [], "predictions": [{"label": 0, "label": 1}]}': (
            1,
            0.5,
            None,
        ),
    }
    expected_by_status = {
        None: failed,
        399: (1, 0.75, None),
        400: failed,
        599: failed,
        600: (1, 0.75, None),
    }
    cases = [(200, body) for body in expected_by_body] + [
        (status, '{"predictions":[1]}') for status in expected_by_status
    ]
    replies = [
        {"reply_id": n, "http_status": s, "reply_body": b}
        for n, (s, b) in enumerate(cases)
    ]
    rows = answer("reply_decoding", endpoint_replies=replies * 2)
    assert [row[2:] for row in rows] == [
        *expected_by_body.values(),
        *expected_by_status.values(),
    ]


def test_delay_chain_ends_on_airport_mismatch_or_no_late_aircraft_delay(answer):
    def make_leg(dep_time, origin, dest, late_aircraft_delay):
        return DELAYED_OVERRIDES | {
            "crs_dep_time": dep_time,
            "origin": origin,
            "dest": dest,
            "late_aircraft_delay": late_aircraft_delay,
        }

    flights = make_flight_rows(
        make_leg(600, "A", "B", 9.0),
        make_leg(800, "B", "C", 99.0),
        make_leg(800, "B", "C", 20.0),
        make_leg(1000, "C", "D", 5.0),
        make_leg(1200, "X", "E", 30.0),
        make_leg(1400, "E", "F", 0.0),
        make_leg(1600, "F", "G", 7.0),
        make_leg(1800, "G", "H", 7.0) | {"arr_delay": 15.0},
    )
    aircraft_day = ("T1", date(2023, 6, 2))
    expected = [(1, *aircraft_day, "A", 4, 3, 25.0), (6, *aircraft_day, "E", 7, 2, 7.0)]
    assert answer("knock_on_chains", raw_flights=flights) == expected


def test_point_in_time_rates_include_reports_from_day_after_receipt(answer):
    def make_report(day, reported_at):
        return {"fl_date": date(2023, 6, day), "reported_at": reported_at}

    flights = make_flight_rows(
        make_report(1, datetime(2023, 6, 1, 23, 59, 59)) | DELAYED_OVERRIDES,
        make_report(1, datetime(2023, 6, 2)),
        make_report(2, datetime(2023, 6, 9)),
        make_report(3, datetime(2023, 6, 3)) | {"dest": None},
        {"fl_date": None, "reported_at": datetime(2023, 1, 1)},
    )
    rows = answer("point_in_time_rates", raw_flights=flights)
    assert [row[2:] for row in rows] == [
        *[(0, 0.2, 0, 0.18)] * 2,
        (1, 1, 1, 1),
        (0, 0.2, 2, 0.5),
    ]


def test_out_of_fold_rates_exclude_own_fold_labels(answer):
    flights = make_flight_rows(
        DELAYED_OVERRIDES, {}, {"airline": None}, DELAYED_OVERRIDES | {"record_id": -4}
    )
    assert answer("out_of_fold_rates", raw_flights=flights) == [
        (-4, 1, 2, 0, 1, 0),
        (1, 1, 2, 0, 1, 0),
        (2, 2, 3, 2 / 3, 2, 1),
        (3, 3, 3, 2 / 3, 0, 0.18),
    ]


def test_adjusted_airline_rates_control_for_route_mix(answer):
    # Both are always delayed to BBB, and only ZZ flies the on-time route: route mix explains the gap.
    flights = make_flight_rows(
        DELAYED_OVERRIDES | {"airline": "AE"},
        DELAYED_OVERRIDES,
        {"dest": "CCC"},
        {"dest": "CCC"},
    )
    expected = [("AE", 1, 1, approx(0.5)), ("ZZ", 3, approx(1 / 3), approx(0.5))]
    assert answer("route_adjusted_airline_rates", raw_flights=flights) == expected


def test_auc_standard_error_uses_delong_placement_values(answer):
    # Five positives outrank every negative and five tie with them: placement values 1 and 1/2.
    outcomes = [(1, 1, 0.9)] * 5 + [(1, 0, 0.1)] * 5 + [(0, 0, 0.1)] * 10
    rows = answer(
        "roc_auc_uncertainty",
        holdout_scores=scores("a", *outcomes) + scores("b", *outcomes[1:]),
    )
    std_err = math.sqrt(10 * 0.25**2 / 9 / 10)
    assert rows == [
        (
            "a",
            10,
            10,
            0.75,
            *map(approx, (std_err, 0.75 - 1.96 * std_err, 0.75 + 1.96 * std_err)),
        )
    ]


def test_runs_are_compared_on_shared_examples_only(answer):
    first_run = scores("B", (1, 1), (1, 1), (0, 0), (0, 1), (1, 0), (1, 1))
    second_run = scores("a", (1, 1), (1, 0), (0, 1), (0, 0), (1, 0), (1, None))
    assert answer(
        "run_disagreement", holdout_scores=first_run + second_run + scores("c", (1, 1))
    ) == [
        ("B", "a", 5, 3, 1, 2, 1, 1, approx(1 / 3)),
        ("B", "c", 1, 0, 1, 0, 0, 0, None),
        ("a", "c", 1, 0, 1, 0, 0, 0, None),
    ]


def test_drift_is_nonzero_only_where_distributions_differ(answer):
    requests = make_request_rows(
        {"distance": -1}, {"distance": 99_999}, {"dep_hour": 24}
    )
    flights = make_flight_rows({"distance": 499.9})
    expected_psi = approx(0.5 * math.log(2) + (0.0001 - 0.5) * math.log(0.0001 / 0.5))
    assert answer(
        "request_drift", raw_flights=flights, trip_requests=requests + requests[:1]
    ) == [
        ("day_of_week", 5, 1, 2, 1, 1, 0),
        ("dep_hour", 8, 1, 2, 1, 1, 0),
        ("distance", 0, 1, 1, 1, 0.5, expected_psi),
        ("distance", 10, 0, 1, 0.0001, 0.5, expected_psi),
        ("month", 6, 1, 2, 1, 1, 0),
    ]


def test_quarantine_reports_first_error_per_line_and_reconciles_counts(
    spark, warehouse
):
    releases = {
        1: [
            "",
            "Month,Airline,Arr Delay",
            '6,"Z,Z", -1.5 ',
            '6,"ZZ',
            "NA,ZZ",
            "6,ZZ,1,",
            "6.,NA,NA",
            " ",
        ],
        2: ["month", "1e3", "1e3", '""'],
        3: ["month"],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in releases.items()
        for line_no, text in enumerate(file_lines)
    ]
    lines_df = create_local_df(
        spark, lines, "file_id bigint, line_no bigint, line_text string"
    )
    assert [
        row[:4] for row in values(quarantine(LineArchive.open(lines_df), warehouse))
    ] == [
        (1, 3, "open_quote", None),
        (1, 4, "too_few_fields", None),
        (1, 5, "too_many_fields", None),
        (1, 6, "bad_number", "month"),
        (2, 1, "bad_number", "month"),
        (2, 2, "bad_number", "month"),
    ]
    counts_df = line_counts_table(warehouse).read()
    columns = ("file_id", "data_lines", "accepted_lines", "faulty_lines")
    assert values(counts_df, *columns) == [(1, 5, 1, 4), (2, 3, 1, 2), (3, 0, 0, 0)]


def test_corrections_to_gold_classifies_every_change_type(answer):
    other_route = {"airline": "AE", "dest": "CCC"}
    flights = make_flight_rows({}, {}, DELAYED_OVERRIDES, {}, other_route)
    corrections = make_correction_rows(
        (1, 1, DELAYED_OVERRIDES),
        (3, 1, {"withdrawn": True}),
        (4, 1, {"cancelled": 1}),
        (5, 1, other_route | {"remarks": "only words"}),
        (6, 1, {}),
    )
    columns = ("record_id", "change", "was_delayed", "is_delayed", "route_delay_rate")
    tables = {"raw_flights": flights, "flight_corrections": corrections}
    assert answer("corrections_to_gold", *columns, **tables) == [
        (1, "restated", 0, 1, 1 / 3),
        (2, "rerated", 0, 0, 1 / 3),
        (3, "removed", 1, 1, 1 / 4),
        (4, "removed", 0, 0, 1 / 4),
        (5, "unchanged", 0, 0, 0),
        (6, "added", None, 0, 1 / 3),
    ]


def test_silver_compaction_reports_counts_per_month(answer):
    flights = make_flight_rows(
        DELAYED_OVERRIDES, {"reported_at": datetime(2023, 8, 1)}, {"fl_date": None}
    )
    rows = answer("silver_compaction", raw_flights=flights)
    assert [row[:-1] for row in rows] == [
        (None, 1, 1, 0, 1, 1),
        (date(2023, 6, 1), 2, 2, 1, 2, 1),
    ]
