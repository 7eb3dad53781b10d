"""Boundary-value tests for column expressions."""

import csv
import math
import random

import pytest
from pyspark.sql.functions import col, transform

from latewing.functions import advice, csv_text, schedule
from latewing.functions.basics import clamp, has_missing_values
from latewing.session import create_local_df
from tests.support import session_settings, values


def evaluate(spark, expression, arg_types, cases):
    """Map each case (a value or tuple matching ``arg_types``) to the result of ``expression``."""
    columns = [f"argument_{i}" for i in range(len(arg_types))]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in zip(columns, arg_types))
    rows = [
        dict(zip(columns, case if len(arg_types) > 1 else [case])) for case in cases
    ]
    results = (
        create_local_df(spark, rows, schema)
        .select(expression(*map(col, columns)))
        .collect()
    )
    return {case: row[0] for case, row in zip(cases, results)}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("expression", "kinds", "expected"),
    [
        (
            schedule.is_delayed,
            ["double"],
            {15.0: 0, 15.01: 1, -3.0: 0, None: None, math.nan: None},
        ),
        (
            schedule.dep_hour,
            ["double"],
            {859: 8, 2400: 24, -1: 0, -150: -1, 1e30: None, None: None},
        ),
        (
            schedule.time_of_day,
            ["int"],
            {5: "night", 6: "morning", 12: "afternoon", 17: "afternoon", 18: "evening"}
            | {None: "evening"},
        ),
        (schedule.is_weekend, ["double"], {5: 0, 6: 1, 7: 1, 6.5: 0, 9: 0, None: 0}),
        (
            schedule.clock_duration,
            ["double", "double"],
            {
                (800, 1030): 230,
                (2300, 130): -2170,
                (0, 2400): 0,
                (1.5, 0): -1,
                (None, 1): None,
            },
        ),
        (
            schedule.minutes_duration,
            ["int", "int"],
            {
                (800, 1030): 150,
                (2300, 130): 150,
                (2400, 200): 120,
                (-150, 0): 110,
                (5, 5): 0,
            },
        ),
        (
            advice.verdict,
            ["int", "double"],
            {
                (1, 0.8): "HIGH RISK OF DELAY",
                (1, 0.75): "MODERATE DELAY RISK",
                (0, 0.9): "ON-TIME LIKELY",
                (2, 0.9): "ON-TIME LIKELY",
            },
        ),
        (
            advice.shown_percent,
            ["int", "double"],
            {
                (1, 0.8): 80,
                (1, 0.625): 62,
                (1, 0.875): 88,
                (0, 0.25): 75,
                (1, 1e12): None,
            },
        ),
        (
            advice.headline,
            ["int", "double"],
            {
                (1, 0.8): "HIGH RISK OF DELAY (80% probability)",
                (0, 0.25): "ON-TIME LIKELY (75% confidence)",
            },
        ),
        (advice.gauge, ["double"], {0.8125: 81.2, 0.9375: 93.8, 1.0: 100.0}),
        (advice.risk_band, ["double"], {0.399: "low", 0.4: "medium", 0.6: "high"}),
        (
            csv_text.parse_number,
            ["string"],
            {"0830": 830.0, " -4.50 ": -4.5, "+3": 3.0}
            | dict.fromkeys(
                ["NA", "NaN", "1e3", ".5", "5.", "1d", "\t1", "1\n", "9" * 400, ""]
            ),
        ),
        (
            csv_text.parse_flag,
            ["string"],
            {"False": 0.0, "TRUE": 1.0, "0.00": 0.0, "2": 2.0, "no": None, "t": None},
        ),
        (
            csv_text.normal_name,
            ["string"],
            {
                "\t Arr  Delay ": "arr__delay",
                "DayOfWeek": "dayofweek",
                "ÉTÉ X": "été_x",
            },
        ),
        (
            lambda number: clamp(number, 0, 10),
            ["double"],
            {-1: 0, 3.5: 3.5, 11: 10, None: None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_boundary_values(spark, ansi, expression, kinds, expected):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, expression, kinds, list(expected)) == expected


def test_nan_string_is_not_treated_as_missing(spark):
    df = create_local_df(
        spark, [{"code": "NaN", "delay": math.nan}], "code string, delay double"
    )
    assert values(
        df, has_missing_values(df, ["code"]), has_missing_values(df, ["delay"])
    ) == [(False, True)]


def test_field_parsing_matches_csv_module_on_truncated_lines(spark):
    # Synthetic lines, deliberately truncated at every character position.
    rng = random.Random(1)
    fields = ["", "a", " b ", '""', '"c,d"', '"e ""f"" g"', '""""', '","', "h\\", "é🛫"]
    full_lines = [",".join(rng.choices(fields, k=5)) for _ in range(60)]
    lines = sorted(
        {line[:end] for line in full_lines for end in range(1, len(line) + 1)} - {" "}
    )
    expected = {line: next(csv.reader([line])) for line in lines}

    def split_and_unquote(line):
        return transform(csv_text.raw_fields(line), csv_text.unquote)

    assert evaluate(spark, split_and_unquote, ["string"], lines) == expected

    def split_with_empty_as_null(line):
        return transform(csv_text.raw_fields(line), csv_text.field_text)

    actual = evaluate(spark, split_with_empty_as_null, ["string"], lines)
    assert actual == {
        line: [text or None for text in texts] for line, texts in expected.items()
    }


def test_split_preserves_very_long_field(spark):
    long_text = 'said ""late"", ' * 20_000
    (fields,) = evaluate(
        spark, csv_text.raw_fields, ["string"], [f'1,"{long_text}",2']
    ).values()
    assert fields == ["1", f'"{long_text}"', "2"]
