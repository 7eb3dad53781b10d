"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed CSV lines and JSON replies. Values are
sampled from short lists, so ties, duplicate keys and hot keys are common.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from latewing.schema import (
    CAUSE_COLUMNS,
    CODE_COLUMNS,
    CORE_COLUMNS,
    FLAG_COLUMNS,
    REPORT_TYPES,
)
from tests.support import AIRLINE_LOOKUP_ROWS

_ARROW_TYPES = {
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "time": pa.timestamp("us"),
}


def _fields(**column_types):
    return [
        (name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in column_types.items()
    ]


SCHEMAS = {
    "raw_flights": _fields(record_id="bigint", **REPORT_TYPES, reported_at="time"),
    "flight_corrections": _fields(
        correction_id="bigint",
        record_id="bigint",
        issued_at="time",
        withdrawn="boolean",
        **REPORT_TYPES,
    ),
    "landing_lines": _fields(file_id="bigint", line_no="bigint", line_text="string"),
    "trip_requests": _fields(
        request_id="bigint",
        requested_at="time",
        **dict.fromkeys(
            ("airline_name", "origin", "dest", "month_name", "day_name"), "string"
        ),
        **dict.fromkeys(("dep_hour", "distance", "sched_duration"), "int"),
    ),
    "endpoint_replies": _fields(
        reply_id="bigint",
        request_id="bigint",
        replied_at="time",
        http_status="int",
        reply_body="string",
    ),
    "holdout_scores": _fields(
        example_id="bigint",
        run_id="string",
        airline="string",
        true_label="int",
        prediction="int",
        probability="double",
    ),
    "model_runs": _fields(
        run_id="string",
        run_name="string",
        started_at="time",
        params=pa.struct(_fields(n_estimators="int", max_depth="int")),
        features=pa.list_(pa.string()),
        metrics=pa.struct(_fields(roc_auc="double")),
    ),
    "model_versions": _fields(
        model_name="string",
        model_version="bigint",
        run_id="string",
        stage="string",
        created_at="time",
    ),
    "form_airlines": _fields(
        airline_name="string", airline="string", list_position="int"
    ),
    "form_airports": _fields(airport="string", list_position="int"),
}

# One minute before the daylight saving time gap in the tests' session time zone.
DST_TRANSITION = datetime(2023, 3, 12, 1, 59)

INT_MAX = 2**31 - 1
AIRPORTS = ["AAA"] * 5 + ["BBB"] * 3 + ["CCC", "DDD", "EEE"]
# The last two sort one way by code point and the other way in UTF-16.
EDGE_CASE_CODES = [
    None,
    None,
    "",
    " AAA",
    "aaa",
    "NA",
    "NaN",
    "007",
    'a"b',
    "Ａ",
    "\U0001f6eb",
]
EDGE_CASE_NUMBERS = [None, math.nan, -0.0]

REPLY_BODIES = [
    '{"predictions": [{"label": 1, "probability": 0.8123456789012345}]}',
    '{"predictions": [{"label": 1, "probability": 0.625}, {"label": 0}]}',
    '{"predictions": [{"label": 1, "probability": 0.75}]}',
    '{"predictions": [{"label": 0, "probability": 0.4}]}',
    '{"predictions": [{"0": 0, "1": 6e-1}]}',
    '{"predictions": [{"0": 0, "1": 0.1, "label": "1.9", "probability": "0.875"}]}',
    '{"predictions": [{"label": -0.9, "probability": -3}]}',
    '{"predictions": [{"label": 2, "probability": 1e12}]}',
    '{"predictions": [{"Label": 1, "PROBABILITY": 0.9}]}',
    '{"predictions": [{"label": null, "0": 1}]}',
    '{"predictions": [{"label": 1, "probability": null, "1": 0.9}]}',
    '{"predictions": [{"label": 3000000000}]}',
    '{"predictions": [{"label": 1, "probability": "NaN"}]}',
    '{"predictions": [{"label": 1, "probability": "1e999"}]}',
    '{"predictions": [{"label": true}]}',
    '{"predictions": [{"label": [1]}]}',
    '{"predictions": [{}]}',
    ' {\n  "note": "é",\n  "predictions": [ 1 ]\n}\n',
    '{"predictions": [0.7]}',
    '{"predictions": ["1"]}',
    '{"predictions": ["1d"]}',
    '{"predictions": ["{}"]}',
    '{"predictions": [null]}',
    '{"predictions": [[1]]}',
    '{"predictions": []}',
    '{"predictions": null}',
    '{"predictions": "[1]"}',
    '{"predictions": "[]"}',
    '{"predictions": 1}',
    '{"predictions": {}}',
    '{"predictions": {"0": 1}}',
    '{"Predictions": [1]}',
    '{"predictions": [1]} trailing text',
    '{"predictions": [1]}, {"predictions": [0]}',
    '{"predictions": [1]}]',
    "{'predictions': [1]}",
    '{"predictions": [{"label": 1, "probab',
    '[{"predictions": [1]}]',
    "{}",
    "null",
    "<html>waking up</html>",
    "",
    None,
]


def tables(seed=7):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    requests = _generate_requests(rng)
    return {
        "raw_flights": _flights(rng),
        "flight_corrections": _with_copies(rng, _generate_corrections(rng)),
        "landing_lines": _generate_landing_lines(rng),
        "trip_requests": _with_copies(rng, requests),
        "endpoint_replies": _with_copies(rng, _replies(rng, requests)),
        "holdout_scores": _generate_scores(rng),
        "model_runs": _generate_runs(rng),
        "model_versions": _versions(rng),
        "form_airlines": AIRLINE_LOOKUP_ROWS,
        "form_airports": [
            {"airport": airport, "list_position": position}
            for airport, position in {"CCC": 0, "AAA": 3, "BBB": 1, "XXX": 99}.items()
        ],
    }


def write(folder, rows_by_table):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def _sample_with_edge_cases(rng, typical_values, edge_cases, odd_share=0.06):
    return rng.choice(edge_cases if rng.random() < odd_share else typical_values)


def _with_copies(rng, rows):
    """Add duplicates and shuffle the rows, with one row making up a third of the result."""
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    with_duplicates += rows[:1] * (len(with_duplicates) // 2)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_report(rng):
    hhmm_times = [1, 559, 600, 859, 900, 1159, 1200, 1759, 1800, 2300, 2400]
    invalid_times = [None, -1, -150, 875, 9999, INT_MAX, -INT_MAX]
    delays = [-20.0, 0.0, 15.0, 15.5, 16.0, 40.0, 300.0]
    dates = [
        date(2023, 2, 26) + timedelta(days=n)
        for n in (0, 1, 2, 3, 6, 7, 11, 29, 30, 40)
    ]
    return {
        "fl_date": _sample_with_edge_cases(rng, dates, [None, date(1969, 12, 31)]),
        "month": _sample_with_edge_cases(rng, range(1, 13), [None, 13, -1]),
        "day_of_week": _sample_with_edge_cases(rng, range(1, 8), [None, 0, 9]),
        "airline": _sample_with_edge_cases(
            rng, ["ZZ", "ZZ", "AE", "MJ"], EDGE_CASE_CODES
        ),
        "flight_number": _sample_with_edge_cases(rng, [1, 1, 2, 3], [None]),
        "tail_number": _sample_with_edge_cases(
            rng, ["T1", "T1", "T2", "T3", "T4"], [None, ""]
        ),
        "origin": _sample_with_edge_cases(rng, AIRPORTS, EDGE_CASE_CODES),
        "dest": _sample_with_edge_cases(rng, AIRPORTS, EDGE_CASE_CODES),
        "crs_dep_time": _sample_with_edge_cases(rng, hhmm_times, invalid_times),
        "crs_arr_time": _sample_with_edge_cases(rng, hhmm_times, invalid_times),
        "dep_time": _sample_with_edge_cases(rng, hhmm_times, invalid_times),
        "dep_delay": _sample_with_edge_cases(rng, delays, EDGE_CASE_NUMBERS),
        "arr_delay": _sample_with_edge_cases(rng, delays, EDGE_CASE_NUMBERS),
        "distance": _sample_with_edge_cases(
            rng, [-5.0, 0.0, 499.0, 500.0, 2475.0, 1e12], EDGE_CASE_NUMBERS
        ),
        **{
            flag: _sample_with_edge_cases(rng, [0], [None, 1, 2, -1])
            for flag in FLAG_COLUMNS
        },
        **{
            cause: rng.choice([5.0, 12.5, 30.0, -3.0, *EDGE_CASE_NUMBERS])
            for cause in CAUSE_COLUMNS
        },
        "remarks": _sample_with_edge_cases(rng, [None], ["", "two\nlines", "x" * 5000]),
    }


def _flights(rng):
    lags = [timedelta(hours=hours) for hours in (-30, 0, 5, 24, 72, 800)]
    lags.append(timedelta(hours=72, microseconds=-1))
    flights = []
    for record_id in rng.sample(range(-300, 1200), 900):
        report = _generate_report(rng)
        midnight = datetime.fromordinal(
            (report["fl_date"] or date(2023, 3, 1)).toordinal()
        )
        reported_at = midnight + rng.choice(lags)
        flights.append({"record_id": record_id, **report, "reported_at": reported_at})
    return flights


def _generate_corrections(rng):
    return [
        {
            "correction_id": correction_id,
            "record_id": _sample_with_edge_cases(
                rng, range(-50, 100), [5], odd_share=0.3
            ),
            "issued_at": DST_TRANSITION
            + timedelta(minutes=rng.choice([0, 30, 61, 90])),
            "withdrawn": rng.choice([True, False, False, None]),
            **_generate_report(rng),
        }
        for correction_id in rng.sample(range(-100, 400), 300)
    ]


def _generate_field(rng, column):
    if column in CODE_COLUMNS:
        edge_cases = [
            "",
            '""',
            "NA",
            " AAA ",
            "007",
            '"A,B"',
            '"say ""hi"""',
            "back\\slash",
            "#1",
            "é",
        ]
        return _sample_with_edge_cases(rng, [*AIRPORTS, '"AAA"'], edge_cases, 0.15)
    if column in FLAG_COLUMNS:
        return _sample_with_edge_cases(
            rng, ["0", "0.00", "False", "false", "-0"], ["TRUE", "1", "", "no"]
        )
    edge_cases = [
        "",
        "NA",
        "n/a",
        " ",
        " 12 ",
        '"7"',
        "1e3",
        ".5",
        "5.",
        "NaN",
        "+3",
        "9" * 25,
        "9" * 400,
    ]
    return _sample_with_edge_cases(
        rng, ["6", "7", "0830", "2300", "15", "16.5", "-4.00"], edge_cases, 0.03
    )


def _generate_landing_lines(rng):
    def generate_line(columns):
        line = ",".join(_generate_field(rng, name) for name in columns)
        malformed = [
            line[: rng.randrange(len(line))],
            f"{line},extra,",
            f'{line},"open',
            "",
            "  ",
        ]
        return _sample_with_edge_cases(rng, [line], [*malformed, "\t", ","], 0.15)

    def generate_csv(columns, format_header=str, num_rows=60):
        header = ",".join(map(format_header, columns))
        return [header, *(generate_line(columns) for _ in range(num_rows))]

    reversed_columns = CORE_COLUMNS[::-1]
    base_csv = generate_csv(CORE_COLUMNS, num_rows=200)
    files = {
        1: [*base_csv, base_csv[0], base_csv[5]],
        -2: [
            "",
            "   ",
            *generate_csv(
                reversed_columns, lambda name: f" {name.replace('_', ' ').title()}\t"
            ),
        ],
        3: generate_csv(
            (*CORE_COLUMNS, "airline", "month"), lambda name: f'"{name.upper()}"'
        ),
        4: generate_csv(
            CORE_COLUMNS, lambda name: name.title().replace("_", ""), num_rows=10
        ),
        5: generate_csv(("file_id", "", "a.b", "c`d", "record_id", *CORE_COLUMNS[:14])),
        6: generate_csv(CORE_COLUMNS, num_rows=0),
        7: ["", " "],
        8: [
            'whole,part,truth,day,no day,padded,"never, ever",huge',
            f"+1,1,TRUE,2024-02-29,2023-02-29, 1,,{'9' * 30}",
            '-007,"2.50",false,2024-12-31,2024-01-01,2,"",1',
            ",,,",
        ],
        2
        ** 62: [
            "airline",
            "ZZ",
            '"cut ""short',
            '"',
            '"""',
            "ZZ,surplus",
            "#2",
            "Z\rZ",
        ],
    }
    lines = [
        {"file_id": file_id, "line_no": 3 * index - 4, "line_text": text}
        for file_id, file_lines in files.items()
        for index, text in enumerate(file_lines)
    ]
    return rng.sample(lines, len(lines))


def _generate_requests(rng):
    names = [row["airline_name"] for row in AIRLINE_LOOKUP_ROWS]
    time_offsets = [
        timedelta(seconds=n) for n in (0, 30, 3650, -7141, -7140, 86400 * 5)
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": DST_TRANSITION + rng.choice(time_offsets),
            "airline_name": _sample_with_edge_cases(
                rng, names, [None, "", "Aéronette (AE)", "n" * 3000]
            ),
            "origin": _sample_with_edge_cases(
                rng, AIRPORTS, [*EDGE_CASE_CODES, "XXX"], 0.2
            ),
            "dest": _sample_with_edge_cases(
                rng, ["BBB", "BBB", "CCC", "DDD", "ZZZ"], EDGE_CASE_CODES, 0.2
            ),
            "month_name": _sample_with_edge_cases(
                rng, ["January", "June", "December"], [None, "june", "June "]
            ),
            "day_name": _sample_with_edge_cases(
                rng, ["Monday", "Friday", "Saturday", "Sunday"], [None, "Fri"]
            ),
            "dep_hour": _sample_with_edge_cases(rng, [0, 8, 9, 23], [None, -1, 24]),
            "distance": _sample_with_edge_cases(
                rng, [0, -10, 1650, 1875, 2475, 5000, INT_MAX], [None]
            ),
            "sched_duration": _sample_with_edge_cases(
                rng, [0, -INT_MAX, 330, 480, 600, 601], [None]
            ),
        }
        for request_id in range(-20, 380)
    ]


def _replies(rng, requests):
    latencies_us = [
        0,
        0,
        999,
        1_500_000,
        45_000_000,
        60_000_000,
        60_000_001,
        -1,
        3_600_000_000,
    ]
    unlogged_request = {"request_id": 9999, "requested_at": DST_TRANSITION}
    eligible = [row for row in requests if row["requested_at"] < datetime(2023, 3, 15)]
    replies = []
    for reply_id in rng.sample(range(900), 900):
        request = _sample_with_edge_cases(
            rng, [*eligible, unlogged_request], eligible[:1], odd_share=0.35
        )
        replies.append(
            {
                "reply_id": reply_id,
                "request_id": request["request_id"],
                "replied_at": request["requested_at"]
                + timedelta(microseconds=rng.choice(latencies_us)),
                "http_status": _sample_with_edge_cases(
                    rng, [200], [None, 399, 400, 599, 600], 0.15
                ),
                "reply_body": _sample_with_edge_cases(
                    rng, REPLY_BODIES[:8], REPLY_BODIES, 0.7
                ),
            }
        )
    return replies


def _generate_scores(rng):
    samplers_by_run = {
        "smooth": lambda label: rng.betavariate(2 + label, 3),
        "Coarse": lambda label: rng.choice(
            [0.0, -0.0, 0.1, 0.3, 0.7, 1.0, float(label)]
        ),
        "narrow": lambda label: 0.5 + (rng.randrange(40) + 9 * label) * 2.0**-53,
        "constant": lambda label: 0.5,
        "Ａ dirty": lambda label: rng.choice([None, math.nan, -0.5, 1.5, rng.random()]),
        "\U0001f6eb silent": lambda label: None,
        "one class": lambda label: rng.random(),
    }
    scores = []
    for run_id, sample_probability in samplers_by_run.items():
        for example_id in rng.sample(range(600), 600 if run_id == "smooth" else 200):
            label = 0 if run_id == "one class" else rng.choice([0, 0, 1])
            scores.append(
                {
                    "example_id": example_id,
                    "run_id": run_id,
                    "airline": _sample_with_edge_cases(
                        rng, ["ZZ", "ZZ", "AE", None], EDGE_CASE_CODES
                    ),
                    "true_label": _sample_with_edge_cases(rng, [label], [None, 2]),
                    "prediction": _sample_with_edge_cases(
                        rng, [0, label, label, 1 - label], [None, -1]
                    ),
                    "probability": sample_probability(label),
                }
            )
    return scores


def _generate_runs(rng):
    logged_metrics = [
        {"roc_auc": auc} for auc in (0.7, 0.6, -0.1, 0.0, *EDGE_CASE_NUMBERS)
    ]
    return [
        {
            "run_id": f"run-{index}",
            "run_name": rng.choice(
                ["RandomForest", "randomforest", "GradientBoosting", None]
            ),
            "started_at": DST_TRANSITION + timedelta(minutes=rng.choice([0, 30, 70])),
            "params": rng.choice(
                [None, {"max_depth": 5}, {"n_estimators": 9, "max_depth": 3}]
            ),
            "features": rng.choice([None, [], ["month", None]]),
            "metrics": _sample_with_edge_cases(rng, logged_metrics, [None], 0.2),
        }
        for index in range(60)
    ]


def _versions(rng):
    run_ids = [f"run-{index}" for index in range(70)]
    return [
        {
            "model_name": name,
            "model_version": version,
            "run_id": (
                None
                if name == "unrated"
                else _sample_with_edge_cases(rng, run_ids, [None])
            ),
            "stage": rng.choice(
                ["None", "Staging", "Production", "production", "Archived", None]
            ),
            "created_at": DST_TRANSITION,
        }
        for name, count in {"delay": 40, "Delay": 1, "": 3, "unrated": 4}.items()
        for version in rng.sample(range(-2, 50), count)
    ]
