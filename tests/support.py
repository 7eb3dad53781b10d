"""Helpers for building small inputs and for comparing results."""

import itertools
import math
import time
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa

from latewing.operators.lookup import BROADCAST_LIMIT_SETTING
from latewing.schema import CORRECTION_SCHEMA, FLIGHT_SCHEMA, REQUEST_SCHEMA
from latewing.session import create_local_df
from latewing.training.classifiers import Boosting, Forest

# Disable broadcast joins and partition coalescing so small inputs exercise large-scale code paths.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Fast model configs for tests that don't depend on accuracy.
QUICK_FOREST = Forest(trees=6, max_depth=5)
QUICK_CANDIDATES = (QUICK_FOREST, Boosting(stages=3, max_depth=2))

AIRLINE_LOOKUP_SCHEMA = "airline_name string, airline string, list_position int"
AIRPORT_LOOKUP_SCHEMA = "airport string, list_position int"

# All carriers, flights and requests in the tests are synthetic.
AIRLINE_LOOKUP_ROWS = [
    {"airline_name": "Zephyrine Air (ZZ)", "airline": "ZZ", "list_position": 0},
    {"airline_name": "Aéronette (AE)", "airline": "AE", "list_position": 1},
    {"airline_name": "Mistrale Jet (MJ)", "airline": "MJ", "list_position": 2},
    {"airline_name": "Never Flown (NF)", "airline": "NF", "list_position": 3},
]

DEFAULT_FLIGHT = {
    "fl_date": date(2023, 6, 2),
    "month": 6,
    "day_of_week": 5,
    "airline": "ZZ",
    "flight_number": 1,
    "tail_number": "T1",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 800,
    "crs_arr_time": 1030,
    "dep_delay": 0.0,
    "arr_delay": 0.0,
    "cancelled": 0,
    "diverted": 0,
    "distance": 2475.0,
    "reported_at": datetime(2023, 6, 2, 18),
}

DELAYED_OVERRIDES = {"arr_delay": 16.0}

DEFAULT_REQUEST = {
    "requested_at": datetime(2024, 1, 5, 12),
    "airline_name": "Aéronette (AE)",
    "origin": "AAA",
    "dest": "BBB",
    "month_name": "June",
    "day_name": "Friday",
    "dep_hour": 8,
    "distance": 2475,
    "sched_duration": 330,
}


def make_flight_rows(*overrides):
    """Build one flight report per dict of ``DEFAULT_FLIGHT`` overrides, with IDs from 1."""
    return [
        {"record_id": n, **DEFAULT_FLIGHT, **fields}
        for n, fields in enumerate(overrides, 1)
    ]


def make_request_rows(*overrides):
    """Build one trip request per dict of ``DEFAULT_REQUEST`` overrides, with IDs from 1."""
    return [
        {"request_id": n, **DEFAULT_REQUEST, **fields}
        for n, fields in enumerate(overrides, 1)
    ]


def make_correction_rows(*entries):
    """Build corrections from (record ID, issue day in July, ``DEFAULT_FLIGHT`` overrides)."""
    return [
        {
            **DEFAULT_FLIGHT,
            "correction_id": 100 * record_id + day,
            "record_id": record_id,
            "issued_at": datetime(2023, 7, day),
            **overrides,
        }
        for record_id, day, overrides in entries
    ]


def make_reports_df(spark, *overrides):
    return create_local_df(spark, make_flight_rows(*overrides), FLIGHT_SCHEMA)


def make_requests_df(spark, *overrides):
    return create_local_df(spark, make_request_rows(*overrides), REQUEST_SCHEMA)


def corrections_like(spark, *entries):
    return create_local_df(spark, make_correction_rows(*entries), CORRECTION_SCHEMA)


def make_airline_lookup_df(spark):
    return create_local_df(spark, AIRLINE_LOOKUP_ROWS, AIRLINE_LOOKUP_SCHEMA)


def values(df, *columns):
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row) for row in selected_df.collect()), key=_sort_key)


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert two DataFrames or Arrow tables have the same schema and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, _normalize_arrow_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_arrow_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = [
        (s > negatives).mean() + (s == negatives).mean() / 2
        for s in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def get_executed_plan(df):
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, job, *args):
    """Run a job and return the total number of shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, job, *args)
    )


def measure_leftover_shuffle_bytes(spark, job, *args):
    """Run a job and return the size in bytes of the shuffle files it left on disk."""

    def get_shuffle_file_sizes():
        manager = spark._jsc.sc().env().blockManager().diskBlockManager()
        local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
        paths = (
            str(path)
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        )
        return {path: spark._jvm.java.io.File(path).length() for path in paths}

    existing_files = get_shuffle_file_sizes()
    job(*args)
    # Executors delete shuffle files asynchronously.
    time.sleep(1)
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def collect_stage_metrics(spark, job, *args):
    """Run a job and return Spark's metrics for each of its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "measured")
    job(*args)
    sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_call(owner, name, number=1, after=False):
    """Raise ``SimulatedCrash`` just before or after the nth call to a function or method."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("made-up stop")

    with mock.patch.object(owner, name, inject_crash):
        yield


def _normalize_arrow_type(arrow_type):
    if pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type):
        return [_normalize_arrow_type(arrow_type.value_type)]
    return str(arrow_type).removeprefix("large_").removesuffix("_view")


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        zip(*(table[field.name].to_pylist() for field in fields_floats_last)),
        key=_sort_key,
    )


def _sort_key(row):
    def null_safe_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, value)

    return [null_safe_key(value) for value in row]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
