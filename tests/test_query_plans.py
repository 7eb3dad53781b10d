"""Check scans and shuffles in the physical plans of the highest-volume queries."""

import re

import pytest

from latewing.evaluation.queries import approx_roc_auc
from latewing.layers.flights import clean_flights
from latewing.layers.gold import build_gold
from latewing.layers.silver import build_silver
from latewing.quality.queries import layer_row_counts, raw_column_profile
from latewing.reports import estimates
from latewing.reports import queries as reports
from latewing.serving import queries as serving
from latewing.sources.datasets import read_table
from latewing.training import queries as training
from tests.support import get_executed_plan, session_settings


@pytest.fixture
def bronze(spark, tiny_data):
    return read_table(spark, tiny_data, "raw_flights")


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def test_cleaning_pushes_down_filters_and_does_not_shuffle(spark, bronze):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = re.search(
            r"PushedFilters: \[(.*?)\]", get_executed_plan(clean_flights(bronze))
        )[1]
    assert (
        "(cancelled,0)" in pushed_filters and "IsNotNull(arr_delay)" in pushed_filters
    )
    assert count_shuffles(clean_flights(bronze)) == 0


def test_report_prunes_unused_columns(spark, tiny_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.worst_routes(spark, tiny_data))
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*?)>", plan)[1])
    )
    assert scanned_columns == {
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
        "distance",
        "cancelled",
        "diverted",
    }


def test_gold_feature_matrix_and_split_do_not_shuffle_flights(spark, tiny_data, bronze):
    assert count_shuffles(build_gold(build_silver(bronze))) == 0
    assert count_shuffles(training.feature_matrix(spark, tiny_data)) == 0
    assert count_shuffles(training.stratified_split(spark, tiny_data)) == 0


@pytest.mark.parametrize(
    "query",
    [
        layer_row_counts,
        raw_column_profile,
        reports.delay_rate_cube,
        reports.delay_cause_shares,
        reports.travel_tip_evidence,
        reports.approx_network_size,
        approx_roc_auc,
        serving.reply_decoding,
        serving.frequent_requested_routes,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_single_scan_and_no_python_udfs_or_joins(
    spark, tiny_data, query, monkeypatch
):
    # Materializing the result would hide the plan that computes it.
    monkeypatch.setattr(estimates, "materialize", lambda df: df)
    plan = get_executed_plan(query(spark, tiny_data))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Join|Cartesian", plan)
