"""Tests for the silver and gold layers against hand-computed rows, and for incremental loads."""

import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, lit

from latewing.layers import corrections, deliveries
from latewing.layers.bronze import bronze_table
from latewing.layers.corrections import MergeReport
from latewing.layers.flights import clean_flights
from latewing.layers.gold import build_gold, write_gold
from latewing.layers.rates import overall_delay_rate
from latewing.layers.silver import MissingColumnsError, build_silver, normalize_columns
from latewing.schema import OPTIONAL_COLUMNS, REQUIRED_COLUMNS
from latewing.sources.datasets import read_table
from latewing.sources.batches import BatchTable
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    corrections_like,
    make_reports_df,
    stop_at_call,
    values,
)


class TestSilver:
    def test_normalizes_column_names_and_keeps_first_duplicate(self, spark):
        df = spark.range(1).selectExpr("1", "2", "3", "4")
        normalized_df = normalize_columns(
            df.toDF(" Arr Delay ", "DayOfWeek", "ARR_DELAY", "a.b")
        )
        assert normalized_df.first().asDict() == {
            "arr_delay": 1,
            "dayofweek": 2,
            "a.b": 4,
        }

    def test_reports_missing_required_columns_and_skips_missing_optional_columns(
        self, spark
    ):
        reports_df = make_reports_df(spark, {}).drop(*OPTIONAL_COLUMNS)
        assert build_silver(reports_df).columns == ["record_id", *REQUIRED_COLUMNS]
        with pytest.raises(MissingColumnsError, match="day_of_week, diverted"):
            build_silver(
                reports_df.drop("diverted").withColumnRenamed(
                    "day_of_week", "DayOfWeek"
                )
            )

    def test_casts_numeric_strings_and_boolean_flags_without_error(self, spark):
        reports_df = make_reports_df(spark, {}, {}, {}).withColumns(
            {
                "month": lit("NA"),
                "arr_delay": expr("elt(record_id, ' 20 ', 'n/a', '20')"),
                "cancelled": col("record_id") == 3,
                "diverted": lit("False"),
            }
        )
        silver_df = build_silver(reports_df).select(
            "record_id", "month", "arr_delay", "cancelled"
        )
        assert values(silver_df) == [(1, None, 20.0, 0)]

    def test_cleaning_is_idempotent(self, spark, awkward):
        silver_df = build_silver(read_table(spark, awkward, "raw_flights"))
        assert_same_rows(build_silver(silver_df), silver_df)


class TestGold:
    @pytest.fixture
    def silver(self, spark):
        return_flight = {
            "origin": "BBB",
            "dest": "AAA",
            "airline": "AE",
            "day_of_week": 2,
        }
        reports_df = make_reports_df(
            spark,
            {"arr_delay": 15.0},
            {
                "arr_delay": 16.0,
                "day_of_week": 6,
                "crs_dep_time": 2300,
                "crs_arr_time": 130,
            },
            {
                "airline": "AE",
                "day_of_week": 7,
                "crs_dep_time": 559,
                "crs_arr_time": 700,
            },
            {"airline": None, "arr_delay": 60.0},
            {
                **return_flight,
                "arr_delay": 40.0,
                "crs_dep_time": 2400,
                "crs_arr_time": 200,
            },
            {**return_flight, "arr_delay": 90.0, "cancelled": 1},
            {**return_flight, "arr_delay": 90.0, "diverted": None},
            {**return_flight, "arr_delay": math.nan},
            {**return_flight, "crs_dep_time": None},
        )
        return build_silver(reports_df)

    def test_delay_rates_include_flights_dropped_from_gold(self, silver):
        columns = ("record_id", "is_delayed", "dep_hour", "time_of_day", "is_weekend")
        measures = (
            "sched_duration",
            "sched_minutes",
            "route_delay_rate",
            "airline_delay_rate",
        )
        assert values(build_gold(silver), *columns, *measures) == [
            (1, 0, 8, "morning", 0, 230, 150, 0.5, 0.5),
            (2, 1, 23, "evening", 1, -2170, 150, 0.5, 0.5),
            (3, 0, 5, "night", 1, 141, 61, 0.5, 1 / 3),
            (5, 1, 24, "evening", 0, -2200, 120, 0.5, 1 / 3),
        ]

    def test_write_reports_row_count_and_delay_rate(self, silver, warehouse):
        report = write_gold(silver, warehouse)
        assert (report.table.rows, len(report.table.preview), report.delay_rate) == (
            4,
            4,
            0.5,
        )

    def test_delay_rate_is_none_for_empty_input(self, spark):
        assert overall_delay_rate(clean_flights(make_reports_df(spark))) is None


class TestCorrections:
    @pytest.fixture
    def issue(self, spark):
        return partial(corrections_like, spark)

    def test_merge_reports_counts_and_ignores_stale_or_duplicate_corrections(
        self, spark, warehouse, issue
    ):
        table = bronze_table(warehouse)
        table.replace(make_reports_df(spark, {}, {}, {}))
        newer_df = issue(
            (1, 5, {"arr_delay": 50.0}), (2, 5, {"withdrawn": True}), (8, 5, {})
        )
        older_df = issue((1, 1, {"withdrawn": True}), (2, 1, {"arr_delay": 99.0}))
        expected = [(1, 105, 50.0), (3, None, 0.0), (8, 805, 0.0)]

        assert corrections.merge_corrections(newer_df, warehouse) == MergeReport(
            1, 1, 1
        )
        for batch_df in (newer_df, older_df):
            assert corrections.merge_corrections(batch_df, warehouse) == MergeReport(
                0, 0, 0
            )
            assert (
                values(table.read(), "record_id", "correction_id", "arr_delay")
                == expected
            )
        reinsert_report = corrections.merge_corrections(issue((2, 9, {})), warehouse)
        assert reinsert_report == MergeReport(replaced=0, added=1, withdrawn=0)

    def test_route_counts_update_across_correction_batches(
        self, spark, warehouse, issue
    ):
        reports_df = make_reports_df(spark, {"arr_delay": 30.0}, {})
        corrections.store_route_counts(reports_df, warehouse)
        to_ccc_df = issue((1, 1, {"dest": "CCC"}))
        to_ddd_df = issue((1, 2, {"dest": "DDD"}))
        for batch_df in (to_ccc_df, to_ddd_df, to_ddd_df, to_ccc_df):
            counts_df = corrections.correct_route_counts(batch_df, warehouse)
        assert values(counts_df) == [
            ("AAA", "BBB", 2, 1, 0.5, 1, 0, 0.0),
            ("AAA", "DDD", 0, 0, None, 1, 0, 0.0),
        ]


def test_monthly_loads_resume_after_crash_and_match_full_load(spark, warehouse):
    reports_df = make_reports_df(
        spark,
        {},
        {"reported_at": datetime(2023, 7, 1)},
        {"reported_at": datetime(2023, 7, 31, 23, 59), "fl_date": date(2023, 7, 30)},
        {"reported_at": datetime(2023, 9, 1), "fl_date": None},
        {"reported_at": datetime(2023, 10, 1), "cancelled": 1},
    )
    bronze = deliveries.store_deliveries(reports_df, warehouse)
    table = deliveries.monthly_silver_table(warehouse)
    with stop_at_call(BatchTable, "append", 2), pytest.raises(SimulatedCrash):
        deliveries.load_deliveries(bronze, warehouse)
    june_files = table.read().inputFiles()

    loaded_months = deliveries.load_deliveries(bronze, warehouse)
    assert loaded_months == ["2023-07-01", "2023-09-01", "2023-10-01"]
    assert deliveries.load_deliveries(bronze, warehouse) == []
    assert set(june_files) < set(table.read().inputFiles())
    assert all("flight_month=2023-06-01" in path for path in june_files)
    full_load_df = build_silver(reports_df)
    assert_same_rows(table.read().select(*full_load_df.columns), full_load_df)
