"""Corrections: shuffle volume, propagation through layers, version history, and crash recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from latewing.layers import corrections, history
from latewing.layers.bronze import bronze_table
from latewing.layers.gold import build_gold, gold_table
from latewing.layers.silver import build_silver, silver_table
from latewing.plans import corrected_layers
from latewing.sources.datasets import read_table
from latewing.sources.tables import Table
from tests.support import (
    DELAYED_OVERRIDES,
    SimulatedCrash,
    assert_same_rows,
    corrections_like,
    make_reports_df,
    count_shuffled_rows,
    stop_at_call,
    values,
)


def test_updates_shuffle_corrections_but_not_reports(spark, warehouse, at_scale):
    ids = explode(sequence(lit(1).cast("bigint"), lit(20_000)))
    reports_df = make_reports_df(spark, {}).withColumn("record_id", ids)
    assert (
        count_shuffled_rows(
            spark, corrections.store_by_id, bronze_table(warehouse), reports_df
        )
        == 20_000
    )
    corrections.store_route_counts(reports_df, warehouse)
    for day in (1, 2):
        corrections_df = corrections_like(
            spark, *((n * day, day, DELAYED_OVERRIDES) for n in range(1, 11))
        )
        for update in (corrections.merge_corrections, corrections.correct_route_counts):
            with stop_at_call(type(reports_df), "freqItems"):
                assert (
                    count_shuffled_rows(spark, update, corrections_df, warehouse) < 500
                )
    assert bronze_table(warehouse).read().filter("arr_delay > 15").count() == 15
    assert values(
        corrections.route_counts_table(warehouse).read(), "delayed_after"
    ) == [(15,)]


@pytest.mark.parametrize("after", [False, True])
def test_route_count_update_is_idempotent_after_crash(spark, warehouse, after):
    corrections.store_route_counts(make_reports_df(spark, {}, {}), warehouse)
    corrections_df = corrections_like(spark, (1, 1, DELAYED_OVERRIDES), (3, 1, {}))
    with stop_at_call(Table, "replace", 2, after), pytest.raises(SimulatedCrash):
        corrections.correct_route_counts(corrections_df, warehouse)
    counts_df = corrections.correct_route_counts(corrections_df, warehouse)
    assert values(counts_df) == [("AAA", "BBB", 2, 0, 0, 3, 1, 1 / 3)]


def test_layer_update_resumes_after_crash_and_matches_full_rebuild(
    spark, awkward, warehouse
):
    corrected_layers.rebuild_layers(
        read_table(spark, awkward, "raw_flights"), warehouse
    )
    corrections_df = read_table(spark, awkward, "flight_corrections")
    gold = gold_table(warehouse)
    layers = (bronze_table(warehouse), silver_table(warehouse), gold)
    old_gold_df = gold.read()
    with stop_at_call(corrected_layers, "write_gold", after=True), pytest.raises(
        SimulatedCrash
    ):
        corrected_layers.correct_layers(corrections_df, warehouse)
    assert corrected_layers.correct_layers(corrections_df, warehouse) == [
        "corrected_gold",
        "changes",
    ]

    versions = [table.version() for table in layers]
    assert corrected_layers.correct_layers(corrections_df, warehouse) == []
    assert [table.version() for table in layers] == versions
    expected_silver_df = build_silver(layers[0].read())
    assert_same_rows(layers[1].read(), expected_silver_df)
    assert_same_rows(gold.read(), build_gold(expected_silver_df))
    changes_df = corrected_layers.gold_changes_table(warehouse).read()
    assert_same_rows(
        changes_df, corrected_layers.compare_gold(old_gold_df, gold.read())
    )


def test_late_arriving_corrections_are_inserted_into_history_in_order(spark, warehouse):
    history.initialize_history(
        make_reports_df(spark, {"reported_at": datetime(2023, 7, 2)}, {}), warehouse
    )
    latest_df = corrections_like(spark, (1, 9, {"arr_delay": 9.0}))
    late_arriving_df = corrections_like(
        spark, (1, 1, {"arr_delay": 1.0}), (1, 5, {"withdrawn": True})
    )
    for corrections_df in (latest_df, late_arriving_df, late_arriving_df):
        history_df = history.add_corrections(corrections_df, warehouse)
    validity_days = F.day("valid_from"), F.day("valid_to")
    assert values(
        history_df, "record_id", "version_no", "correction_id", "change", *validity_days
    ) == [
        (1, 1, None, "added", 2, 2),
        (1, 2, 101, "replaced", 2, 5),
        (1, 3, 105, "withdrawn", 5, 9),
        (1, 4, 109, "revived", 9, None),
        (2, 1, None, "added", 2, None),
    ]
    expected_by_day = {1: [], 2: [(1, 1.0)], 5: [], 9: [(1, 9.0)]}
    for day, expected_rows in expected_by_day.items():
        snapshot_df = history.bronze_as_of(warehouse, datetime(2023, 7, day))
        assert values(snapshot_df, "record_id", "arr_delay") == [
            *expected_rows,
            (2, 0.0),
        ]
