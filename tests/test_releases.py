"""Tests for model monitoring and retraining on new releases, and for catalog publication."""

import pytest

from latewing.layers import sql as layers_sql
from latewing.layers.flights import clean_flights
from latewing.plans import publication, queries, releases
from latewing.schema import REQUIRED_COLUMNS
from latewing.sources.datasets import read_table
from latewing.streaming import sql as streaming_sql
from latewing.training.encoder import DurationUnit
from latewing.training.model import DelayModel
from latewing.training.registry import ModelRegistry
from tests.support import (
    DELAYED_OVERRIDES,
    DEFAULT_FLIGHT,
    QUICK_FOREST,
    SimulatedCrash,
    make_reports_df,
    run_sql,
    stop_at_call,
    values,
)

OTHER_ROUTE_OVERRIDES = {
    "dest": "CCC",
    "airline": "AE",
    "distance": 100.0,
    "crs_dep_time": 2000,
}


def test_monthly_metrics_count_unseen_categories(spark, warehouse):
    history_df = clean_flights(
        make_reports_df(spark, *[{}, DELAYED_OVERRIDES | OTHER_ROUTE_OVERRIDES] * 20)
    )
    model = DelayModel.fit(QUICK_FOREST, history_df, DurationUnit.CLOCK)
    version = ModelRegistry(warehouse).add(QUICK_FOREST, model)
    new_flights = [
        {},
        DELAYED_OVERRIDES | OTHER_ROUTE_OVERRIDES,
        OTHER_ROUTE_OVERRIDES,
        {"month": 13, "airline": "zz"},
        {"month": 0, "dest": "AAA"},
    ]
    scored_df = releases.score_releases(
        clean_flights(make_reports_df(spark, *new_flights)), version, warehouse
    )
    fallbacks_df = scored_df.filter("month <> 6").select(
        "route_delay_rate", "airline_delay_rate"
    )
    assert values(fallbacks_df) == [(0, 0.18), (0.2, 0)]
    assert values(
        releases.compute_monthly_metrics(scored_df).drop("mean_probability")
    ) == [
        (None, 2, 0, 2, 1, 0, 0, None),
        (6, 3, 1, 0, 0, 1, 1, 0.75),
    ]


@pytest.mark.parametrize(
    ("history", "old_area", "stages"),
    [
        ([{}, DELAYED_OVERRIDES] * 10, 0.5, ("Archived", "Production")),
        (
            [{}, DELAYED_OVERRIDES | OTHER_ROUTE_OVERRIDES] * 10,
            1.0,
            ("Production", "None"),
        ),
    ],
    ids=["better", "only as good"],
)
def test_challenger_is_promoted_only_if_strictly_better(
    spark, warehouse, tmp_path, history, old_area, stages
):
    new_flights = [
        DEFAULT_FLIGHT | overrides | {"month": m}
        for m in (1, 2, 13)
        for overrides in [{}, DELAYED_OVERRIDES | OTHER_ROUTE_OVERRIDES] * 15
    ]
    lines = [
        ",".join(str(flight[name]) for name in REQUIRED_COLUMNS)
        for flight in new_flights
    ]
    (tmp_path / "new.csv").write_text("\n".join([",".join(REQUIRED_COLUMNS), *lines]))
    job_args = (
        clean_flights(make_reports_df(spark, *history)),
        str(tmp_path),
        warehouse,
        QUICK_FOREST,
    )
    with stop_at_call(ModelRegistry, "register", 2, after=True), pytest.raises(
        SimulatedCrash
    ):
        releases.retrain_on_releases(*job_args)
    assert values(ModelRegistry(warehouse).versions(), "stage") == [
        ("None",),
        ("Production",),
    ]
    assert values(releases.retrain_on_releases(*job_args)) == [
        (1, 2, 20, 30, 15, old_area, stages[0]),
        (2, 2, 50, 30, 15, 1.0, stages[1]),
    ]


def test_empty_input_scores_nothing_and_keeps_first_version_in_production(
    spark, empty_data
):
    assert queries.release_monitoring(spark, empty_data).isEmpty()
    assert values(queries.release_retraining(spark, empty_data)) == [
        (1, None, 0, 0, 0, None, "Production"),
        (2, None, 0, 0, 0, None, "None"),
    ]


@pytest.mark.parametrize(("data", "runs"), [("awkward", 2), ("empty_data", 1)])
def test_publication_registers_all_tables_and_is_idempotent(
    spark, warehouse, request, data, runs
):
    data_dir = request.getfixturevalue(data)
    source_tables = ("raw_flights", "flight_corrections", "model_runs")
    for _ in range(runs):
        published = publication.populate_warehouse(
            *(read_table(spark, data_dir, name) for name in source_tables), warehouse
        )
    sql_by_table = {
        "bronze": "FROM raw_flights",
        "silver": layers_sql.SILVER_CLEAN,
        "gold": layers_sql.GOLD_FEATURES,
        "monthly_silver": layers_sql.SILVER_CLEAN,
        "streamed_silver": streaming_sql.STREAM_SILVER_APPEND,
        "live_route_rates": layers_sql.ROUTE_DELAY_RATES,
        "latest_corrections": streaming_sql.STREAM_CORRECTIONS_UPSERT,
    }
    route_count_sql = (
        "count(DISTINCT (origin, dest)) FILTER (origin || dest IS NOT NULL)"
    )
    count_queries = [
        f"SELECT '{name}', count(*), {route_count_sql} FROM ({sql})"
        for name, sql in sql_by_table.items()
    ]
    count_queries.append("SELECT 'run_log', count(*), NULL FROM model_runs")
    expected = [
        tuple(row.values())
        for row in run_sql(data_dir, " UNION ".join(count_queries)).to_pylist()
    ]
    actual_df = publication.count_catalog_rows(spark, published).drop("catalog_name")
    assert values(actual_df) == sorted(expected)
    assert len(set(published.values())) == 8
