"""Test the end-to-end jobs: persisted outputs, skipped stages and recovery after failures."""

import math
from pathlib import Path

import pytest

from latewing import catalog, cli
from latewing.layers.sql import BRONZE_INGEST
from latewing.plans import refresh
from latewing.plans.sql import LANDING_TO_GOLD
from latewing.schema import REQUIRED_COLUMNS
from latewing.serving.sql import REQUEST_VALIDATION
from latewing.sources.datasets import land_releases, table_path
from latewing.training.encoder import DurationUnit
from latewing.training.registry import ModelRegistry
from tests.support import (
    DEFAULT_FLIGHT,
    QUICK_CANDIDATES,
    SimulatedCrash,
    make_reports_df,
    make_requests_df,
    run_sql,
    stop_at_call,
    values,
)


def write_default_flights_csv(path: Path, num_rows):
    line = ",".join(str(DEFAULT_FLIGHT[name]) for name in REQUIRED_COLUMNS)
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([",".join(REQUIRED_COLUMNS), *[line] * num_rows]))


def test_refresh_layers_resumes_at_first_incomplete_layer_and_loads_new_files(
    warehouse, tmp_path
):
    write_default_flights_csv(tmp_path / "june.csv", 2)
    with stop_at_call(refresh, "write_silver", after=True), pytest.raises(
        SimulatedCrash
    ):
        refresh.refresh_layers(str(tmp_path), warehouse)

    resumed = refresh.refresh_layers(str(tmp_path), warehouse)
    assert resumed == refresh.LayersReport(
        ["silver", "gold"], dict.fromkeys(resumed.rows, 2), 0.0
    )
    warehouse.spark.sql(f"DROP VIEW {warehouse.gold.name}.features")
    assert refresh.refresh_layers(str(tmp_path), warehouse).ran == []
    assert warehouse.spark.table(f"{warehouse.gold.name}.features").count() == 2
    write_default_flights_csv(tmp_path / "july.csv", 3)
    updated = refresh.refresh_layers(str(tmp_path), warehouse)
    assert updated.ran == ["bronze", "silver", "gold"]
    assert updated.rows == {"bronze": 5, "silver": 5, "gold": 5}


def test_full_refresh_recovers_from_crash_without_duplicate_versions(
    spark, awkward, warehouse
):
    landing_dir = land_releases(spark, awkward)

    def run(only=None, requests=table_path(awkward, "trip_requests")):
        input_paths = (landing_dir, requests, table_path(awkward, "form_airlines"))
        return refresh.refresh_all(
            *input_paths, warehouse, only, candidates=QUICK_CANDIDATES
        )

    with pytest.raises(RuntimeError, match="needs stage bronze"):
        run(only="train")
    assert run(only="bronze") == ["bronze"]
    with stop_at_call(ModelRegistry, "promote"), pytest.raises(SimulatedCrash):
        run()
    assert run() == ["train", "score"]
    assert run() == []
    assert run(only="train") == ["train"]

    gold_count = run_sql(awkward, LANDING_TO_GOLD).num_rows
    errors = run_sql(awkward, REQUEST_VALIDATION)["error"]
    summary_df = refresh.summarize_outputs(warehouse)
    counts = dict(values(summary_df, "stage_output", "row_count"))
    assert gold_count <= counts.pop("silver") < counts["bronze"]
    assert counts == {
        "bronze": run_sql(awkward, BRONZE_INGEST).num_rows,
        "gold": gold_count,
        "train": gold_count - math.ceil(gold_count / 5),
        "test": math.ceil(gold_count / 5),
        "versions": 2,
        "production": 1,
        "scored": errors.null_count,
        "rejected": len(errors) - errors.null_count,
    }
    assert values(summary_df.filter("roc_auc BETWEEN 0 AND 1"), "stage_output") == [
        ("production",)
    ]
    assert ModelRegistry(warehouse).load().encoder.duration is DurationUnit.MINUTES

    new_requests_path = warehouse.serving.path("new_requests")
    make_requests_df(spark, {}).write.parquet(new_requests_path)
    assert run(requests=new_requests_path) == ["score"]


class TestCommandLine:
    def test_list_prints_all_queries(self, capsys):
        cli.main(["list"])
        lines = capsys.readouterr().out.splitlines()
        query_names = [line.split()[0] for line in lines if line.startswith(" ")]
        assert query_names == list(catalog.get_all_queries())

    def test_query_writes_result_to_parquet(self, spark, awkward, tmp_path):
        cli.main(
            [
                "query",
                "class_balance",
                "--data",
                awkward,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        assert values(spark.read.parquet(str(tmp_path / "out")), "is_delayed") == [
            (0,),
            (1,),
        ]

    def test_layers_registers_tables_in_catalog(self, spark, tmp_path):
        write_default_flights_csv(tmp_path / "landing" / "june.csv", 2)
        dir_args = [
            "--landing",
            str(tmp_path / "landing"),
            "--warehouse",
            str(tmp_path / "stored"),
        ]
        cli.main(
            [
                "layers",
                *dir_args,
                "--prefix",
                "by_hand",
                "--database",
                "silver",
                "polished",
            ]
        )
        assert spark.table("polished.flights_clean").count() == 2
        assert spark.table("by_hand_gold.features").count() == 2

    def test_stream_processes_available_data_and_terminates(self, spark, tmp_path):
        make_reports_df(spark, {}, {"cancelled": 1}).write.parquet(
            str(tmp_path / "reports")
        )
        cli.main(
            [
                "stream",
                "silver",
                str(tmp_path / "reports"),
                "--warehouse",
                str(tmp_path),
            ]
        )
        assert spark.table("latewing_silver.labelled_flights").count() == 1
