"""Test that the same files and seed produce the same models, regardless of core count or crashes."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest

from latewing.plans import refresh
from latewing.serving.answers import answers_table
from latewing.session import SHARED_DIR_SETTING, build_session
from latewing.sources.datasets import land_releases, table_path
from latewing.sources.warehouse import Warehouse
from latewing.training.registry import ModelRegistry
from tests.support import QUICK_CANDIDATES, SimulatedCrash, stop_at_call, values


def run_refresh_and_collect(warehouse, landing_dir, data_dir):
    inputs = (table_path(data_dir, name) for name in ("trip_requests", "form_airlines"))
    refresh.refresh_all(landing_dir, *inputs, warehouse, candidates=QUICK_CANDIDATES)
    metrics_df = (
        ModelRegistry(warehouse)
        .version_runs()
        .select("model_version", "outcomes.*", "metrics.*")
    )
    return values(metrics_df), values(
        answers_table(warehouse).read(), "request_id", "probability"
    )


def outcome_on_one_core(folder, data_dir):
    settings = {
        SHARED_DIR_SETTING: folder,
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "100k",
    }
    with build_session("local[1]", settings) as spark:
        return run_refresh_and_collect(
            Warehouse.fresh(spark), land_releases(spark, data_dir), data_dir
        )


@pytest.mark.slow
def test_resumed_refresh_matches_uninterrupted_single_core_run(
    warehouse, large_data, tmp_path
):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline_future = pool.submit(outcome_on_one_core, str(tmp_path), large_data)
        landing_dir = land_releases(warehouse.spark, large_data)
        with stop_at_call(ModelRegistry, "log_runs", 2), pytest.raises(SimulatedCrash):
            run_refresh_and_collect(warehouse, landing_dir, large_data)
        assert (
            run_refresh_and_collect(warehouse, landing_dir, large_data)
            == baseline_future.result()
        )
