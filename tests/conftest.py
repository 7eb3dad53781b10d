"""Fixtures shared by all tests. ``TEST_DATA_DIR`` holds the folders sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from latewing.session import SHARED_DIR_SETTING, build_session
from latewing.sources.warehouse import Warehouse
from tests import awkward_data
from tests.support import AIRLINE_LOOKUP_ROWS, LARGE_SCALE_CONF, session_settings


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """An edge-case data folder with nulls, ties, duplicates, boundary values and hot keys."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A data folder in which every table is empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_with(tmp_path_factory):
    """Factory for a data folder with the given rows and airline lookup; other tables are empty."""

    def write_tables(**tables):
        folder = tmp_path_factory.mktemp("data")
        return awkward_data.write(
            folder, {"form_airlines": AIRLINE_LOOKUP_ROWS, **tables}
        )

    return write_tables


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield
