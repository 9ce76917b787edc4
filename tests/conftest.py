"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from aquatally.plans.inputs import Inputs
from aquatally.session import build_session
from tests.data import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "aquatally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with daylight saving time to catch time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def damaged_dir() -> str:
    """Provide realistic data with nulls, duplicate rows and duplicate keys; skip if unavailable."""
    if not os.path.isdir(get_test_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd.")
    return get_test_data_dir("odd")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["large_dir", "sample_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    """Like ``data_dir``, plus a dataset large enough to measure the accuracy of estimates."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_inputs(spark, tmp_path_factory) -> Callable[..., Inputs]:
    """Return a factory that builds ``Inputs`` from lists of rows, keyed by table name."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("data"), **tables)
    )
