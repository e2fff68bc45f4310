"""Shared Spark session and data lake fixtures."""

import os
from pathlib import Path

import pytest

from firmlake import build_session
from firmlake.operators import hot_keys
from tests.support.lakes import write_lake
from tests.support.odd_lake import generate_edge_case_tables


def _sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_lake() -> str:
    """A realistic registry of about 8,000 establishments."""
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_lake() -> str:
    """A registry ten times the size of ``sample_lake``, for tests that need many rows."""
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_lake", "odd_lake"])
def lake(request) -> str:
    """Parametrize over the sample and edge-case lakes. The edge-case lake uses ``cluster_like`` settings."""
    if request.param == "odd_lake":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_lake(tmp_path_factory):
    """Write a lake from row lists keyed by table name. Omitted tables are empty and omitted columns are null."""
    return lambda **tables: write_lake(tmp_path_factory.mktemp("lake"), tables)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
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


@pytest.fixture
def cluster_like(configure, monkeypatch):
    """Simulate large inputs: disable auto-broadcast and partition coalescing, and lower the hot key threshold."""
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 5)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
