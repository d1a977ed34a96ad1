from __future__ import annotations

import os
from pathlib import Path

import pytest

from hearthwatt.operators import skew
from hearthwatt.session import SMALL_DATA_SETTINGS, build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import settings
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hearthwatt tests",
        {
            **SMALL_DATA_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return a directory of realistic sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that keys cross partition boundaries even in small shuffles."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths by disabling automatic broadcast joins and lowering the hot-key threshold.

    Also set a session time zone far from UTC, which must not affect results.
    """
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    ):
        yield
