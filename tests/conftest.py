"""Shared fixtures: the Spark session and the test dataset directories."""

import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from ledgerloom.sources.target import Target
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the realistic, edge-case and empty datasets."""
    return {
        "realistic": str(data_root / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **odd_tables.build_tables(seed=7)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def target(spark, tmp_path) -> Target:
    return Target(spark, tmp_path / "target")
