"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from barloom.session import build_session
from barloom.sources.store import Store
from barloom.sources.tables import Tables
from tests import awkward_market


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, many of them with the same generated code.
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn500m -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
            ),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case market dataset and return its directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_market.write(data_dir, awkward_market.tables())
    return str(data_dir)


@pytest.fixture
def landed(spark, awkward) -> Tables:
    return Tables(spark, awkward)


@pytest.fixture
def store(spark, landed, tmp_path) -> Store:
    """Create a store seeded with the edge-case dataset's tables."""
    return Store(spark, str(tmp_path / "store"), starts_as=landed)
