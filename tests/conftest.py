from __future__ import annotations

import os
from pathlib import Path

import pytest

from lapsekit.session import build_session
from tests.comparison import connect_duckdb
from tests.logs import copy_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession, set to a time zone with daylight saving time to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Reduce JIT compilation and file listing overhead, which dominate the runtime on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest sample tables with edge-case rows added."""
    return copy_with_edge_cases(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_db(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Path to sample tables with enough users for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect_duckdb(sample_dir)
