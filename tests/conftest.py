from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendspark.session import CHECKPOINT_DIR, build_session
from tests.lender import make_tables, write_tables
from tests.support import AS_IF_HUGE, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "lendspark tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["as_small", "as_huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default config, then with low thresholds that force the large-table code paths."""
    with settings(spark, AS_IF_HUGE if request.param == "as_huge" else {}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic lending dataset with skewed keys and edge cases, and return its directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_tables())


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test on the sample data with the default config, then on the edge-case data with large-table code paths."""
    use_edge_cases = request.param == "odd"
    with settings(spark, AS_IF_HUGE if use_edge_cases else {}):
        yield request.getfixturevalue("odd_dir" if use_edge_cases else "small_dir")
