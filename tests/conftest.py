import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from terrace.session import build_session
from terrace.sources.lake import Lake
from tests.awkward_tables import EdgeCaseTables, write_tables

# Each example runs at least one Spark job, so limit the example count and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a daylight saving time zone, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # The same query plans run against several sets of small tables.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTables(seed=2).all()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
