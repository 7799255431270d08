"""Shared fixtures: the Spark session and the data snapshot used by full-table tests."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import Phase, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from newssift.session import build_session, temporary_settings
from newssift.sources.snapshot import TABLES

cloudpickle.register_pickle_by_value(tests)

# Limit the number of examples, since each is a whole table and runs a Spark job.
settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries failed tasks and uses a time zone with DST, to expose time zone dependencies."""
    session = build_session(
        "newssift tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones."""
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, config):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path of the snapshot named by TEST_SNAPSHOT under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots", pytrace=False
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SNAPSHOT", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator:
    """Yield a DuckDB connection with the snapshot's tables registered as views."""
    # If imported at module level, DuckDB outlives interpreter cleanup and reports a leak.
    import duckdb

    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection
