"""Shared fixtures for Spark sessions and test data directories."""

import pytest
from pyspark.sql import SparkSession

from pagetide.sources.store import TableStore
from tests import odd_rows
from tests.support import data_dir, write_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Yield a session whose time zone enters DST on 2024-03-10, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def cramped(spark):
    """Return a session with thresholds so low that a few thousand rows are large and skewed."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.coalescePartitions.minPartitionSize": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.generate_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
