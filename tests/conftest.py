"""Shared fixtures for the Spark session, directories and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerlake.lake import Lake
from ledgerlake.operators.merge import Bucketing
from ledgerlake.session import build_session
from tests.samples import ExportBuilder, fill_with_dirty_rows

pytest.register_assert_rewrite("tests.comparing")

_LARGE_LISTENER_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.eventLog.compress": "false",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.excludedPatterns": ",".join(_LARGE_LISTENER_EVENTS),
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    builder = ExportBuilder(tmp_path_factory.mktemp("odd"))
    fill_with_dirty_rows(builder, seed=1)
    return builder.folder


@pytest.fixture
def inbox(tmp_path: Path) -> ExportBuilder:
    return ExportBuilder(tmp_path / "inbox")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Create an empty lake with small buckets, so that a few rows can span multiple buckets."""
    bucketing = Bucketing(ids_per_range=100, hash_buckets=2)
    return Lake(spark, str(tmp_path / "lake"), bucketing)
