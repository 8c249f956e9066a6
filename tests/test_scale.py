"""Tasks stay balanced when a hot key holds a third of the rows, and plans avoid costly steps."""

from datetime import timedelta
from unittest.mock import Mock

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import functions as F

from ledgerlake.bank import open_bank
from ledgerlake.marts import MARTS
from ledgerlake.operators.joins import asof_join, lookup
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.operators.sequences import SlicedWindow, running_sum, trailing_count
from ledgerlake.sinks.files import list_names
from ledgerlake.sinks.scratch import materialize, get_shared_folder
from tests.metrics import task_metrics

ROWS = 120_000

# Simulate large data: disable auto-broadcast and treat a few kilobytes as a large partition.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def make_sliced_window():
    return SlicedWindow.over_time(["key"], ["time"])


def first_seen(df):
    return df.groupBy("key").agg(F.min("time").alias("seen"))


OPERATORS = {
    "lookup": lambda df: lookup(df, first_seen(df), "key"),
    "lead": lambda df: make_sliced_window().lead(df, "next", ["id"]),
    "lookup_and_lag": lambda df: make_sliced_window().lag(
        lookup(df, first_seen(df), "key"), "n", ["id"]
    ),
    "running": lambda df: make_sliced_window().running(df, total=running_sum("id")),
    "runs": lambda df: make_sliced_window().runs(df, ["id"]),
    "trailing_count": lambda df: trailing_count(
        df, "key", "time", timedelta(hours=1), "n"
    ),
    "asof_join": lambda df: asof_join(df, first_seen(df), "key", "time", "seen"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(name, value)
    columns = (
        "id",
        "IF(id % 3 = 0, 0, id % 5000) AS key",
        "timestamp_seconds(id * 10) AS time",
    )
    return materialize(
        session.range(ROWS, numPartitions=16).selectExpr(*columns), "skewed"
    )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_split_across_tasks(skewed, name):
    result_df = OPERATORS[name](skewed.repartition(16)).withColumn(
        "task", F.spark_partition_id()
    )
    with task_metrics(skewed.sparkSession) as tasks:
        rows_per_task = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
    assert sum(rows_per_task) == ROWS
    assert max(rows_per_task) < ROWS / 10
    assert max(task.shuffled_rows for task in tasks) < ROWS / 6


def test_latest_per_key_deduplicates_before_shuffle(skewed, capsys):
    assert ", 1, Partial" in capture_plan(
        latest_per_key(skewed, ["key"], ["time"]), capsys
    )


@pytest.mark.parametrize("name", MARTS)
def test_mart_plans_avoid_unscalable_operators(skewed, sample_export, name, capsys):
    plan = capture_plan(
        MARTS[name].build(open_bank(skewed.sparkSession, sample_export)), capsys
    )
    for forbidden in ("Broadcast", "Cartesian", "Python", "SinglePartition"):
        assert forbidden not in plan


def test_listing_large_directory_uses_few_py4j_calls(spark, tmp_path, monkeypatch):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, str(tmp_path / "missing"))
        == []
    )
    names = sorted(
        [*(f"bucket={k}" for k in range(500)), "a, b", "day=2025%3A01", "x\ny"]
    )
    for name in names:
        (tmp_path / name).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(
        client, "send_command", send_spy := Mock(wraps=client.send_command)
    )
    assert list_names(spark, str(tmp_path)) == names
    assert (
        sum(
            call.args[0].startswith(CALL_COMMAND_NAME)
            for call in send_spy.call_args_list
        )
        < 20
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "rows").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
