"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerlake.session import is_local
from ledgerlake.sinks import files

# The folders written so far by the innermost `materialize_result` call in this thread.
_intermediate_paths: ContextVar[list[str]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledgerlake-")
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is not deleted on application exit."""
    return f"{get_shared_folder(spark)}/{label}-{uuid4().hex}"


def check_shared(spark: SparkSession, folder: str) -> None:
    """Raise unless executor writes to `folder` can be read back. Cleans up its test data."""
    num_tasks = spark.sparkContext.defaultParallelism
    with files.own_folder(spark, folder) as name:
        spark.range(num_tasks, numPartitions=num_tasks).write.parquet(
            f"{folder}/{name}"
        )
        row_count = spark.read.parquet(f"{folder}/{name}").count()
    if row_count != num_tasks:
        raise RuntimeError(
            f"{folder} is not shared: {row_count} of {num_tasks} rows came back"
        )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back. The files last until application exit.

    This truncates lineage in a way that survives executor loss, gives every downstream reader the
    same values, and provides the planner with accurate size statistics.
    """
    return _write_and_reload(df, label)[0]


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, float]:
    """Materialize `df` and return it with the aggregate `metric` observed during the write."""
    return IterationState(label).advance(df, metric)


def materialize_result(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate tables it wrote."""
    paths: list[str] = []
    token = _intermediate_paths.set(paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    result = materialize(df, label)
    for path in paths:
        files.remove_temp_folder(df.sparkSession, path)
    return result


class IterationState:
    """Loop state that is materialized after each iteration. Only the latest state is retained."""

    def __init__(self, label: str):
        self._label, self._path = label, None

    def advance(self, df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
        """Write the next state and observe `metric`. The previous state becomes unreadable."""
        observation = Observation()
        previous_path = self._path
        observed = df.observe(observation, metric.alias("measure"))
        materialized, self._path = _write_and_reload(observed, self._label)
        if previous_path:
            files.remove_temp_folder(df.sparkSession, previous_path)
        return materialized, observation.get["measure"]


def _write_and_reload(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = files.create_temp_folder(spark, get_shared_folder(spark), label)
    _intermediate_paths.get([]).append(path)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path
