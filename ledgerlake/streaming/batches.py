"""Shared streaming utilities for running micro-batch handlers and quarantining rejected rows."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlake.sinks import files
from ledgerlake.sinks.loads import AppendTable, LoadLog
from ledgerlake.steps import StepOutcome, run_steps

CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILE_SYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler(batch_df, load_id)` for each micro-batch.

    The query stops once all available data is processed or, if `every` is set, triggers at that
    interval until stopped. `load_id` identifies the batch: it is stable across replays and unique
    across queries. Projections and filters in `batch_handler` are not pushed down to the scan, so
    apply them to `stream_df` first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id:010d}")

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    return with_trigger(writer, every).start(checkpointLocation=checkpoint)


def with_trigger(writer: DataStreamWriter, every: timedelta | None) -> DataStreamWriter:
    """Set a processing-time trigger with interval `every`, or `availableNow` if it is None."""
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    )


@contextmanager
def quick_checkpoints(spark: SparkSession, folder: str) -> Iterator[None]:
    """Use a faster checkpoint file manager for queries started in the block if `folder` is mounted.

    On mounted paths, Spark's default manager spawns several shell commands per rename, three times
    per batch. This is a no-op on other file systems or if the session already sets a manager.
    """
    if spark.conf.get(CHECKPOINT_MANAGER_KEY, None) or not files.is_mounted(
        spark, folder
    ):
        yield
        return
    spark.conf.set(CHECKPOINT_MANAGER_KEY, _FILE_SYSTEM_CHECKPOINT_MANAGER)
    try:
        yield
    finally:
        spark.conf.unset(CHECKPOINT_MANAGER_KEY)


def run_streams(
    spark: SparkSession,
    start_query: Callable[[str], StreamingQuery],
    tables: Iterable[str],
    until_idle: bool = False,
    max_parallel: int | None = None,
) -> list[StepOutcome]:
    """Run `start_query(table)` for all tables concurrently and wait for every query to terminate.

    With `until_idle`, long-running queries are stopped once all available data is processed.
    A failed query does not stop the others; `StepsFailedError` is raised after all have terminated.
    """
    queries: list[StreamingQuery] = []

    def run_query(table: str) -> None:
        query = start_query(table)
        queries.append(query)
        if until_idle:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()

    steps = {table: partial(run_query, table) for table in tables}
    try:
        return run_steps(spark, steps, max_parallel=max_parallel)
    finally:
        # After an interrupt, active queries would keep the process alive.
        for query in queries:
            query.stop()


def quarantine_rejected_rows(
    batch_df: DataFrame,
    is_rejected: Column,
    quarantine: AppendTable,
    load_log: LoadLog,
    load_id: str,
) -> int:
    """Quarantine rejected rows and record load metrics in one pass. Return the input row count."""
    observed_df, observation = _observe_counts(batch_df, is_rejected)
    quarantine.write(observed_df.filter(is_rejected), load_id)
    load_log.record(load_id, **observation.get)
    return observation.get["rows_read"]


def count_load_rows(batch_df: DataFrame, is_rejected: Column) -> dict[str, int]:
    """Compute `rows_read` and `rows_rejected` for a load in one pass, without a shuffle."""
    observed_df, observation = _observe_counts(
        batch_df.select(is_rejected.alias("rejected")), F.expr("rejected")
    )
    observed_df.write.save(format="noop", mode="append")
    return observation.get


def _observe_counts(
    batch_df: DataFrame, is_rejected: Column
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = F.expr("count(*) AS rows_read"), F.count_if(is_rejected).alias(
        "rows_rejected"
    )
    return batch_df.observe(observation, *metrics), observation
