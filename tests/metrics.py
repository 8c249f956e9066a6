"""Collect Spark task metrics for a block of test code from the session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    input_rows: int
    shuffled_rows: int


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run in the `with` block."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    tasks = []
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield tasks
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and line.endswith(
                b"\n"
            ):
                event = json.loads(line)
                input_rows = event["Task Metrics"]["Input Metrics"]["Records Read"]
                shuffled_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                tasks.append(Task(event["Stage ID"], input_rows, shuffled_rows))
