"""Run pipeline stages in order, each reading the previous stage's Parquet output."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.frames import step_settings
from ledgerlake.llm.jobs import read_table
from ledgerlake.sinks import files
from ledgerlake.sinks.scratch import IterationState

# A stage name and a transform taking the session, the input documents and the corpus directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Return the final stage's output. Intermediate tables stay in shared storage until read."""
    docs = read_table(spark, data_dir, "documents")
    state = IterationState("stage")
    for _, stage in stages:
        output = stage(spark, docs, data_dir)
        with step_settings(spark):
            docs, _ = state.advance(output, F.count("*"))
    return docs


def resume_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage], work_dir: str
) -> DataFrame:
    """Like `run_stages`, but checkpoint every output in `work_dir` and skip completed stages.

    Each attempt writes to a new directory under the stage's name, so nothing is overwritten.
    Reusing a `work_dir` with a different corpus directory or stage list raises `ValueError`.
    Changes to the corpus data or to a stage's code are not detected.
    """
    plan = {"corpus": data_dir.rstrip("/"), "stages": [name for name, _ in stages]}
    if len(set(plan["stages"])) < len(stages):
        raise ValueError("stages need different names")
    saved_plan = files.read_json(spark, f"{work_dir}/plan.json")
    if saved_plan is None:
        files.write_json(spark, f"{work_dir}/plan.json", plan)
    elif saved_plan != plan:
        raise ValueError(f"{work_dir} holds the work of another pipeline: {saved_plan}")

    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        stage_dir = f"{work_dir}/{name}"
        attempt_id = files.read_json(spark, f"{stage_dir}/finished.json")
        if attempt_id is None:
            attempt_id = uuid4().hex
            output = stage(spark, docs, data_dir)
            with step_settings(spark):
                output.write.parquet(f"{stage_dir}/{attempt_id}")
            files.write_json(spark, f"{stage_dir}/finished.json", attempt_id)
        docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
    return docs
