"""The daily run: ingest pending messages, update every silver table, and rebuild the marts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.bank import LakeBank
from ledgerlake.defaults import DAILY_RUN_DATE
from ledgerlake.lake import Lake
from ledgerlake.marts import MARTS
from ledgerlake.sinks import files
from ledgerlake.sinks.jdbc import Database
from ledgerlake.sources.export import Export
from ledgerlake.sources.feeds import Feed
from ledgerlake.sources.parquet import MAX_BATCH_BYTES
from ledgerlake.steps import StepOutcome, StepsFailedError, run_steps
from ledgerlake.streaming.bronze import land
from ledgerlake.streaming.silver import load_silver
from ledgerlake.tables import DIMENSIONS, FACTS
from ledgerlake.validation import control_totals

RETRY_DELAY = timedelta(minutes=2)


def run_daily(
    lake: Lake,
    feed: Feed,
    run_date: date,
    database: Database | None = None,
    evolve: bool = False,
    retry_delay: timedelta = RETRY_DELAY,
    max_parallel: int | None = None,
) -> list[StepOutcome]:
    """Load bronze, silver dimensions and silver facts, then refresh the five marts in parallel.

    A failed stage is retried once. If it fails again, downstream stages are skipped and
    `StepsFailedError` is raised. On success or failure, each stage's status is written to
    `runs/<run date>.json`. Every stage is resumable, so rerun the job to recover from any failure.
    `max_parallel` limits how many tables or marts are processed concurrently.
    """
    bank = LakeBank(lake, run_date)
    merge_silver = partial(
        load_silver, lake, run_date=run_date, max_parallel=max_parallel
    )
    try:
        outcomes = run_steps(
            lake.spark,
            {
                "bronze": partial(
                    land, lake, feed, evolve=evolve, max_parallel=max_parallel
                )
            },
            {"silver_dimensions": partial(merge_silver, DIMENSIONS)},
            {"silver_facts": partial(merge_silver, FACTS)},
            {
                name: partial(mart.refresh, lake, bank, database)
                for name, mart in MARTS.items()
            },
            retries=1,
            retry_delay=retry_delay,
            max_parallel=max_parallel,
        )
    except StepsFailedError as error:
        _write_run_log(lake, run_date, error.outcomes)
        raise
    _write_run_log(lake, run_date, outcomes)
    return outcomes


def daily_etl_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = DAILY_RUN_DATE,
    database: Database | None = None,
    max_parallel: int | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run the full pipeline on an export and its pending messages, and return control totals.

    If `database` is given, every mart is also published to it.
    """
    lake = Lake.at(spark, lake_dir).starting_from(data_dir)
    lake = replace(lake, max_batch_bytes=max_batch_bytes)
    feed = replace(Export(spark, data_dir).messages, max_batch_bytes=max_batch_bytes)
    run_daily(lake, feed, run_date, database, max_parallel=max_parallel)
    return control_totals(lake)


def _write_run_log(lake: Lake, run_date: date, outcomes: Sequence[StepOutcome]) -> None:
    stages = [
        {
            "stage": outcome.name,
            "status": outcome.status,
            "attempts": outcome.attempts,
            "error": outcome.error and str(outcome.error),
        }
        for outcome in outcomes
    ]
    files.write_json(lake.spark, lake.path("runs", f"{run_date}.json"), stages)
