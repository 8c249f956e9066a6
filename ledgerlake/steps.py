"""Run job steps concurrently, isolating and reporting failures."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class StepOutcome:
    name: str
    status: Literal["ok", "failed", "skipped"]
    attempts: int = 0
    error: Exception | None = None


class StepsFailedError(RuntimeError):
    """Raised when one or more steps fail. `outcomes` holds the result of every step."""

    def __init__(self, outcomes: Sequence[StepOutcome]):
        super().__init__(
            ", ".join(f"{outcome.name}: {outcome.status}" for outcome in outcomes)
        )
        self.outcomes = list(outcomes)


def run_steps(
    spark: SparkSession,
    *phases: Steps,
    retries: int = 0,
    retry_delay: timedelta = timedelta(0),
    max_parallel: int | None = None,
) -> list[StepOutcome]:
    """Run phases sequentially and each phase's steps concurrently, up to `max_parallel` at a time.

    If a step fails, later phases are skipped and `StepsFailedError` is raised once every step has
    an outcome.
    """

    def run_with_retries(name: str, step: Callable[[], object]) -> StepOutcome:
        # Use one scheduler pool per step so that a large step does not starve smaller ones.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        attempts = 0
        while True:
            attempts += 1
            try:
                step()
            except Exception as error:
                logger.exception("%s failed on attempt %d", name, attempts)
                if attempts > retries:
                    return StepOutcome(name, "failed", attempts, error)
                time.sleep(retry_delay.total_seconds())
            else:
                return StepOutcome(name, "ok", attempts)

    outcomes: list[StepOutcome] = []
    for steps in phases:
        if any(outcome.error for outcome in outcomes):
            outcomes += [StepOutcome(name, "skipped") for name in steps]
            continue
        with ThreadPoolExecutor(max_parallel or max(len(steps), 1)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(run_with_retries), name, step
                )
                for name, step in steps.items()
            ]
        outcomes += [future.result() for future in futures]

    for outcome in outcomes:
        logger.info("%s: %s", outcome.name, outcome.status)
    errors = [outcome.error for outcome in outcomes if outcome.error]
    if errors:
        raise StepsFailedError(outcomes) from errors[0]
    return outcomes


@contextmanager
def alongside(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run `step` in a background thread. Wait for it on exit; raise if it or the block fails."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield
    future.result()
