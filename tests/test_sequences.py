"""Sliced windows and as-of joins match their single-task reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import asof_join
from ledgerlake.operators.ranking import rank_by_count
from ledgerlake.operators.sequences import (
    SlicedWindow,
    running_last,
    running_max,
    running_sum,
    trailing_count,
)
from tests.comparing import assert_results_equal
from tests.samples import utc

SCHEMA = "id int, key string, time timestamp, value int"


@pytest.fixture(scope="module")
def records():
    """Return records with a hot key, sparse keys that skip slices, timestamp ties and nulls."""
    rng = random.Random(3)
    keys = ["busy"] * 12 + ["quiet", "rare", None]
    return [
        (
            row_id,
            rng.choice(keys),
            utc("2025-01-01") + timedelta(minutes=5 * rng.randrange(80)),
            rng.choice([1, 1, 1, 2, None, None]),
        )
        for row_id in range(240)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return spark.createDataFrame(records, SCHEMA)


@pytest.fixture
def sliced(spark):
    return SlicedWindow.over_time(["key"], ["time", "id"])


@pytest.fixture
def plain(spark):
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.mark.parametrize("towards", ["lead", "lag"])
def test_lead_and_lag(rows, sliced, plain, towards):
    expected_df = rows.withColumn("other", getattr(F, towards)("id").over(plain))
    actual_df = getattr(sliced, towards)(rows, "other", ["id"])
    assert_results_equal(actual_df.withColumn("other", F.col("other.id")), expected_df)


def test_running_aggregates(rows, sliced, plain):
    actual_df = sliced.running(
        rows,
        total=running_sum("value"),
        peak=running_max("id"),
        last=running_last("value"),
    )
    aggregates = {
        "total": F.sum("value"),
        "peak": F.max("id"),
        "last": F.last("value", True),
    }
    assert_results_equal(
        actual_df,
        rows.withColumns({name: agg.over(plain) for name, agg in aggregates.items()}),
    )


def test_runs_group_consecutive_equal_values(rows, sliced, records):
    expected = set()
    for key in {key for _, key, _, _ in records}:
        ordered = sorted(
            (time, id, value) for id, row_key, time, value in records if row_key == key
        )
        runs = [
            [id for _, id, _ in run] for _, run in groupby(ordered, lambda row: row[2])
        ]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            expected.add((run[0], run[-1], next_run[0], len(run)))
    actual_df = sliced.runs(rows, ["value"]).select(
        "first.id", "last.id", "following.id", "length"
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_trailing_count_bounds_are_inclusive(rows):
    last_hour = (
        Window.partitionBy("key").orderBy(F.unix_seconds("time")).rangeBetween(-3600, 0)
    )
    assert_results_equal(
        trailing_count(rows, "key", "time", timedelta(hours=1), "recent"),
        rows.withColumn("recent", F.count("*").over(last_hour)),
    )


@pytest.mark.parametrize("minutes", [None, 10, 45])
def test_asof_join(spark, records, minutes):
    tolerance = minutes and timedelta(minutes=minutes)
    events = {(key, time) for _, key, time, value in records if value == 2} | {
        ("busy", None)
    }
    facts = [*records, (-1, "busy", None, None)]

    def get_latest_event_time(key, time):
        event_times = [
            ts for event_key, ts in events if key and event_key == key and ts and time
        ]
        matches = [
            ts
            for ts in event_times
            if ts <= time and (not tolerance or time - ts <= tolerance)
        ]
        return max(matches).timestamp() if matches else None

    joined_df = asof_join(
        spark.createDataFrame(facts, SCHEMA),
        spark.createDataFrame(list(events), "key string, seen timestamp"),
        "key",
        "time",
        "seen",
        tolerance,
    )
    actual = joined_df.select("id", F.unix_seconds("seen")).collect()
    assert sorted(actual) == sorted(
        (id, get_latest_event_time(key, time)) for id, key, time, _ in facts
    )


@pytest.mark.parametrize("dense", [False, True])
def test_rank_by_count(rows, dense):
    counts_df = rows.groupBy("time").count()
    rank = (F.dense_rank() if dense else F.rank()).over(Window.orderBy(F.desc("count")))
    actual_df = rank_by_count(counts_df, "count", "rank", dense=dense)
    assert_results_equal(actual_df, counts_df.withColumn("rank", rank))
