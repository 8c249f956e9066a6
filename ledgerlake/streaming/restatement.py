"""Maintain exact event-time results with arbitrarily late data.

A watermark bounds streaming state by dropping late rows, and without one the state store grows
indefinitely. State is therefore persisted in the lake, and each micro-batch recomputes only the
result hours and keys that its events can affect. Executors hold no state between batches.

Events and results are partitioned by hour. History from before a monitor's first run is backfilled
in bulk and rarely changes, so it is partitioned by day. Files are sorted by time, so scans can
still skip irrelevant hours within a daily partition.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.functions.utc import (
    DAY,
    HOUR,
    in_time_buckets,
    start_of_day,
    time_bucket,
)
from ledgerlake.lake import Lake
from ledgerlake.operators.frames import cached
from ledgerlake.operators.joins import lookup
from ledgerlake.sinks import files
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.streaming.batches import start_stream
from ledgerlake.tables import BIGINT, schema_of

# An event partition is compacted once it has more small files than this.
MAX_SMALL_FILES = 16
SMALL_FILE_BYTES = 16 << 20

_HOURS_PER_DAY = DAY // HOUR


class HourlyTable:
    """Table partitioned by `period`, the epoch hour of the `time` column.

    Rows before `hourly_from` are partitioned by the first hour of their day instead.
    """

    def __init__(
        self, lake: Lake, path: str, schema: StructType, time: str, hourly_from: int
    ):
        storage_schema = StructType([*schema, *schema_of(period=BIGINT)])
        self.store = ParquetTable(
            lake.spark, path, storage_schema, ("period",), (time,)
        )
        self._time, self._hourly_from = time, hourly_from

    def filed(self, df: DataFrame) -> DataFrame:
        hour = time_bucket(self._time, HOUR)
        hour_offset = F.when(
            hour < self._hourly_from, F.pmod(hour, _HOURS_PER_DAY)
        ).otherwise(0)
        return df.withColumn("period", hour - hour_offset)

    def periods(self, hours: Iterable[int]) -> set[int]:
        return {
            hour - (hour < self._hourly_from) * (hour % _HOURS_PER_DAY)
            for hour in hours
        }

    def is_in(self, hours: Collection[int]) -> Column:
        return in_time_buckets(self._time, HOUR, hours)

    def in_hours(self, hours: Collection[int]) -> DataFrame:
        return (
            self.store.read(self.periods(hours))
            .filter(self.is_in(hours))
            .drop("period")
        )

    def add(self, df: DataFrame) -> set[int]:
        """Append rows and return their epoch hours. Readers must tolerate duplicates."""
        observation = Observation()
        hours = F.collect_set(time_bucket(self._time, HOUR)).alias("hours")
        self.store.append(self.filed(df).observe(observation, hours))
        return set(observation.get["hours"])

    def compact(self, hours: Iterable[int]) -> None:
        """Compact and deduplicate the partitions for `hours` that have too many small files."""
        fragmented_periods = [
            period
            for period in self.periods(hours)
            if sum(size < SMALL_FILE_BYTES for size in self.store.file_sizes(period))
            > MAX_SMALL_FILES
        ]
        if fragmented_periods:
            self.store.rewrite_partitions(
                self.store.read(fragmented_periods).distinct()
            )


@dataclass(frozen=True)
class Monitor:
    """Result table computed from an event stream by `evaluate`, which must deduplicate its input.

    A result row belongs to the hour of its `result_time` and may depend on events from that hour,
    the preceding `hours_back` hours and the following `hours_ahead` hours. If `key` is set, that
    column must be non-null and a row depends only on events with the same key. Hourly partitioning
    starts at `hourly_from`, which defaults to the date of the first run.
    """

    name: str
    evaluate: Callable[[DataFrame], DataFrame]
    columns: StructType
    event_time: str
    result_time: str
    key: str | None = None
    hours_back: int = 0
    hours_ahead: int = 0
    hourly_from: date | None = None

    def start(
        self, lake: Lake, events: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        results = self._results(lake)
        event_history = HourlyTable(
            lake,
            lake.path("state", self.name),
            events.schema,
            self.event_time,
            self._layout(lake),
        )

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            event_history.store.recover()
            results.store.recover()
            is_first_batch = not event_history.store.has_partitions()
            with cached(batch_df):
                if batch_df.isEmpty():
                    return
                batch_hours = event_history.add(batch_df)
                if is_first_batch:
                    results.store.replace_partitions(
                        results.filed(self.evaluate(batch_df))
                    )
                else:
                    self._restate(batch_df, batch_hours, event_history, results)
                    event_history.compact(batch_hours)

        return start_stream(
            events, process_batch, lake.checkpoint("monitors", self.name), every
        )

    def read(self, lake: Lake) -> DataFrame:
        return self._results(lake).store.read().drop("period")

    def _restate(
        self,
        batch_df: DataFrame,
        batch_hours: set[int],
        seen: HourlyTable,
        results: HourlyTable,
    ) -> None:
        """Recompute the results the batch can affect and rewrite only the partitions that changed."""
        affected_hours = _expand_hours(
            batch_hours, before=self.hours_ahead, after=self.hours_back
        )
        input_hours = _expand_hours(
            affected_hours, before=self.hours_back, after=self.hours_ahead
        )

        def filter_by_batch_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
            if self.key is None:
                return df.filter(F.lit(how == "left_semi"))
            return lookup(df, batch_df.select(self.key).distinct(), self.key, how)

        is_affected = results.is_in(affected_hours)
        with cached(
            self.evaluate(filter_by_batch_keys(seen.in_hours(input_hours))).filter(
                is_affected
            )
        ) as recomputed_df:
            combined_df = filter_by_batch_keys(
                results.in_hours(affected_hours)
            ).unionByName(recomputed_df)
            diff_df = results.filed(
                combined_df.groupBy(*combined_df.columns).count().filter("count = 1")
            )
            changed_periods = [
                period for (period,) in diff_df.select("period").distinct().collect()
            ]
            if changed_periods:
                existing_df = results.store.read(changed_periods)
                merged_df = (
                    existing_df.filter(~is_affected)
                    .unionByName(
                        filter_by_batch_keys(
                            existing_df.filter(is_affected), "left_anti"
                        )
                    )
                    .unionByName(
                        results.filed(recomputed_df).filter(
                            F.col("period").isin(changed_periods)
                        )
                    )
                )
                results.store.rewrite_partitions(merged_df, covering=changed_periods)

    def _results(self, lake: Lake) -> HourlyTable:
        path = lake.path("monitors", self.name)
        return HourlyTable(
            lake, path, self.columns, self.result_time, self._layout(lake)
        )

    def _layout(self, lake: Lake) -> int:
        """Return the epoch hour at which hourly partitioning starts, persisted on the first run."""
        metadata_path = lake.path("state", self.name, "_hourly_from.json")
        hour = files.read_json(lake.spark, metadata_path)
        if hour is None:
            midnight = start_of_day(self.hourly_from or datetime.now(UTC).date())
            hour = (midnight - datetime.fromtimestamp(0, UTC)) // HOUR
            files.write_json(lake.spark, metadata_path, hour)
        return hour


def _expand_hours(hours: Iterable[int], before: int, after: int) -> set[int]:
    return {hour + offset for hour in hours for offset in range(-before, after + 1)}
