"""Keyed merges into Parquet tables: latest rows (SCD type 1) and full history (SCD type 2).

A merge reads only the partitions its batch can affect and rewrites those that change, so the
table directory can be read directly and needs no separate compaction.
Deletes are stored as tombstones, so a late-arriving change cannot restore a deleted record. Merges
are idempotent and independent of batch order. Concurrent writers are not supported.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from ledgerlake.functions.utc import to_epoch_millis, utc_month
from ledgerlake.operators.frames import cached
from ledgerlake.operators.history import with_validity
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.sinks import files
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.tables import BOOLEAN, CHANGE_ORDER, DATE, INT, TIMESTAMP, schema_of

OPEN_VERSION_MONTH = date(9999, 12, 1)
MAX_FILES_PER_BUCKET = 32


@dataclass(frozen=True)
class Bucketing:
    """Mapping of keys to bucket partitions, fixed when the table is created.

    Sequential ids are range-partitioned, so a day's changes land in a few recent buckets regardless
    of table age. Ranges wrap around after `range_buckets`, so size them for every id the table
    will hold. Other keys are hash-partitioned. A batch rewrites every bucket it touches, so a
    large hash-partitioned table should have more buckets than there are changes in a batch.
    """

    ids_per_range: int = 1_000_000
    range_buckets: int = 16_384
    hash_buckets: int = 8

    def bucket(self, schema: StructType, keys: Sequence[str]) -> Column:
        if len(keys) == 1 and isinstance(schema[keys[0]].dataType, IntegralType):
            bucket_id = F.pmod(
                F.floor(F.col(keys[0]) / self.ids_per_range), self.range_buckets
            )
        else:
            bucket_id = F.pmod(F.xxhash64(*keys), self.hash_buckets)
        return bucket_id.cast("int")


class KeyedTable(ABC):
    """Base class for tables that merge CDC changes by key.

    `schema` describes the changes: the record's columns, `is_deleted` and the `CHANGE_ORDER`
    columns. Key columns and `cdc_timestamp` must not be null.
    """

    _derived_columns: StructType
    _partition_by: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        bucketing: Bucketing = Bucketing(),
    ):
        self.keys = list(keys)
        self._schema = schema
        self._bucketing = bucketing
        stored_schema = StructType([*schema, *self._derived_columns])
        self.store = ParquetTable(
            spark,
            path,
            stored_schema,
            self._partition_by,
            tuple(keys),
            self._must_gather(spark),
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the user-facing view of the table."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""

    @abstractmethod
    def _settle(self, changes: DataFrame) -> DataFrame:
        """Compute the rows to store. `changes` must include every relevant change for its keys."""

    @abstractmethod
    def _merge_into_stored(self, batch: DataFrame) -> None:
        """Merge a batch that has a `bucket` column into a non-empty table."""

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes, evaluating it only once. The first merge creates the table."""
        self.store.recover()
        batch = self._bucketed(changes)
        if self.store.has_partitions():
            with cached(batch):
                self._merge_into_stored(batch)
        else:
            self.store.replace_partitions(self._settle(batch))

    def _must_gather(self, spark: SparkSession) -> bool:
        return True

    def _bucketed(self, changes: DataFrame) -> DataFrame:
        spark = self.store.spark
        path = f"{self.store.path}/_bucketing.json"
        bucket_config = files.read_json(spark, path)
        if bucket_config is None:
            bucket_config = asdict(self._bucketing)
            files.write_json(spark, path, bucket_config)
        bucket = Bucketing(**bucket_config).bucket(self._schema, self.keys)
        return (
            changes.select(*self._schema.names)
            .to(self._schema)
            .withColumn("bucket", bucket)
        )


class LatestTable(KeyedTable):
    """SCD type 1 table with the latest change per key, which may be an `is_deleted` tombstone."""

    _derived_columns = schema_of(bucket=INT)
    _partition_by = ("bucket",)

    def read(self) -> DataFrame:
        return self.store.read().drop(*CHANGE_ORDER, "bucket")

    def current(self, buckets: Iterable[int] | None = None) -> DataFrame:
        return self.store.read(buckets).filter("NOT is_deleted").drop("bucket")

    def preview(self, changes: DataFrame) -> DataFrame:
        """Return the merge action for each key in `changes`. Evaluate the result before merging.

        `stored` and `incoming` are the existing and new rows in the key's `bucket`, and
        `merge_action` is "stale", "deleted", "inserted" or "updated".
        """
        return self._compare(self._bucketed(changes))

    def merge(
        self, changes: DataFrame, changed_buckets: Iterable[int] | None = None
    ) -> None:
        """Merge a batch of changes, evaluating it only once. The first merge creates the table.

        Immediately after a `preview` of the same batch, pass the buckets of its non-stale keys as
        `changed_buckets` to avoid comparing the changes with the table again.
        """
        if changed_buckets is None:
            super().merge(changes)
        else:
            self.store.recover()
            self._rewrite(self._bucketed(changes), list(changed_buckets))

    def _must_gather(self, spark: SparkSession) -> bool:
        """Check whether to repartition on write, as each shuffle task writes a file per bucket."""
        return (
            int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES_PER_BUCKET
        )

    def _merge_into_stored(self, batch: DataFrame) -> None:
        # The comparison reads only keys and timestamps, and skips buckets with only stale changes.
        self._rewrite(
            batch,
            _collect_buckets(self._compare(batch).filter("merge_action != 'stale'")),
        )

    def _rewrite(self, batch: DataFrame, changed_buckets: list[int]) -> None:
        if changed_buckets:
            existing = self.store.existing(changed_buckets)
            write = (
                self.store.rewrite_partitions
                if existing
                else self.store.replace_partitions
            )
            incoming = batch.filter(F.col("bucket").isin(changed_buckets))
            write(self._settle(self.store.read(existing).unionByName(incoming)))

    def _compare(self, batch: DataFrame) -> DataFrame:
        buckets = _collect_buckets(batch) if self.store.has_partitions() else []
        stored = self.store.read(buckets)
        row = F.struct(*self._schema.names)
        incoming = self._settle(batch).select(
            *self.keys, "bucket", row.alias("incoming")
        )
        # Semi-join first: unlike the left outer join, it lets Spark broadcast a small batch.
        matched = stored.join(
            batch.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        joined = incoming.join(
            matched.select(*self.keys, row.alias("stored")), self.keys, "left"
        )

        def get_sort_key(side: str) -> Column:
            return F.struct(*[f"{side}.{name}" for name in CHANGE_ORDER])

        is_new = F.col("stored.cdc_timestamp").isNull()
        return joined.withColumn(
            "merge_action",
            F.when(
                ~is_new & (get_sort_key("stored") >= get_sort_key("incoming")), "stale"
            )
            .when(F.col("incoming.is_deleted"), "deleted")
            .when(is_new, "inserted")
            .otherwise("updated"),
        )

    def _settle(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.keys, CHANGE_ORDER)


class HistoryTable(KeyedTable):
    """SCD type 2 table with versions valid from `effective_time` to `end_time` (exclusive).

    Within a bucket, versions are partitioned by end month, with a separate partition for open ones.
    A change can only affect versions that end after it, so earlier months are never rewritten, and
    reading current rows prunes all closed history. Changes add end times but never remove them, so
    a partition never becomes empty.
    """

    _derived_columns = schema_of(
        effective_time=TIMESTAMP,
        end_time=TIMESTAMP,
        is_current=BOOLEAN,
        bucket=INT,
        end_month=DATE,
    )
    _partition_by = ("bucket", "end_month")

    def read(self) -> DataFrame:
        versions = self.store.read().filter("NOT is_deleted")
        return versions.drop("is_deleted", *CHANGE_ORDER, *self._partition_by)

    def changes(self) -> DataFrame:
        """Return one change per key and timestamp, including deletes."""
        return self.store.read().select(*self._schema.names)

    def current(self) -> DataFrame:
        open_versions = self.store.read().filter(
            F.col("end_month") == OPEN_VERSION_MONTH
        )
        return open_versions.filter("is_current").select(*self._schema.names)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the rows that were current at `timestamp`."""
        as_of_time = F.timestamp_millis(F.lit(to_epoch_millis(timestamp)))
        not_ended = F.col("end_time").isNull() | (F.col("end_time") > as_of_time)
        return (
            self.store.read()
            .filter(F.col("end_month") >= _end_month_partition(as_of_time))
            .filter(
                (F.col("effective_time") <= as_of_time)
                & not_ended
                & ~F.col("is_deleted")
            )
            .select(*self._schema.names)
        )

    def _settle(self, changes: DataFrame) -> DataFrame:
        return with_validity(changes, self.keys).withColumn(
            "end_month", _end_month_partition("end_time")
        )

    def _merge_into_stored(self, batch: DataFrame) -> None:
        candidates = self._within_reach(batch)
        if candidates is None:
            self.store.replace_partitions(self._settle(batch))
            return
        first_change = F.timestamp_millis(F.min("cdc_timestamp")).alias("_since")
        joined = lookup(
            candidates, batch.groupBy(*self.keys).agg(first_change), self.keys, "inner"
        )
        before = joined.filter("end_time IS NULL OR end_time > _since").drop("_since")
        after = self._settle(before.select(*batch.columns).unionByName(batch))
        with cached(before), cached(after):
            if changed := self._altered(before, after):
                is_changed = _in_partitions(
                    changed, lambda month: F.col("end_month") == month
                )
                stored = self.store.read({bucket for bucket, _ in changed}).filter(
                    is_changed
                )
                unaffected = stored.join(
                    before, [*self.keys, "cdc_timestamp"], "left_anti"
                )
                self.store.rewrite_partitions(
                    unaffected.unionByName(after.filter(is_changed))
                )

    def _within_reach(self, batch: DataFrame) -> DataFrame | None:
        """Read the stored partitions that `batch` can affect, or return None if there are none."""
        first_month = _end_month_partition(F.timestamp_millis(F.min("cdc_timestamp")))
        min_months = dict(
            batch.groupBy("bucket").agg(F.unix_date(first_month)).collect()
        )
        buckets = self.store.existing(min_months)
        if not buckets:
            return None
        is_candidate = _in_partitions(
            min_months.items(), lambda month: F.col("end_month") >= month
        )
        return self.store.read(buckets).filter(is_candidate)

    def _altered(self, before: DataFrame, after: DataFrame) -> list[tuple[int, int]]:
        """Return the (bucket, month) of each partition where a version is added or removed."""
        columns = [*self._partition_by, *self.keys, *CHANGE_ORDER, "end_time"]
        counts = (
            before.select(*columns)
            .union(after.select(*columns))
            .groupBy(*columns)
            .count()
        )
        symmetric_diff = counts.filter("count = 1").select(
            "bucket", F.unix_date("end_month")
        )
        return symmetric_diff.distinct().collect()


def _collect_buckets(df: DataFrame) -> list[int]:
    """Collect distinct bucket ids: at most `Bucketing.range_buckets`, regardless of row count."""
    return [bucket for (bucket,) in df.select("bucket").distinct().collect()]


def _in_partitions(
    partitions: Iterable[tuple[int, int]], predicate: Callable[[Column], Column]
) -> Column:
    """Build a filter from (bucket, month in epoch days) pairs, using `predicate` for the month."""
    buckets_by_month = defaultdict(list)
    for bucket, month in partitions:
        buckets_by_month[month].append(bucket)
    conditions = (
        F.col("bucket").isin(buckets) & predicate(F.date_from_unix_date(F.lit(month)))
        for month, buckets in buckets_by_month.items()
    )
    return reduce(or_, conditions)


def _end_month_partition(end_time: Column | str) -> Column:
    """Return the partition month for `end_time`, or `OPEN_VERSION_MONTH` if it is null."""
    return F.least(utc_month(end_time), F.lit(OPEN_VERSION_MONTH))
