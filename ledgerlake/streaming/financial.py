"""Incrementally refresh the daily financial mart from a stream of transfer changes."""

import json
from collections import defaultdict
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.bank import Bank
from ledgerlake.functions.utc import DAY, in_time_buckets, utc_day
from ledgerlake.lake import Lake
from ledgerlake.marts.financial import DAILY_FINANCIAL, daily_financial
from ledgerlake.operators.cleansing import clean_changes
from ledgerlake.operators.frames import cached
from ledgerlake.operators.merge import LatestTable
from ledgerlake.sinks import files
from ledgerlake.sinks.loads import AppendTable
from ledgerlake.streaming.batches import start_stream
from ledgerlake.tables import INT, TABLES, schema_of

_UNUSED_COLUMNS = ("create_time", "to_account_id", "merchant_id", "comment")

# Columns the mart needs from the lookup tables joined in every micro-batch.
_LOOKUP_COLUMNS = {
    "account": ["id", "branch_id"],
    "branch": ["id", "city"],
    "channel": ["id", "channel_code"],
    "exchange_rate": ["id", "from_currency", "to_currency", "rate", "effective_date"],
}


def start_financial_refresh(
    lake: Lake, transfer_log: DataFrame, bank: Bank, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert a stream of bronze transfers and recompute only the affected report dates.

    The query maintains its own transfer table, limited to the columns the mart needs, because it
    must inspect each change before the merge, independently of the silver load. `bank` provides
    the other tables.

    An index maps each day to the buckets that contain its transfers, so recomputing a day reads
    only those buckets.
    """
    if every is None:
        bank = bank.remembering(**_LOOKUP_COLUMNS)
    table = TABLES["transfer"]
    state_path = lake.path("state", DAILY_FINANCIAL.name)
    schema = StructType(
        [field for field in table.change_schema if field.name not in _UNUSED_COLUMNS]
    )
    transfers = LatestTable(
        lake.spark, f"{state_path}/transfer", schema, ["id"], lake.bucketing
    )
    index = _DayIndex(lake, f"{state_path}/buckets_by_day")
    checkpoint = lake.checkpoint("gold", DAILY_FINANCIAL.name)

    def refresh_mart(changes: DataFrame, load_id: str) -> None:
        # The merge overwrites a transfer's previous date, so persist the affected days for replays.
        manifest_path = f"{state_path}/restated_dates/{load_id}.json"
        changed_days = files.read_json(lake.spark, manifest_path)
        if changed_days is None:
            # Do not cache the first batch: it may be the entire backlog and is only read twice.
            with cached(changes) if transfers.store.has_partitions() else nullcontext():
                changed_days, changed_buckets = _find_changed_days(transfers, changes)
                files.write_json(lake.spark, manifest_path, changed_days)
                transfers.merge(changes, changed_buckets)
        else:
            transfers.merge(changes)

        if changed_days:
            epoch_days, dates, _ = zip(*changed_days)
            current_df = transfers.current(index.buckets_of(changed_days, load_id))
            recomputed_df = daily_financial(
                bank, current_df.filter(in_time_buckets("txn_time", DAY, epoch_days))
            )
            DAILY_FINANCIAL.replace_dates(lake, recomputed_df, dates)

    cleaned_df = clean_changes(transfer_log, table, bank.run_date).select(*schema.names)
    return start_stream(cleaned_df, refresh_mart, checkpoint, every)


class _DayIndex:
    """Index from each epoch day to the buckets that have ever held a successful transfer for it."""

    def __init__(self, lake: Lake, path: str):
        self._pairs = AppendTable(lake.spark, path, schema_of(day=INT, bucket=INT))
        self._buckets = defaultdict(set)
        for day, bucket in self._pairs.read().collect():
            self._buckets[day].add(bucket)

    def buckets_of(self, changed_days: Sequence[Sequence], load_id: str) -> set[int]:
        """Index the load's new (day, bucket) pairs and return all buckets for `changed_days`."""
        new_pairs = [
            (day, bucket)
            for day, _, buckets in changed_days
            for bucket in set(buckets) - self._buckets[day]
        ]
        if new_pairs:
            pair_col = F.explode(
                F.from_json(F.lit(json.dumps(new_pairs)), "array<array<int>>")
            )
            pairs_df = self._pairs.spark.range(1, numPartitions=1).select(pair_col)
            self._pairs.write(
                pairs_df.selectExpr("col[0] AS day", "col[1] AS bucket"), load_id
            )
        for day, bucket in new_pairs:
            self._buckets[day].add(bucket)
        return set().union(*(self._buckets[day] for day, _, _ in changed_days))


def _find_changed_days(
    transfers: LatestTable, changes: DataFrame
) -> tuple[list[list], set[int]]:
    """Find the days on which merging `changes` would add or remove a successful transfer.

    Return an `[epoch_day, date_string, buckets]` entry for each day, along with the set of all
    buckets the merge would modify, whether or not their transfers count towards the mart. Days are
    given as integers and strings because a corrupt timestamp may be out of range for a Python date.
    """

    def build_status_expr(side: str) -> str:
        success_condition = f"{side}.status = 'SUCCESS' AND NOT {side}.is_deleted"
        return f"struct({success_condition} AS counts, {side}.txn_time AS txn_time) AS {side}"

    day = F.when(F.col("counts"), utc_day("txn_time"))
    groups = (
        transfers.preview(changes)
        .filter("merge_action != 'stale'")
        .selectExpr(
            "bucket", build_status_expr("stored"), build_status_expr("incoming")
        )
        .selectExpr("bucket", "inline(array(stored, incoming))")
        .groupBy("counts", F.unix_date(day), day.cast("string"))
        .agg(F.collect_set("bucket").alias("buckets"))
        .collect()
    )
    changed_days = [entry for is_counted, *entry in groups if is_counted]
    return changed_days, {bucket for group in groups for bucket in group.buckets}
