"""Clean bronze CDC records and merge them into silver tables."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.lake import Lake
from ledgerlake.operators.cleansing import clean_changes, is_valid_change
from ledgerlake.sinks.parquet import SchemaMismatchError
from ledgerlake.steps import StepOutcome
from ledgerlake.streaming.batches import (
    run_streams,
    quarantine_rejected_rows,
    start_stream,
)


def load_silver(
    lake: Lake,
    tables: Iterable[str],
    run_date: date,
    every: timedelta | None = None,
    until_idle: bool = False,
    max_parallel: int | None = None,
) -> list[StepOutcome]:
    """Merge new bronze rows for `tables` into silver, using one streaming query per table.

    Rows with a missing key or timestamp are quarantined. Queries stop once all available data is
    processed or, if `every` is set, keep triggering at that interval. A running query cannot change
    its schema, so it fails if the table gains columns rather than silently dropping them.
    """

    def start_query(name: str) -> StreamingQuery:
        table = lake.table(name)
        target = lake.silver(name)
        quarantine = lake.rejected_rows(name)
        load_log = lake.loads("silver", name)

        def merge_batch(batch_df: DataFrame, load_id: str) -> None:
            if every and lake.table(name) != table:
                raise SchemaMismatchError(
                    f"{name} has gained columns: start its silver load again"
                )
            quarantine_rejected_rows(
                batch_df,
                ~is_valid_change(table.silver_key),
                quarantine,
                load_log,
                load_id,
            )
            target.merge(clean_changes(batch_df, table, run_date))

        return start_stream(
            lake.log_stream(name), merge_batch, lake.checkpoint("silver", name), every
        )

    return run_streams(lake.spark, start_query, tables, until_idle, max_parallel)
