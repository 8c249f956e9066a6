"""Ingest CDC messages into typed, append-only bronze tables."""

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.lake import Lake
from ledgerlake.operators.frames import cached
from ledgerlake.sinks import files
from ledgerlake.sources.envelope import bronze_columns, open_envelopes
from ledgerlake.sources.evolution import (
    OVERFLOW_COLUMN,
    extract_added_values,
    infer_new_columns,
    rescued_fields,
)
from ledgerlake.sources.feeds import Feed, ParquetArchiveFeed
from ledgerlake.steps import StepOutcome, alongside
from ledgerlake.streaming.batches import (
    count_load_rows,
    with_trigger,
    quick_checkpoints,
    run_streams,
    start_stream,
)
from ledgerlake.tables import TABLES, SourceTable

logger = logging.getLogger(__name__)

# Avoid writing one small file per input partition for low-volume tables.
MIN_ROWS_PER_FILE = 50_000

_INBOX = "inbox"


def land(
    lake: Lake,
    feed: Feed,
    tables: Iterable[str] = TABLES,
    evolve: bool = False,
    every: timedelta | None = None,
    until_idle: bool = False,
    max_parallel: int | None = None,
) -> list[StepOutcome]:
    """Ingest new messages for `tables` into bronze, using one streaming query per table.

    Queries stop once all available data is processed or, if `every` is set, keep triggering at that
    interval. `evolve` enables schema evolution, adding columns for values that do not fit the schema.

    An archive not partitioned by topic is read once and staged by topic in the lake's inbox.
    """
    tables = list(tables)
    inbox_tables = _get_inbox_tables(lake, feed, tables)

    def start_query(name: str) -> StreamingQuery:
        if name == _INBOX:
            return _start_inbox_stream(lake, feed, every)
        source, layer = feed, "bronze"
        if name in inbox_tables:
            source = replace(feed, path=lake.path(_INBOX))
            layer = "bronze_inbox"
        include_rescued = evolve or bool(lake.added_columns(name).read())
        # Build the parsing plan only once: building it takes as long as running it on a small batch.
        parsed = _parse_messages(
            source.stream(lake.spark, name), TABLES[name], include_rescued
        )
        batch_handler = partial(_ingest_batch, lake, name, evolve)
        return start_stream(parsed, batch_handler, lake.checkpoint(layer, name), every)

    with quick_checkpoints(lake.spark, lake.root):
        if inbox_tables:
            files.make_folder(lake.spark, lake.path(_INBOX))
            if every and not until_idle:
                tables.insert(0, _INBOX)
            else:
                run_streams(lake.spark, start_query, [_INBOX], until_idle)
        return run_streams(lake.spark, start_query, tables, until_idle, max_parallel)


def _get_inbox_tables(lake: Lake, feed: Feed, tables: list[str]) -> set[str]:
    """Return the tables to ingest from the inbox. Checkpointed queries keep their original source."""
    spark = lake.spark
    candidates = {
        name
        for name in tables
        if not files.exists(spark, lake.checkpoint("bronze", name))
    }
    if not candidates or not isinstance(feed, ParquetArchiveFeed):
        return set()
    should_stage = len(candidates) > 1 and not feed.is_by_topic(spark)
    return (
        candidates if should_stage or files.exists(spark, lake.path(_INBOX)) else set()
    )


def _start_inbox_stream(
    lake: Lake, archive: ParquetArchiveFeed, every: timedelta | None
) -> StreamingQuery:
    """Stage the archive in the inbox. The file sink's commit log ensures exactly-once reads."""
    writer = archive.stream_of(lake.spark, *TABLES).writeStream.partitionBy("topic")
    checkpoint = lake.checkpoint(_INBOX, "archive")
    return with_trigger(writer, every).start(
        lake.path(_INBOX), "parquet", checkpointLocation=checkpoint
    )


def _parse_messages(
    messages: DataFrame, table: SourceTable, include_rescued: bool
) -> DataFrame:
    # The raw payload accounts for most of a message's size, so keep it only for quarantined rows.
    return open_envelopes(messages, table).select(
        *bronze_columns(table),
        *([rescued_fields(table).alias("unheld")] if include_rescued else []),
        "topic",
        "msg_offset",
        "reason",
        F.expr("IF(reason IS NULL, NULL, msg_value) AS msg_value"),
    )


def _ingest_batch(
    lake: Lake, name: str, evolve: bool, parsed: DataFrame, load: str
) -> None:
    """Write a micro-batch. A table's batches run serially, so independent writes run concurrently."""
    is_rejected = F.expr("reason IS NOT NULL")
    with cached(parsed):
        counts = count_load_rows(parsed, is_rejected)
        file_count = counts["rows_read"] // MIN_ROWS_PER_FILE + 1

        def write_valid_rows() -> None:
            valid_df = parsed.filter("reason IS NULL")
            if evolve and not lake.bronze(name).has(load):
                _add_columns(lake, name, parsed)
            if added_columns := lake.added_columns(name).read():
                valid_df = valid_df.select(
                    "*", *extract_added_values(F.col("unheld"), added_columns)
                )
            # Silver may already be reading a completed load, so do not overwrite it on replay.
            lake.bronze(name).write(
                valid_df.coalesce(file_count), load, keep_finished=True
            )

        with alongside(parsed.sparkSession, write_valid_rows):
            lake.loads("bronze", name).record(load, **counts)
            lake.rejected_messages(name).write(
                parsed.filter(is_rejected).coalesce(file_count), load
            )


def _add_columns(lake: Lake, name: str, parsed: DataFrame) -> None:
    column_registry = lake.added_columns(name)
    new_columns = infer_new_columns(parsed, column_registry.read())
    if OVERFLOW_COLUMN in new_columns:
        logger.warning(
            "%s is sent too many new fields; see its column %s",
            name,
            OVERFLOW_COLUMN.name,
        )
    column_registry.add(new_columns)
