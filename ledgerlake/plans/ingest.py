"""Jobs and reports on raw change messages."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.analytics.messages import (
    compute_arrival_lags,
    extract_changed_fields,
    detect_schema_drift,
)
from ledgerlake.defaults import DAILY_RUN_DATE
from ledgerlake.lake import Lake
from ledgerlake.operators.frames import union_with_label, union_all
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.sources.envelope import (
    DEAD_LETTER_SCHEMA,
    select_dead_letters,
    key_only_table,
    open_envelopes,
)
from ledgerlake.sources.evolution import OVERFLOW_COLUMN, widen_columns
from ledgerlake.sources.export import Export
from ledgerlake.streaming.bronze import land
from ledgerlake.streaming.silver import load_silver
from ledgerlake.tables import TABLES

# Tables whose update events include both the before and after row images.
AUDITED_TABLES = ("person", "account", "loan_account", "transfer")


def bronze_ingest_all(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest pending messages for all twelve tables into bronze, and list the ingested rows."""
    lake = Lake.at(spark, lake_dir)
    land(lake, Export(spark, data_dir).messages)

    def read_ingested_rows(name: str) -> DataFrame:
        table = TABLES[name]
        null_count_expr = " + ".join(
            f"int(`{column}` IS NULL)" for column in table.columns
        )
        bronze_df = lake.bronze(name).read()
        return bronze_df.selectExpr(
            "cdc_offset",
            f"string({table.source_key}) AS record_key",
            "cdc_operation",
            "cdc_timestamp",
            f"{null_count_expr} AS null_fields",
        )

    return union_with_label({name: read_ingested_rows(name) for name in TABLES})


def bronze_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = DAILY_RUN_DATE,
) -> DataFrame:
    """Load bronze and silver with schema evolution enabled, and describe each column.

    `change` is "added", "retyped" or "kept". A column dropped at the source is retained, and can be
    identified by a `last_value_at` that lags behind those of the table's other columns.
    """
    lake = Lake.at(spark, lake_dir).starting_from(data_dir)
    land(lake, Export(spark, data_dir).messages, evolve=True)
    load_silver(lake, TABLES, run_date)
    return union_with_label({name: _describe_columns(lake, name) for name in TABLES})


def _describe_columns(lake: Lake, name: str) -> DataFrame:
    declared_types = TABLES[name].columns
    added_columns = lake.added_columns(name).read()
    silver_df = widen_columns(lake.silver(name).current(), added_columns)

    def build_summary_expr(column: str) -> str:
        data_type = silver_df.schema[column].dataType
        if column in declared_types:
            change = "kept" if data_type == declared_types[column] else "retyped"
        else:
            change = "added"
        return f"""named_struct(
            'column_name', '{column}',
            'data_type', '{data_type.simpleString()}',
            'change', '{change}',
            'current_values', count(`{column}`),
            'last_value_at', timestamp_millis(max(IF(`{column}` IS NULL, NULL, cdc_timestamp))))"""

    added_names = (
        column.name if column == OVERFLOW_COLUMN else column.stem
        for column in added_columns
    )
    columns = dict.fromkeys([*declared_types, *added_names])
    return silver_df.selectExpr(
        f"inline(array({', '.join(map(build_summary_expr, columns))}))"
    )


def dq_dead_letters(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid pending messages with their rejection reasons, without loading bronze."""
    path = Lake.at(spark, lake_dir).path("quarantine", "waiting_messages")
    quarantine = ParquetTable(spark, path, DEAD_LETTER_SCHEMA, ("reason",))
    quarantine.replace_all(
        select_dead_letters(_validate_messages(Export(spark, data_dir)))
    )
    return quarantine.read()


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields in pending messages that have drifted from the declared schemas."""
    return detect_schema_drift(_validate_messages(Export(spark, data_dir)))


def cdc_arrival_lag(
    spark: SparkSession, data_dir: str, allowed: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Report source-to-broker lag per table, and count the changes whose lag exceeds `allowed`."""
    return compute_arrival_lags(_validate_messages(Export(spark, data_dir)), allowed)


def cdc_field_audit(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = AUDITED_TABLES
) -> DataFrame:
    """List the fields changed by each pending update, with their old and new values."""
    feed = Export(spark, data_dir).messages

    def audit_table(name: str) -> DataFrame:
        return extract_changed_fields(
            open_envelopes(feed.read(spark, name), TABLES[name]), TABLES[name]
        )

    return union_with_label({name: audit_table(name) for name in tables})


def _validate_messages(export: Export) -> DataFrame:
    """Return all tables' messages with validation results, scanning once per primary key name."""
    tables_by_key = defaultdict(list)
    for name, table in TABLES.items():
        tables_by_key[table.source_key].append(name)
    return union_all(
        open_envelopes(
            export.messages.read(export.spark, *names), key_only_table(TABLES[names[0]])
        ).withColumn("payload", F.struct("payload.op", "payload.ts_ms"))
        for names in tables_by_key.values()
    )
