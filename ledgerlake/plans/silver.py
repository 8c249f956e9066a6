"""Jobs that clean bronze changes and merge them into silver tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import REPORTING_DATE
from ledgerlake.lake import Lake
from ledgerlake.operators.cleansing import clean_changes, is_delete
from ledgerlake.operators.frames import union_with_label
from ledgerlake.operators.history import VALIDITY_COLUMNS
from ledgerlake.operators.merge import Bucketing, LatestTable
from ledgerlake.sinks.scratch import materialize
from ledgerlake.sources.export import EXPORTED_TABLES, Export
from ledgerlake.streaming.batches import start_stream
from ledgerlake.streaming.bronze import land
from ledgerlake.streaming.silver import load_silver
from ledgerlake.tables import DIMENSIONS, FACTS, NATURAL_KEYS, TABLES
from ledgerlake.validation import load_summary

# Reference table -> SQL expressions for label, detail and open_date in the combined output.
_REFERENCE_TABLE_COLUMNS = {
    "branch": ("branch_name", "city", "open_date"),
    "channel": ("channel_code", "description", "NULL"),
    "merchant": ("name", "category", "NULL"),
    "currency": ("name", "NULL", "NULL"),
}


def load_export(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    lake_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> Lake:
    """Load an export into the silver `tables`, ingesting messages for any with no exported log."""
    lake = Lake.at(spark, lake_dir).starting_from(data_dir)
    land(lake, Export(spark, data_dir).messages, set(tables) - set(EXPORTED_TABLES))
    load_silver(lake, tables, run_date)
    return lake


def silver_dimensions_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Load the eight dimension tables and return their row counts. Raise if any load fails."""
    return _build_success_summary(
        load_export(spark, data_dir, DIMENSIONS, lake_dir, run_date), DIMENSIONS
    )


def silver_facts_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Load the four fact tables and return their row counts. Raise if any load fails."""
    return _build_success_summary(
        load_export(spark, data_dir, FACTS, lake_dir, run_date), FACTS
    )


def _build_success_summary(lake: Lake, tables: Sequence[str]) -> DataFrame:
    summary = load_summary(lake, tables)
    return summary.select(
        "table_name", F.lit("ok").alias("status"), *summary.columns[1:]
    )


def silver_person(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load customers as SCD Type 2, keeping every version with its validity period."""
    return _load_silver_table(spark, data_dir, "person", lake_dir)


def silver_account(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load accounts as SCD Type 2, keeping every version with its validity period."""
    return _load_silver_table(spark, data_dir, "account", lake_dir)


def silver_loan_account(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load loans as SCD Type 2, keeping every version with its validity period."""
    return _load_silver_table(spark, data_dir, "loan_account", lake_dir)


def silver_device(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load devices, keeping the latest row per fingerprint."""
    return _load_silver_table(spark, data_dir, "device", lake_dir)


def silver_transfer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load transfers, keeping the latest row per key."""
    return _load_silver_table(spark, data_dir, "transfer", lake_dir)


def silver_sign_in(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load sign-ins, keeping the latest row per key."""
    return _load_silver_table(spark, data_dir, "sign_in", lake_dir)


def silver_loan_payment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load loan payments, keeping the latest row per key."""
    return _load_silver_table(spark, data_dir, "loan_payment", lake_dir)


def silver_exchange_rate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load exchange rates, keeping the latest row per rate id."""
    return _load_silver_table(spark, data_dir, "exchange_rate", lake_dir)


def _load_silver_table(
    spark: SparkSession, data_dir: str, name: str, lake_dir: str | None
) -> DataFrame:
    df = load_export(spark, data_dir, [name], lake_dir).silver(name).read()
    return df.select(*dict.fromkeys([TABLES[name].silver_key, *df.columns]))


def silver_reference_tables(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load branches, channels, merchants and currencies, and union them under a common schema."""
    lake = load_export(spark, data_dir, list(_REFERENCE_TABLE_COLUMNS), lake_dir)
    return union_with_label(
        {
            name: lake.silver(name)
            .read()
            .selectExpr(
                f"string({TABLES[name].silver_key})", *column_exprs, "is_deleted"
            )
            .toDF("record_key", "label", "detail", "open_date", "is_deleted")
            for name, column_exprs in _REFERENCE_TABLE_COLUMNS.items()
        }
    )


def merge_scd1_backlog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the transfer message backlog into silver and return each row with its merge action."""
    lake = load_export(spark, data_dir, ["transfer"], lake_dir)
    land(lake, Export(spark, data_dir).messages, ["transfer"])
    transfers = lake.silver("transfer")
    backlog = clean_changes(
        lake.landed("transfer"), lake.table("transfer"), REPORTING_DATE
    )
    actions = materialize(
        transfers.preview(backlog).select("id", "merge_action"), "merge-actions"
    )
    load_silver(lake, ["transfer"], REPORTING_DATE)
    return (
        transfers.read()
        .join(actions, "id", "left")
        .fillna("untouched", ["merge_action"])
        .select("id", "merge_action", "txn_time", "amount", "status", "is_deleted")
    )


def merge_scd2_backlog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the account backlog, including late and duplicate messages, into the SCD2 history."""
    lake = load_export(spark, data_dir, ["account"], lake_dir)
    land(lake, Export(spark, data_dir).messages, ["account"])
    load_silver(lake, ["account"], REPORTING_DATE)
    history = lake.silver("account").read()
    return history.select(
        "id", *VALIDITY_COLUMNS, "owner_id", "account_type", "balance"
    )


def upsert_natural_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert exchange rates by natural key (currency pair and day), regardless of source id."""
    lake = Lake.at(spark, lake_dir)
    name = "daily_exchange_rate"
    table = TABLES["exchange_rate"]
    key = NATURAL_KEYS["exchange_rate"]
    rates = LatestTable(
        spark,
        lake.path("silver", name),
        table.change_schema,
        key,
        Bucketing(hash_buckets=1),
    )

    def upsert(batch: DataFrame, load: str) -> None:
        rates.merge(
            clean_changes(batch.filter(~is_delete()), table, REPORTING_DATE, key)
        )

    changes = Export(spark, data_dir).stream(table)
    start_stream(changes, upsert, lake.checkpoint("silver", name)).awaitTermination()
    return rates.read().select(*key, "rate", F.col("id").alias("source_id"))
