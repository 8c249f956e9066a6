"""Reports on how accounts have changed over time."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import accounts
from ledgerlake.bank import open_bank
from ledgerlake.defaults import PERIOD_START, REPORTING_DATE
from ledgerlake.operators.history import (
    VALIDITY_COLUMNS,
    build_daily_versions,
    temporal_join,
    build_tracked_versions,
)
from ledgerlake.operators.joins import select_with_join_key

MID_PERIOD = datetime(2025, 5, 15, 12, tzinfo=UTC)
TRACKED_ACCOUNT_COLUMNS = ("owner_id", "branch_id", "account_level", "is_blocked")


def dedup_latest(
    spark: SparkSession, data_dir: str, table: str = "account"
) -> DataFrame:
    """Return the latest raw bronze row for each id, including deletes."""
    return open_bank(spark, data_dir).latest_as_stored(table)


def scd2_tracked_columns(
    spark: SparkSession, data_dir: str, tracked: Sequence[str] = TRACKED_ACCOUNT_COLUMNS
) -> DataFrame:
    """Build SCD2 account history on tracked columns only, so balance changes add no versions."""
    return build_tracked_versions(
        open_bank(spark, data_dir).changes("account"), ["id"], tracked
    )


def scd2_daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 account history at daily grain, keeping each day's last change."""
    versions = build_daily_versions(
        open_bank(spark, data_dir).changes("account"), ["id"]
    )
    return versions.select("id", *VALIDITY_COLUMNS, "balance", "account_level")


def scd2_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_PERIOD
) -> DataFrame:
    """Return a snapshot of every account and its owner as of `moment`."""
    bank = open_bank(spark, data_dir)
    return accounts.join_account_owners(
        bank.as_of("account", moment), bank.as_of("person", moment)
    )


def scd2_temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transfer to the version of its sending account valid at transaction time."""
    bank = open_bank(spark, data_dir)
    transfers = select_with_join_key(
        bank.current("transfer"), "transfer_id", "txn_time", "from_account_id"
    )
    account_columns = ["owner_id", "branch_id", "account_level", "balance"]
    return temporal_join(
        transfers,
        bank.changes("account"),
        "from_account_id",
        "txn_time",
        account_columns,
    )


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = REPORTING_DATE,
) -> DataFrame:
    """Compute the monthly average of each account's end-of-day balances."""
    return accounts.compute_monthly_balances(
        open_bank(spark, data_dir).changes("account"), first, last
    )
