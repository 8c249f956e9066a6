"""Reports on transfer volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import accounts, finance
from ledgerlake.bank import open_bank
from ledgerlake.defaults import PERIOD_START, REPORTING_DATE
from ledgerlake.lake import Lake
from ledgerlake.sinks.parquet import ParquetTable


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total daily transfer volume and day-over-day growth."""
    bank = open_bank(spark, data_dir)
    return finance.compute_daily_growth(bank.current("transfer"), bank.rates())


def branch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by outgoing transfer volume."""
    bank = open_bank(spark, data_dir)
    return finance.rank_branches(
        bank.current("transfer"),
        bank.current("account"),
        bank.current("branch"),
        bank.rates(),
    )


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of transfer count and volume."""
    bank = open_bank(spark, data_dir)
    return finance.compute_channel_shares(
        bank.current("transfer"), bank.current("channel"), bank.rates()
    )


def top_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by spending in each category."""
    bank = open_bank(spark, data_dir)
    transfers = bank.current("transfer")
    merchants = bank.current("merchant")
    return finance.get_top_merchants_by_category(transfers, merchants, bank.rates(), k)


def fx_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every transfer to the base currency under each of the three missing-rate policies."""
    bank = open_bank(spark, data_dir)
    return finance.compare_rate_policies(bank.current("transfer"), bank.rates())


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing FX rates by day and currency, and how much they understate volume."""
    bank = open_bank(spark, data_dir)
    return finance.summarize_missing_rate_volume(bank.current("transfer"), bank.rates())


def financial_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume for audit by the sender's point-in-time branch, at the last known rate."""
    bank = open_bank(spark, data_dir)
    return finance.compute_point_in_time_volume(
        bank.current("transfer"), bank.changes("account"), bank.rates()
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile transfer booking lag to show how long daily figures are subject to restatement."""
    return finance.compute_booking_lags(open_bank(spark, data_dir).current("transfer"))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = PERIOD_START,
    last: date = REPORTING_DATE,
) -> DataFrame:
    """Forecast next week's daily transfer count per channel from trend and weekly seasonality."""
    bank = open_bank(spark, data_dir)
    return finance.forecast_next_week(
        bank.current("transfer"), bank.current("channel"), first, last
    )


def account_statements(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each account's monthly statements: debits and credits in order, with running totals."""
    lines = accounts.build_statement_lines(
        open_bank(spark, data_dir).current("transfer")
    )
    path = Lake.at(spark, lake_dir).path("statements")
    sort_columns = ("account_id", "line_number")
    table = ParquetTable(spark, path, lines.schema, ("month_start",), sort_columns)
    table.replace_all(lines)
    return table.read()
