"""Reports on the quality of bronze, silver and gold data."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.analytics import quality
from ledgerlake.bank import open_bank
from ledgerlake.defaults import REPORTING_DATE
from ledgerlake.functions.cleaning import money
from ledgerlake.lake import Lake, is_lake
from ledgerlake.marts import MARTS, SHARED_COLUMNS
from ledgerlake.operators import profiling
from ledgerlake.operators.cleansing import is_delete
from ledgerlake.operators.frames import union_with_label
from ledgerlake.operators.ranking import sample_exactly
from ledgerlake.plans.silver import load_export
from ledgerlake.sources.export import EXPORTED_TABLES
from ledgerlake.steps import run_steps
from ledgerlake.tables import NATURAL_KEYS, TABLES, HISTORY_TABLES
from ledgerlake.validation import validate_gold, validate_history, validate_silver

CATEGORICAL_COLUMNS = {
    "person": ["gender"],
    "account": ["account_type", "currency_code", "account_level"],
    "loan_account": ["status"],
}


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every column of every bronze table."""
    logs = _read_bronze_logs(spark, data_dir)
    return union_with_label(
        {name: profiling.null_profile(log) for name, log in logs.items()}
    )


def dq_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct, duplicate and re-ingested rows in every bronze table."""
    return quality.count_log_duplicates(_read_bronze_logs(spark, data_dir))


def cdc_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and out-of-order changes in every bronze table."""
    return quality.check_log_health(
        _read_bronze_logs(spark, data_dir), partitioned=is_lake(spark, data_dir)
    )


def dq_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw values of the categorical bronze columns by frequency."""
    logs = _read_bronze_logs(spark, data_dir, CATEGORICAL_COLUMNS)
    return union_with_label(
        {
            name: profiling.value_counts(log, CATEGORICAL_COLUMNS[name])
            for name, log in logs.items()
        }
    )


def dq_balance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean and spread of bronze account balances per currency."""
    return profiling.numeric_profile(
        _read_balances(spark, data_dir), "balance", "currency_code"
    )


def dq_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of bronze account balances per currency."""
    balances = _read_balances(spark, data_dir)
    return profiling.percentile_profile(
        balances, "balance", "currency_code", (25, 50, 75, 95, 99)
    )


def dq_loan_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan rows with a balance above principal, debt after closure, or an end before start."""
    return quality.find_loan_rule_violations(
        open_bank(spark, data_dir).log("loan_account")
    )


def dq_transfer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers with an invalid payee, amount or booking time.

    A transfer needs an amount and exactly one payee other than the sender, and must not be booked
    before it occurred.
    """
    return quality.find_transfer_rule_violations(
        open_bank(spark, data_dir).current("transfer")
    )


def dq_cleaning_impact(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Count the customer and account values each cleaning rule would change, discard or fill."""
    logs = _read_bronze_logs(spark, data_dir, ["person", "account"])
    return union_with_label(
        {
            name: quality.measure_cleaning_impact(log, TABLES[name], run_date)
            for name, log in logs.items()
        }
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each foreign key in the source schema."""
    return quality.count_orphaned_rows(open_bank(spark, data_dir).current)


def dq_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account, loan, transfer and rate currency codes missing from the currency table."""
    return quality.find_unknown_currencies(open_bank(spark, data_dir).current)


def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that violate the source's unique constraints among non-deleted rows."""
    bank = open_bank(spark, data_dir)

    def find_duplicates(name: str) -> DataFrame:
        active_df = bank.latest_as_stored(name).filter(~is_delete())
        return quality.find_duplicate_keys(active_df, TABLES[name], NATURAL_KEYS[name])

    return union_with_label({name: find_duplicates(name) for name in NATURAL_KEYS})


def sample_k_rows(
    spark: SparkSession, data_dir: str, k: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of `k` positive-balance accounts for audits and spot checks."""
    latest_df = open_bank(spark, data_dir).latest_as_stored("account")
    positive_balance_df = latest_df.filter(~is_delete() & (F.col("balance") > 0))
    population_df = positive_balance_df.selectExpr(
        "id AS account_id", "owner_id", "currency_code", "balance"
    )
    return sample_exactly(population_df, "account_id", k, seed)


def dq_silver_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all twelve silver tables, then validate their schemas and count and preview their keys."""
    return validate_silver(load_export(spark, data_dir, list(TABLES), lake_dir))


def dq_history_integrity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the three history tables, then count empty, overlapping and misflagged versions."""
    return validate_history(load_export(spark, data_dir, HISTORY_TABLES, lake_dir))


def dq_gold_report(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    run_date: date = REPORTING_DATE,
) -> DataFrame:
    """Build the five marts, then validate their schemas and reconcile them with their sources."""
    lake, bank = Lake.at(spark, lake_dir), open_bank(spark, data_dir, run_date)
    bank = bank.remembering(**SHARED_COLUMNS)
    run_steps(
        spark, {name: partial(mart.refresh, lake, bank) for name, mart in MARTS.items()}
    )
    return validate_gold(lake, bank)


def _read_bronze_logs(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = EXPORTED_TABLES
) -> dict[str, DataFrame]:
    bank = open_bank(spark, data_dir)
    return {name: bank.log(name).drop("cdc_priority") for name in tables}


def _read_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        open_bank(spark, data_dir)
        .log("account")
        .withColumn("balance", money("balance"))
    )
