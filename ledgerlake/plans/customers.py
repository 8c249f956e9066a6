"""Reports on customers, for marketing and relationship managers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import accounts, customers
from ledgerlake.bank import open_bank
from ledgerlake.defaults import MONTH_ENDS, REPORTING_DATE
from ledgerlake.functions.utc import start_of_day
from ledgerlake.marts.customers import customer_profiles
from ledgerlake.marts.merchants import purchases


def generational_matrix(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Pivot merchant spending by category and generation."""
    return customers.pivot_spend_by_generation(
        purchases(open_bank(spark, data_dir, run_date))
    )


def segment_counts(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Summarize customer count, share and net worth by segment."""
    bank = open_bank(spark, data_dir, run_date)
    return customers.summarize_segments(customer_profiles(bank, with_sign_ins=False))


def segment_migration(
    spark: SparkSession,
    data_dir: str,
    first: date = MONTH_ENDS[0],
    last: date = REPORTING_DATE,
) -> DataFrame:
    """Count customer segment transitions between two end-of-day snapshots."""
    bank = open_bank(spark, data_dir)
    return customers.count_segment_transitions(
        customer_profiles(bank.at_close_of(first), with_sign_ins=False),
        customer_profiles(bank.at_close_of(last), with_sign_ins=False),
    )


def upsell_leads(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORTING_DATE,
    min_net_worth: float = 50_000_000.0,
    active_since: date | None = None,
) -> DataFrame:
    """Find Standard customers close to Gold who signed in this month, or since `active_since`."""
    profiles = customer_profiles(open_bank(spark, data_dir, run_date))
    activity_cutoff = start_of_day(active_since or run_date.replace(day=1))
    return customers.find_gold_upgrade_candidates(
        profiles, min_net_worth, activity_cutoff
    )


def vip_list(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE, k: int = 100
) -> DataFrame:
    """Return the top `k` VIP customers by net worth."""
    bank = open_bank(spark, data_dir, run_date)
    return customers.rank_vips_by_net_worth(
        customer_profiles(bank, with_sign_ins=False), k
    )


def account_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account a tier by USD balance and compare it with the recorded level."""
    return accounts.assign_account_tiers(open_bank(spark, data_dir).current("account"))


def customer_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer relocations between cities."""
    return customers.find_relocations(open_bank(spark, data_dir).changes("person"))


def rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on transfer recency, frequency and monetary value."""
    return customers.score_rfm_quintiles(_load_rfm_measures(spark, data_dir, run_date))


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    run_date: date = REPORTING_DATE,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Group customers into `k` clusters by recency, frequency and monetary value."""
    return customers.assign_rfm_clusters(
        _load_rfm_measures(spark, data_dir, run_date), k, seed
    )


def _load_rfm_measures(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    bank = open_bank(spark, data_dir)
    return customers.compute_rfm_measures(
        bank.current("transfer"), bank.current("account"), bank.rates(), run_date
    )
