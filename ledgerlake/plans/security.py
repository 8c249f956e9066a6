"""Reports on sign-ins and suspicious transfers, for the security and fraud teams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import access, anomalies, fraud
from ledgerlake.bank import open_bank
from ledgerlake.marts.security import THREAT_COUNTS, daily_security, flagged_sign_ins
from ledgerlake.operators.joins import select_with_join_key


def login_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-in with flags for failure, untrusted device and unusual location."""
    flagged_df = flagged_sign_ins(open_bank(spark, data_dir))
    output_columns = ("account_id", "owner_id", "sign_in_time", *THREAT_COUNTS.values())
    return select_with_join_key(flagged_df, "sign_in_id", *output_columns)


def geo_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by failed, untrusted and unusual sign-ins."""
    return access.threats_by_city(daily_security(open_bank(spark, data_dir)))


def failed_login_runs(
    spark: SparkSession, data_dir: str, min_failures: int = 5
) -> DataFrame:
    """Find streaks of failed sign-ins per account, and flag those followed by a success."""
    return access.find_failed_sign_in_streaks(
        open_bank(spark, data_dir).current("sign_in"), min_failures
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Detect rapid city changes between an account's sign-ins, a sign of stolen credentials."""
    sign_ins = open_bank(spark, data_dir).current("sign_in")
    return access.detect_rapid_city_changes(sign_ins, timedelta(minutes=minutes))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for each day."""
    return access.estimate_active_accounts(
        open_bank(spark, data_dir).current("sign_in")
    )


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts connected through shared untrusted devices."""
    bank = open_bank(spark, data_dir)
    return access.find_device_rings(bank.current("sign_in"), bank.devices())


def velocity_alerts(
    spark: SparkSession, data_dir: str, minutes: int = 60, min_receipts: int = 5
) -> DataFrame:
    """Detect accounts with bursts of incoming transfers, a sign of smurfing."""
    transfers = open_bank(spark, data_dir).current("transfer")
    return fraud.detect_receipt_bursts(
        transfers, timedelta(minutes=minutes), min_receipts
    )


def approx_large_transfers(
    spark: SparkSession, data_dir: str, fraction: float = 0.99
) -> DataFrame:
    """Find transfers above the approximate `fraction` quantile for their currency."""
    return fraud.find_large_transfers(
        open_bank(spark, data_dir).current("transfer"), fraction
    )


def blocked_party_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transfers whose sender or receiver was blocked at transaction time."""
    bank = open_bank(spark, data_dir)
    transfers = bank.current("transfer")
    return fraud.find_blocked_party_transfers(
        transfers, bank.changes("account"), bank.changes("person")
    )


def new_device_transfers(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Find transfers sent soon after a new device's first sign-in, a sign of account takeover."""
    bank = open_bank(spark, data_dir)
    transfers = bank.current("transfer")
    sign_ins = bank.current("sign_in")
    return fraud.find_transfers_after_new_device(
        transfers, sign_ins, timedelta(minutes=minutes)
    )


def round_trip_transfers(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Detect circular transfers that return funds to the sender through two other accounts."""
    transfers = open_bank(spark, data_dir).current("transfer")
    return fraud.detect_circular_transfers(transfers, timedelta(hours=hours))


def money_trail(spark: SparkSession, data_dir: str, max_hops: int = 4) -> DataFrame:
    """Trace possible fund flows from blocked accounts, hop by hop in chronological order."""
    bank = open_bank(spark, data_dir)
    return fraud.trace_funds_from_blocked_accounts(
        bank.current("transfer"), bank.current("account"), max_hops
    )


def account_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Rank accounts by PageRank over the transfer graph."""
    return fraud.rank_accounts_by_pagerank(
        open_bank(spark, data_dir).current("transfer"), iterations
    )


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transfer by its deviation from the account's baseline, for fraud review."""
    bank = open_bank(spark, data_dir)
    return anomalies.score_transfers(
        bank.current("transfer"),
        bank.current("account"),
        bank.current("sign_in"),
        bank.devices(),
        bank.rates(),
    )
