"""Suspicious transfer detection and fund tracing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.labels import is_successful
from ledgerlake.functions.measures import is_true
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.graph import (
    find_earliest_arrivals,
    page_rank,
    find_temporal_triangles,
)
from ledgerlake.operators.history import temporal_join
from ledgerlake.operators.joins import asof_join, select_with_join_key, lookup
from ledgerlake.operators.profiling import PERCENTILE_ACCURACY
from ledgerlake.operators.sequences import trailing_count
from ledgerlake.sinks.scratch import materialize


def detect_receipt_bursts(
    transfers: DataFrame, window_duration: timedelta, min_receipts: int
) -> DataFrame:
    """Find accounts that received at least `min_receipts` transfers within a sliding window."""
    receipts = filter_not_null(
        transfers.filter(is_successful()), "to_account_id", "txn_time"
    ).selectExpr("to_account_id AS account_id", "txn_time")
    return (
        trailing_count(receipts, "account_id", "txn_time", window_duration, "recent")
        .filter(F.col("recent") >= min_receipts)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("alert_count"),
            F.max("recent").alias("peak_count"),
            F.min("txn_time").alias("first_alert_time"),
            F.max("txn_time").alias("last_alert_time"),
        )
    )


def find_large_transfers(transfers: DataFrame, quantile: float) -> DataFrame:
    """Find successful transfers with amounts above their currency's approximate `quantile`."""
    successful_transfers = select_with_join_key(
        filter_not_null(transfers.filter(is_successful()), "amount", "currency_code"),
        "transfer_id",
        "from_account_id",
        "currency_code",
        "amount",
    )
    threshold = F.percentile_approx("amount", quantile, PERCENTILE_ACCURACY).alias(
        "threshold"
    )
    # Materialize to keep one threshold per currency, since a recomputed sketch may differ slightly.
    thresholds = materialize(
        successful_transfers.groupBy("currency_code").agg(threshold), "thresholds"
    )
    with_threshold = lookup(successful_transfers, thresholds, "currency_code", "inner")
    return with_threshold.filter("amount > threshold").select(
        *successful_transfers.columns, "threshold"
    )


def find_blocked_party_transfers(
    transfers: DataFrame, account_changes: DataFrame, person_changes: DataFrame
) -> DataFrame:
    """Find parties to successful transfers whose account or owner was blocked at transaction time.

    The temporal joins only cover accounts that were ever blocked or ever had an owner who was.
    """
    ever_blocked_owners = select_with_join_key(
        person_changes.filter("is_blocked"), "owner_id"
    ).distinct()
    candidate_accounts = (
        lookup(
            account_changes,
            ever_blocked_owners.withColumn("flagged", F.lit(True)),
            "owner_id",
        )
        .filter("is_blocked OR flagged")
        .select("id")
        .distinct()
    )
    candidate_accounts = materialize(candidate_accounts, "watched")
    parties = filter_not_null(transfers.filter(is_successful()), "txn_time").selectExpr(
        "id AS transfer_id",
        "stack(2, 'sender', from_account_id, 'receiver', to_account_id) AS (side, account_id)",
        "txn_time",
    )
    with_account = temporal_join(
        lookup(
            parties,
            select_with_join_key(candidate_accounts, "account_id"),
            "account_id",
            "left_semi",
        ),
        lookup(account_changes, candidate_accounts, "id", "left_semi"),
        "account_id",
        "txn_time",
        ["owner_id", "is_blocked"],
    ).select(
        *["transfer_id", "side", "account_id", "owner_id", "txn_time"],
        is_true("is_blocked").alias("account_blocked"),
    )
    return (
        temporal_join(
            with_account, person_changes, "owner_id", "txn_time", ["is_blocked"]
        )
        .select(*with_account.columns, is_true("is_blocked").alias("owner_blocked"))
        .filter("account_blocked OR owner_blocked")
    )


def find_transfers_after_new_device(
    transfers: DataFrame, sign_ins: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find transfers sent within `max_gap` of the account's first sign-in on a new device.

    The account's initial device does not count as new.
    """
    successful_sign_ins = filter_not_null(
        sign_ins.filter(is_successful()), "account_id", "device_id", "sign_in_time"
    )
    device_first_seen = successful_sign_ins.groupBy("account_id", "device_id").agg(
        F.min("sign_in_time").alias("debut_time")
    )
    device_first_seen = materialize(device_first_seen, "first-uses")
    account_first_seen = device_first_seen.groupBy("account_id").agg(
        F.min("debut_time").alias("first_seen")
    )
    new_devices = (
        lookup(device_first_seen, account_first_seen, "account_id")
        .filter("debut_time > first_seen")
        .groupBy("account_id", "debut_time")
        .agg(F.max("device_id").alias("device_id"))
        .select("account_id", "device_id", "debut_time")
    )
    outgoing_transfers = filter_not_null(
        transfers.filter(is_successful()), "from_account_id", "txn_time"
    ).selectExpr(
        "id AS transfer_id",
        "from_account_id AS account_id",
        "txn_time",
        "amount",
        "currency_code",
    )
    matched = asof_join(
        outgoing_transfers, new_devices, "account_id", "txn_time", "debut_time", max_gap
    )
    return filter_not_null(matched, "debut_time")


def build_payment_edges(transfers: DataFrame) -> DataFrame:
    """Build a graph edge list from successful account-to-account transfers."""
    account_transfers = filter_not_null(
        transfers.filter(is_successful()), "from_account_id", "to_account_id"
    )
    return account_transfers.selectExpr(
        "id", "from_account_id AS src", "to_account_id AS dst", "txn_time AS time"
    )


def detect_circular_transfers(
    transfers: DataFrame, max_duration: timedelta
) -> DataFrame:
    """Find transfers that start an A -> B -> C -> A cycle completed within `max_duration`."""
    cycles = find_temporal_triangles(
        filter_not_null(build_payment_edges(transfers), "time"), max_duration
    )
    return cycles.toDF(
        "transfer_id", "account_id", "txn_time", "trip_count", "returned_at"
    )


def trace_funds_from_blocked_accounts(
    transfers: DataFrame, accounts: DataFrame, max_hops: int
) -> DataFrame:
    """Find non-blocked accounts reachable from blocked accounts through time-ordered transfers."""
    blocked = select_with_join_key(accounts.filter("is_blocked"), "node")
    reachable = find_earliest_arrivals(
        filter_not_null(build_payment_edges(transfers), "time"), blocked, max_hops
    )
    return reachable.join(blocked, "node", "left_anti").toDF(
        "account_id", "hops", "reached_at"
    )


def rank_accounts_by_pagerank(transfers: DataFrame, iterations: int) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, excluding self-transfers."""
    ranks = page_rank(build_payment_edges(transfers).filter("src != dst"), iterations)
    return ranks.withColumnRenamed("node", "account_id")
