"""Sign-in activity metrics and threat detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import title_case
from ledgerlake.functions.labels import (
    is_failed,
    is_known_city,
    is_successful,
    is_untrusted,
)
from ledgerlake.functions.utc import add_duration, utc_day
from ledgerlake.marts.security import THREAT_COUNTS
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.joins import select_with_join_key, lookup
from ledgerlake.operators.ranking import rank_by_count
from ledgerlake.operators.sequences import SlicedWindow
from ledgerlake.sinks.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error under 1%.
_HLL_PRECISION = 14


def threats_by_city(daily_security: DataFrame) -> DataFrame:
    """Aggregate the security mart by city and rank by the sum of the three threat counts."""
    city_totals = (
        daily_security.groupBy("location_city")
        .agg(*[F.sum(name).alias(name) for name in ("total_login", *THREAT_COUNTS)])
        .withColumn("failure_rate", F.try_divide("total_failed_logins", "total_login"))
        .withColumn("threats", sum(map(F.col, THREAT_COUNTS)))
    )
    return rank_by_count(city_totals, "threats", "threat_rank", dense=True).drop(
        "threats"
    )


def find_failed_sign_in_streaks(sign_ins: DataFrame, min_failures: int) -> DataFrame:
    """Find consecutive failed sign-ins per account, with the time of the next success, if any."""
    attempts = filter_not_null(sign_ins, "account_id", "sign_in_time", "status")
    window = SlicedWindow.over_time(["account_id"], ["sign_in_time", "id"])
    return (
        window.runs(attempts.withColumn("is_failure", is_failed()), ["is_failure"])
        .filter(F.col("is_failure") & (F.col("length") >= min_failures))
        .selectExpr(
            "first.id AS first_sign_in_id",
            "account_id",
            "length AS failure_count",
            "first.sign_in_time AS started_at",
            "last.sign_in_time AS ended_at",
            "following.sign_in_time AS success_at",
        )
    )


def detect_rapid_city_changes(sign_ins: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find successful sign-ins from a different city within `max_gap` of the account's last one.

    Sign-ins without a known city are ignored, so they neither trigger nor mask a city change.
    """
    known_city_sign_ins = (
        filter_not_null(sign_ins.filter(is_successful()), "account_id", "sign_in_time")
        .withColumn("city", title_case("location_city"))
        .filter(is_known_city(F.col("city")))
    )
    window = SlicedWindow.over_time(["account_id"], ["sign_in_time", "id"])
    return (
        window.lag(known_city_sign_ins, "previous", ["sign_in_time", "city"])
        .filter("city != previous.city")
        .filter(F.col("sign_in_time") <= add_duration("previous.sign_in_time", max_gap))
        .selectExpr(
            "id AS sign_in_id",
            "account_id",
            "previous.city AS from_city",
            "city AS to_city",
            "previous.sign_in_time AS left_at",
            "sign_in_time AS arrived_at",
        )
    )


def estimate_active_accounts(
    sign_ins: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active accounts over trailing windows for each day with sign-ins.

    Sign-ins are scanned once to build daily HyperLogLog sketches, which are merged for longer
    windows.
    """
    daily_sketches = (
        filter_not_null(sign_ins.filter(is_successful()), "account_id", "sign_in_time")
        .groupBy(utc_day("sign_in_time"))
        .agg(F.count("*"), F.hll_sketch_agg("account_id", _HLL_PRECISION))
        .toDF("day", "sign_ins", "accounts")
    )
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("accounts")))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("report_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("sign_ins"))).alias("sign_in_count"),
            *estimates,
        )
        .filter("sign_in_count IS NOT NULL")
    )


def find_device_rings(sign_ins: DataFrame, devices: DataFrame) -> DataFrame:
    """Find accounts transitively linked by shared untrusted devices, with their ring id and size.

    Each account is linked to the smallest account id on the device. This yields the same connected
    components as linking all pairs, with only one edge per account and device.
    """
    successful_sign_ins = filter_not_null(
        sign_ins.filter(is_successful()), "account_id", "device_id"
    )
    untrusted_devices = select_with_join_key(
        devices.filter(is_untrusted()), "device_id"
    )
    pairs = successful_sign_ins.select("device_id", "account_id").distinct()
    untrusted_pairs = materialize(
        lookup(pairs, untrusted_devices, "device_id", "left_semi"), "device-uses"
    )
    min_account_ids = untrusted_pairs.groupBy("device_id").agg(
        F.min("account_id").alias("dst")
    )
    edges = lookup(untrusted_pairs, min_account_ids, "device_id").withColumnRenamed(
        "account_id", "src"
    )

    members = connected_components(edges).toDF("account_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg((F.count("*") + 1).alias("ring_size"))
    root_accounts = ring_sizes.selectExpr(
        "ring_id AS account_id", "ring_id", "ring_size"
    )
    return root_accounts.unionByName(lookup(members, ring_sizes, "ring_id"))
