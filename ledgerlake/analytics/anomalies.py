"""Anomaly scoring of transfers against the sending account's behavioural baseline.

Each account's baseline covers four signals: amount, time of day, rate of one-off counterparties
and sign-in devices. Each signal yields a surprisal, roughly the transfer's negative log-likelihood,
and the anomaly score is their sum. Scoring is leave-one-out, so a fraudulent transfer cannot bias
its own baseline. Sparse histories are smoothed to avoid inflated scores for new accounts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.labels import is_successful, is_untrusted
from ledgerlake.functions.utc import DAY, time_bucket, utc_day
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.fx import Rates
from ledgerlake.operators.joins import asof_join, select_with_join_key, lookup
from ledgerlake.sinks.scratch import materialize

DAY_PARTS = 6
SESSION_LENGTH = timedelta(hours=1)
UNTRUSTED_DEVICE_SURPRISAL = 1.0

# Per-account smoothing prior: a pseudo-count of transfers and the variance of their log amounts.
PRIOR_TRANSFERS, PRIOR_VARIANCE = 4, 1.0


def score_transfers(
    transfers: DataFrame,
    accounts: DataFrame,
    sign_ins: DataFrame,
    devices: DataFrame,
    rates: Rates,
) -> DataFrame:
    """Return each transfer's four surprisals, their sum (`anomaly_score`) and the `top_reason`."""
    features = rates.attach(
        transfers, utc_day("txn_time"), missing="last_known"
    ).select(
        F.col("id").alias("transfer_id"),
        F.col("from_account_id").alias("account_id"),
        "txn_time",
        F.expr("amount * rate AS amount_vnd"),
        F.expr("log1p(amount * rate) AS size"),
        F.pmod(time_bucket("txn_time", DAY / DAY_PARTS), DAY_PARTS)
        .cast("int")
        .alias("day_part"),
        F.expr("coalesce('a' || to_account_id, 'm' || merchant_id) AS partner"),
    )
    features = materialize(features, "described")
    counterparty_counts = (
        filter_not_null(features, "account_id", "partner")
        .groupBy("account_id", "partner")
        .agg(F.count("*").alias("times_paid"))
    )
    one_off_counts = counterparty_counts.groupBy("account_id").agg(
        F.expr("count_if(times_paid = 1) AS one_offs")
    )
    baselines = (
        _compute_account_baselines(features)
        .join(one_off_counts, "account_id", "left")
        .join(
            select_with_join_key(accounts, "account_id", "owner_id"),
            "account_id",
            "left",
        )
    )
    device_surprisals = _compute_device_surprisals(sign_ins, devices)
    with_device = asof_join(
        features,
        device_surprisals,
        "account_id",
        "txn_time",
        "sign_in_time",
        SESSION_LENGTH,
    )
    enriched = lookup(
        lookup(with_device, counterparty_counts, ["account_id", "partner"]),
        baselines,
        "account_id",
    )

    surprisals = {
        "amount": _amount_surprisal(),
        "time": F.expr(
            f"-ln({DAY_PARTS} * get(by_day_part, day_part) / (timed - 1 + {DAY_PARTS}))"
        ),
        "partner": F.expr("IF(times_paid = 1, -ln(one_offs / (addressed + 1)), 0)"),
        "device": F.col("device_surprise"),
    }
    score_columns = {
        f"{name}_surprise": F.greatest(value, F.lit(0.0))
        for name, value in surprisals.items()
    }
    top_signal = F.greatest(
        *[
            F.expr(f"named_struct('size', {name}_surprise, 'habit', '{name}')")
            for name in surprisals
        ]
    )
    return enriched.withColumns(score_columns).select(
        *[
            "transfer_id",
            "account_id",
            "owner_id",
            "txn_time",
            "amount_vnd",
            *score_columns,
        ],
        sum(map(F.col, score_columns)).alias("anomaly_score"),
        F.when(top_signal["size"] > 0, top_signal["habit"]).alias("top_reason"),
    )


def _compute_account_baselines(features: DataFrame) -> DataFrame:
    day_part_counts = [
        F.count_if(F.col("day_part") == part) for part in range(DAY_PARTS)
    ]
    return features.groupBy("account_id").agg(
        F.count("size").alias("sized"),
        F.avg("size").alias("mean_size"),
        F.var_pop("size").alias("size_variance"),
        F.count("day_part").alias("timed"),
        F.array(*day_part_counts).alias("by_day_part"),
        F.count("partner").alias("addressed"),
    )


def _amount_surprisal() -> Column:
    """Return the leave-one-out Student's t surprisal of log amounts above the account's mean."""
    count = F.col("sized")
    other_count = F.nullif(F.col("sized") - 1, F.lit(0))
    deviation = F.col("size") - F.col("mean_size")
    own_sum_sq = deviation**2 * count / other_count
    other_sum_sq = (
        F.col("size_variance") * count - own_sum_sq + PRIOR_TRANSFERS * PRIOR_VARIANCE
    )
    surprisal = (other_count + PRIOR_TRANSFERS) / 2 * F.log1p(own_sum_sq / other_sum_sq)
    return F.when(deviation > 0, surprisal)


def _compute_device_surprisals(sign_ins: DataFrame, devices: DataFrame) -> DataFrame:
    """Score device rarity per account and sign-in time, relative to the most used device."""
    successful_sign_ins = filter_not_null(
        sign_ins.filter(is_successful()), "account_id", "device_id", "sign_in_time"
    )
    successful_sign_ins = materialize(
        successful_sign_ins.select("account_id", "device_id", "sign_in_time"),
        "sign-ins",
    )
    usage_counts = successful_sign_ins.groupBy("account_id", "device_id").agg(
        F.count("*").alias("uses")
    )
    max_usage = usage_counts.groupBy("account_id").agg(F.max("uses").alias("most_uses"))
    trust_flags = select_with_join_key(devices, "device_id", "is_trusted")
    untrusted_penalty = F.when(is_untrusted(), UNTRUSTED_DEVICE_SURPRISAL).otherwise(
        0.0
    )
    surprisals = lookup(
        lookup(usage_counts, max_usage, "account_id"), trust_flags, "device_id"
    ).select(
        "account_id",
        "device_id",
        (F.expr("ln(most_uses / uses)") + untrusted_penalty).alias("surprise"),
    )
    return (
        lookup(successful_sign_ins, surprisals, ["account_id", "device_id"])
        .groupBy("account_id", "sign_in_time")
        .agg(F.max("surprise").alias("device_surprise"))
    )
