"""Customer segmentation, behaviour analysis and targeting."""

from datetime import date, datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import UNKNOWN
from ledgerlake.functions.labels import (
    AGE_GROUPS,
    VIP_GOLD_NET_WORTH,
    is_known_city,
    is_successful,
)
from ledgerlake.functions.measures import share_of_total, sum_or_zero
from ledgerlake.functions.utc import end_of_day, utc_day
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.fx import Rates
from ledgerlake.operators.history import find_transitions
from ledgerlake.operators.joins import select_with_join_key
from ledgerlake.operators.profiling import PERCENTILE_ACCURACY
from ledgerlake.operators.ranking import top_k
from ledgerlake.sinks.scratch import materialize, materialize_with_metric

RFM_MEASURES = ("recency_days", "frequency", "monetary_vnd")
_GENERATION_COLUMNS = dict(
    zip(AGE_GROUPS, ("gen_z", "millennials", "gen_x", "boomers"))
)


def pivot_spend_by_generation(purchases: DataFrame) -> DataFrame:
    """Pivot merchant spend into one row per category and one column per generation."""
    age_group = F.col("age_group")
    spend = F.col("amount")
    conditions = {
        column: age_group == label for label, column in _GENERATION_COLUMNS.items()
    }
    conditions["unknown_age"] = age_group.isNull() | (age_group == UNKNOWN)
    return purchases.groupBy("category").agg(
        *[
            sum_or_zero(F.when(condition, spend)).alias(column)
            for column, condition in conditions.items()
        ]
    )


def summarize_segments(profiles: DataFrame) -> DataFrame:
    amount_columns = ("total_balance_vnd", "total_debt_vnd")
    segments = profiles.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        *[F.sum(name).alias(name) for name in amount_columns]
    )
    share = share_of_total("customer_count").alias("customer_share")
    return segments.select("segment", "customer_count", share, *amount_columns)


def count_segment_transitions(
    old_profiles: DataFrame, new_profiles: DataFrame
) -> DataFrame:
    """Count customers by old and new segment, using null where a snapshot lacks the customer."""
    return (
        old_profiles.selectExpr("person_id", "segment AS from_segment")
        .join(
            new_profiles.selectExpr("person_id", "segment AS to_segment"),
            "person_id",
            "full",
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
    )


def find_gold_upgrade_candidates(
    profiles: DataFrame, min_net_worth: float, active_since: datetime
) -> DataFrame:
    """Find active Standard customers with at least `min_net_worth`, and their gap to Gold."""
    net_worth = F.col("net_worth")
    return (
        profiles.filter(F.col("segment") == "Standard")
        .filter((net_worth >= min_net_worth) & (F.col("last_login_ts") >= active_since))
        .select("person_id", "name", "city", "net_worth", "last_login_ts")
        .withColumn("gap_to_gold_vnd", VIP_GOLD_NET_WORTH - net_worth)
    )


def rank_vips_by_net_worth(profiles: DataFrame, k: int) -> DataFrame:
    profile_columns = ("name", "city", "segment", "num_accounts", "net_worth")
    vips = profiles.filter("segment IN ('VIP Diamond', 'VIP Gold')").select(
        "person_id", *profile_columns
    )
    ranked = top_k(vips, [F.desc("net_worth"), "person_id"], k, "vip_rank")
    return ranked.select("person_id", "vip_rank", *profile_columns)


def find_relocations(person_changes: DataFrame) -> DataFrame:
    """Count moves between known cities, ignoring spelling-only changes."""
    return (
        find_transitions(person_changes, ["id"], "city")
        .filter(is_known_city(F.col("old_value")) & is_known_city(F.col("new_value")))
        .groupBy("old_value", "new_value")
        .agg(F.count("*"), F.count_distinct("id"), F.max("effective_time"))
        .toDF("from_city", "to_city", "move_count", "customer_count", "last_move_time")
    )


def compute_rfm_measures(
    transfers: DataFrame, accounts: DataFrame, rates: Rates, as_of_date: date
) -> DataFrame:
    """Compute each owner's RFM measures from successful outgoing transfers up to `as_of_date`."""
    successful_transfers = transfers.filter(
        is_successful() & (F.col("txn_time") <= end_of_day(as_of_date))
    )
    account_stats = (
        rates.convert(successful_transfers, utc_day("txn_time"), converted="amount")
        .groupBy("from_account_id")
        .agg(F.max("txn_time"), F.count("*"), F.sum("converted"))
        .toDF("account_id", "last_time", "transfers", "converted")
    )
    owners = select_with_join_key(
        filter_not_null(accounts, "owner_id"), "account_id", "owner_id"
    )
    recency = F.datediff(F.lit(as_of_date), utc_day(F.max("last_time")))
    return (
        account_stats.join(owners, "account_id")
        .groupBy("owner_id")
        .agg(recency, F.sum("transfers"), sum_or_zero("converted"))
        .toDF("owner_id", *RFM_MEASURES)
    )


def score_rfm_quintiles(measures: DataFrame) -> DataFrame:
    """Score RFM measures from 1 (worst) to 5 (best), using approximate quintiles to avoid a sort."""
    measures = materialize(measures, "rfm")
    quantiles = [0.2, 0.4, 0.6, 0.8]
    cut_points = measures.agg(
        *[
            F.percentile_approx(name, quantiles, PERCENTILE_ACCURACY)
            for name in RFM_MEASURES
        ]
    ).first()
    recency, frequency, monetary = (
        sum(
            ((F.col(name) > threshold).cast("int") for threshold in thresholds or ()),
            F.lit(0),
        )
        for name, thresholds in zip(RFM_MEASURES, cut_points)
    )
    return measures.withColumns(
        {"r_score": 5 - recency, "f_score": 1 + frequency, "m_score": 1 + monetary}
    )


def assign_rfm_clusters(measures: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign a `cluster_id` by running k-means on log-transformed, standardised RFM measures."""
    measures, owner_count = materialize_with_metric(measures, "rfm", F.count("*"))
    if not owner_count:
        return measures.withColumn("cluster_id", F.lit(0))
    log_features = measures.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_MEASURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    k_means = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster_id")
    return k_means.fit(scaled).transform(scaled).select(*measures.columns, "cluster_id")
