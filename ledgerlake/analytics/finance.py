"""Transfer volume trends, breakdowns and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.labels import is_successful
from ledgerlake.functions.measures import share_of_total, sum_or_zero
from ledgerlake.functions.utc import utc_day
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.fx import Rates
from ledgerlake.operators.history import temporal_join
from ledgerlake.operators.joins import select_with_join_key
from ledgerlake.operators.ranking import top_k_per_key

_VOLUME_COLUMNS = ("total_transactions", "total_amount_vnd")


def aggregate_volume(transfers: DataFrame, rates: Rates, *keys: str) -> DataFrame:
    """Count successful transfers with a non-null amount and sum them in the base currency.

    `keys` are the grouping columns: transfer columns or `report_date`, the UTC transaction date.
    """
    successful_transfers = filter_not_null(transfers.filter(is_successful()), "amount")
    with_date = successful_transfers.withColumn("report_date", utc_day("txn_time"))
    return (
        rates.convert(with_date, F.col("report_date"), converted="amount")
        .groupBy(*keys)
        .agg(F.count("*"), F.sum("converted"))
        .toDF(*keys, *_VOLUME_COLUMNS)
    )


def compute_daily_growth(transfers: DataFrame, rates: Rates) -> DataFrame:
    """Compute daily volume and its growth over the previous calendar day."""
    daily_volume = aggregate_volume(
        filter_not_null(transfers, "txn_time"), rates, "report_date"
    )
    previous_day_window = Window.orderBy(F.unix_date("report_date")).rangeBetween(
        -1, -1
    )
    return daily_volume.withColumn(
        "previous_amount_vnd", F.first("total_amount_vnd").over(previous_day_window)
    ).withColumn("growth", F.try_divide("total_amount_vnd", "previous_amount_vnd") - 1)


def rank_branches(
    transfers: DataFrame, accounts: DataFrame, branches: DataFrame, rates: Rates
) -> DataFrame:
    """Rank all branches by the outgoing transfer volume of their accounts."""
    account_volume = aggregate_volume(transfers, rates, "from_account_id").join(
        select_with_join_key(accounts, "from_account_id", "branch_id"),
        "from_account_id",
    )
    return (
        select_with_join_key(
            branches, "branch_id", "branch_name", F.col("city").alias("branch_city")
        )
        .join(_sum_volume_by(account_volume, "branch_id"), "branch_id", "left")
        .fillna(0, _VOLUME_COLUMNS)
        .withColumn(
            "volume_rank",
            F.dense_rank().over(Window.orderBy(F.desc("total_amount_vnd"))),
        )
    )


def compute_channel_shares(
    transfers: DataFrame, channels: DataFrame, rates: Rates
) -> DataFrame:
    """Compute each channel's share of transfer count and amount. Unknown channels form one row."""
    codes = select_with_join_key(channels, "channel_id", "channel_code")
    channel_volume = aggregate_volume(transfers, rates, "channel_id").join(
        codes, "channel_id", "left"
    )
    return _sum_volume_by(channel_volume, "channel_code").withColumns(
        {
            "transaction_share": share_of_total("total_transactions"),
            "amount_share": share_of_total("total_amount_vnd"),
        }
    )


def get_top_merchants_by_category(
    transfers: DataFrame, merchants: DataFrame, rates: Rates, k: int
) -> DataFrame:
    """Return the top `k` merchants by spend per category, with their count of paying accounts."""
    merchant_payments = filter_not_null(transfers, "merchant_id")
    merchant_spend = (
        aggregate_volume(merchant_payments, rates, "merchant_id", "from_account_id")
        .groupBy("merchant_id")
        .agg(
            F.sum("total_amount_vnd").alias("spend_vnd"),
            F.count("from_account_id").alias("payer_count"),
        )
    )
    merchant_dim = select_with_join_key(
        merchants, "merchant_id", "category", F.col("name").alias("merchant_name")
    )
    order = [F.desc("spend_vnd"), "merchant_id"]
    top_merchants = top_k_per_key(
        merchant_dim.join(merchant_spend, "merchant_id"),
        ["category"],
        order,
        k,
        "spend_rank",
    )
    return top_merchants.select(
        *merchant_dim.columns, "spend_rank", "spend_vnd", "payer_count"
    )


def compare_rate_policies(transfers: DataFrame, rates: Rates) -> DataFrame:
    """Convert each transfer to the base currency under all three missing-rate policies."""
    with_date = select_with_join_key(
        transfers,
        "transfer_id",
        utc_day("txn_time").alias("txn_date"),
        "currency_code",
        "amount",
    )
    return rates.attach(with_date, F.col("txn_date"), missing="last_known").selectExpr(
        *with_date.columns,
        "rate_missing",
        "amount * IF(rate_missing, 1, rate) AS vnd_or_one",
        "amount * IF(rate_missing, NULL, rate) AS vnd_or_null",
        "amount * rate AS vnd_last_known",
    )


def summarize_missing_rate_volume(transfers: DataFrame, rates: Rates) -> DataFrame:
    """Aggregate successful transfers for each day and currency with no exchange rate.

    The marts convert these amounts at a rate of 1. `understated_vnd` is the shortfall compared with
    using the last known rate, or null if the currency has no earlier rate.
    """
    daily_totals = (
        filter_not_null(transfers.filter(is_successful()), "amount")
        .groupBy(utc_day("txn_time").alias("report_date"), "currency_code")
        .agg(
            F.count("*").alias("transfer_count"), F.sum("amount").alias("total_amount")
        )
    )
    return (
        rates.attach(daily_totals, F.col("report_date"), missing="last_known")
        .filter("rate_missing")
        .selectExpr(
            *daily_totals.columns,
            "rate AS last_known_rate",
            "total_amount * (rate - 1) AS understated_vnd",
        )
    )


def compute_point_in_time_volume(
    transfers: DataFrame, account_changes: DataFrame, rates: Rates
) -> DataFrame:
    """Compute daily volume by the sender's branch at transaction time, using the last known rate.

    Transfers in a currency with no rate yet are counted but excluded from the total amount.
    """
    successful_transfers = filter_not_null(
        transfers.filter(is_successful()), "amount", "txn_time"
    ).select("from_account_id", "txn_time", "currency_code", "amount")
    currency_totals = (
        temporal_join(
            successful_transfers,
            account_changes,
            "from_account_id",
            "txn_time",
            ["branch_id"],
        )
        .groupBy(utc_day("txn_time").alias("report_date"), "branch_id", "currency_code")
        .agg(F.count("*").alias("transfers"), F.sum("amount").alias("amount"))
    )
    forward_filled_count = F.expr("IF(rate_missing AND rate IS NOT NULL, transfers, 0)")
    return (
        rates.attach(currency_totals, F.col("report_date"), missing="last_known")
        .groupBy("report_date", "branch_id")
        .agg(
            F.sum("transfers").alias("total_transactions"),
            F.sum(forward_filled_count).alias("carried_rate_count"),
            F.expr("sum(IF(rate IS NULL, transfers, 0)) AS no_rate_count"),
            sum_or_zero(F.col("amount") * F.col("rate")).alias("total_amount_vnd"),
        )
    )


def compute_booking_lags(transfers: DataFrame) -> DataFrame:
    """Count each day's transfers by booking lag in days, with the cumulative share booked."""
    cumulative_window = Window.partitionBy("report_date").orderBy(
        F.asc_nulls_last("lag_days")
    )
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    booked_count = F.sum("transfer_count")
    return (
        filter_not_null(transfers, "txn_time")
        .withColumn("report_date", utc_day("txn_time"))
        .groupBy(
            "report_date",
            F.datediff(utc_day("create_time"), "report_date").alias("lag_days"),
        )
        .agg(F.count("*").alias("transfer_count"))
        .withColumn(
            "complete_share",
            booked_count.over(cumulative_window) / booked_count.over(day_window),
        )
    )


def forecast_next_week(
    transfers: DataFrame, channels: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily successful transfer counts per channel for the seven days after `end_date`.

    Fits a least-squares model with a shared slope and one intercept per weekday to the daily counts
    from `start_date` to `end_date`. The closed-form solution needs only two sums per channel and
    weekday, and days without transfers contribute zero to both.
    """
    num_days = (end_date - start_date).days + 1
    if num_days < 14:
        raise ValueError("a weekday pattern needs at least two weeks of history")
    # Offsets are relative to the first forecast day, so weekday w falls on w - 7, w - 14 and so on.
    day_offsets = [range(weekday - 7, -num_days - 1, -7) for weekday in range(7)]
    mean_offsets = [sum(days) / len(days) for days in day_offsets]
    sum_sq = sum(
        (day - mean) ** 2
        for days, mean in zip(day_offsets, mean_offsets)
        for day in days
    )

    weekday_sums = (
        transfers.filter(is_successful())
        .withColumn("day", F.datediff(utc_day("txn_time"), F.lit(end_date)) - 1)
        .filter(F.col("day").between(-num_days, -1))
        .groupBy("channel_id", F.pmod("day", F.lit(7)).alias("weekday"))
        .agg(F.count("*").alias("transfers"), F.sum("day").alias("day_sum"))
    )
    weekdays = F.posexplode(F.lit(mean_offsets)).alias("weekday", "middle")
    sum_cross_products = F.expr("sum(day_sum - middle * transfers)")
    slope = sum_cross_products.over(Window.partitionBy("channel_id")) / sum_sq
    mean_count = F.col("transfers") / F.get(
        F.lit([len(days) for days in day_offsets]), "weekday"
    )
    prediction = mean_count + slope * F.expr("weekday - middle")
    return (
        select_with_join_key(channels, "channel_id", weekdays)
        .join(weekday_sums, ["channel_id", "weekday"], "left")
        .fillna(0, ["transfers", "day_sum"])
        .select(
            "channel_id",
            F.date_add(F.lit(end_date), F.col("weekday") + 1).alias("forecast_date"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast_count"),
        )
    )


def _sum_volume_by(volumes: DataFrame, key: str) -> DataFrame:
    return volumes.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in _VOLUME_COLUMNS]
    )
