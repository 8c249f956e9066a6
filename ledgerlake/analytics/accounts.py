"""Account balances, statements and tiers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.labels import account_tier, to_usd, is_successful
from ledgerlake.functions.measures import is_true
from ledgerlake.functions.utc import end_of_day, to_epoch_millis, utc_day, utc_month
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.joins import select_with_join_key, lookup
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.operators.sequences import SlicedWindow, running_sum
from ledgerlake.tables import CHANGE_ORDER


def build_statement_lines(transfers: DataFrame) -> DataFrame:
    """Build numbered debits and credits with running totals per account, UTC month and currency."""
    successful_transfers = filter_not_null(
        transfers.filter(is_successful()), "amount", "txn_time"
    )
    unpivot_expr = "stack(2, false, from_account_id, true, to_account_id) AS (is_credit, account_id)"
    lines = (
        successful_transfers.selectExpr(
            "id AS transfer_id", unpivot_expr, "currency_code", "txn_time", "amount"
        )
        .filter("account_id IS NOT NULL")
        .withColumn("month_start", utc_month("txn_time"))
    )
    statement_keys = ["account_id", "month_start", "currency_code"]
    with_totals = SlicedWindow.over_time(
        statement_keys, ["txn_time", "transfer_id", "is_credit"]
    ).running(
        lines,
        line_number=running_sum(F.lit(1)),
        running_debits=running_sum(F.expr("IF(is_credit, 0, amount)")),
        running_credits=running_sum(F.expr("IF(is_credit, amount, 0)")),
    )
    return with_totals.select(
        "transfer_id",
        F.expr("IF(is_credit, 'credit', 'debit') AS side"),
        *statement_keys,
        *("line_number", "txn_time", "amount", "running_debits", "running_credits"),
    )


def assign_account_tiers(accounts: DataFrame) -> DataFrame:
    """Derive each account's tier from its balance and flag mismatches with the recorded level."""
    usd_balance = to_usd(F.col("balance"), F.col("currency_code"))
    return select_with_join_key(
        accounts,
        "account_id",
        usd_balance.alias("usd_balance"),
        account_tier(usd_balance).alias("tier"),
        "account_level",
    ).withColumn("level_differs", is_true(F.col("tier") != F.col("account_level")))


def join_account_owners(accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each account's balance and effective time with the owner's name and city."""
    balances = select_with_join_key(
        accounts,
        "account_id",
        "owner_id",
        "currency_code",
        "balance",
        F.timestamp_millis("cdc_timestamp").alias("effective_time"),
    )
    owners = persons.selectExpr(
        "id AS owner_id", "name AS owner_name", "city AS owner_city"
    )
    return lookup(balances, owners, "owner_id").select(
        *balances.columns, "owner_name", "owner_city"
    )


def compute_monthly_balances(
    account_changes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the mean, min and max daily closing balance per account and month in the date range.

    Balances are weighted by the days they were in effect, which avoids a row per account and day.
    """
    # Clamp earlier changes to `start_date`; deduplication then keeps one row per account and day.
    effective_date = F.greatest(
        utc_day(F.timestamp_millis("cdc_timestamp")), F.lit(start_date)
    )
    changes_to_date = account_changes.filter(
        F.col("cdc_timestamp") <= to_epoch_millis(end_of_day(end_date))
    )
    closing_balances = latest_per_key(
        changes_to_date.withColumn("since", effective_date),
        ["id", "since"],
        CHANGE_ORDER,
    )
    next_change = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    month_offsets = F.expr(
        "sequence(0, int(months_between(until, trunc(since, 'month'))))"
    )
    days_in_effect = F.expr(
        "datediff(least(until, last_day(month_start)), greatest(since, month_start)) + 1"
    )
    return (
        closing_balances.withColumn(
            "until", F.coalesce(F.date_sub(next_change, 1), F.lit(end_date))
        )
        .filter("NOT is_deleted AND balance IS NOT NULL")
        .withColumn("month", F.explode(month_offsets))
        .withColumn("month_start", F.expr("add_months(trunc(since, 'month'), month)"))
        .withColumn("days", days_in_effect)
        .groupBy(F.col("id").alias("account_id"), "month_start")
        .agg(
            F.sum("days").cast("int").alias("day_count"),
            F.expr("sum(balance * days) / sum(days)").alias("avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
    )
