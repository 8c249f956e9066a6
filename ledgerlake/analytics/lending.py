"""Loan portfolio quality metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.labels import risk_category, unpaid_days_bucket
from ledgerlake.functions.measures import share_of_total, sum_or_zero
from ledgerlake.functions.utc import end_of_day, utc_day, utc_month
from ledgerlake.operators.fx import Rates
from ledgerlake.operators.history import find_transitions
from ledgerlake.operators.joins import select_with_join_key

BALANCE_TOLERANCE = 0.005


def sum_debt_by_currency(loans: DataFrame) -> DataFrame:
    return loans.groupBy("currency_code").agg(
        F.sum("remaining_balance").alias("total_debt"),
        F.count("*").alias("total_loans"),
    )


def summarize_portfolio_by_risk(
    loans: DataFrame, rates: Rates, as_of_date: date
) -> DataFrame:
    """Sum funded and outstanding amounts per risk category at `as_of_date` exchange rates."""
    return (
        rates.convert(
            loans, as_of_date, funded="amount", outstanding="remaining_balance"
        )
        .groupBy(risk_category(F.col("status")).alias("risk_category"))
        .agg(
            F.count("*").alias("total_loans"),
            sum_or_zero("funded").alias("funded_vnd"),
            sum_or_zero("outstanding").alias("outstanding_vnd"),
        )
        .withColumn("outstanding_share", share_of_total("outstanding_vnd"))
    )


def compute_npl_ratio(loans: DataFrame, rates: Rates, as_of_date: date) -> DataFrame:
    """Return one row with the non-performing loan ratio: defaulted over total outstanding debt."""
    is_defaulted = F.col("status") == "DEFAULT"
    return (
        rates.convert(loans, as_of_date, outstanding="remaining_balance")
        .agg(
            F.lit(as_of_date).alias("snapshot_date"),
            F.count("*").alias("total_loans"),
            F.count_if(is_defaulted).alias("npl_loans"),
            sum_or_zero("outstanding").alias("outstanding_vnd"),
            sum_or_zero(F.when(is_defaulted, F.col("outstanding"))).alias(
                "npl_outstanding_vnd"
            ),
        )
        .withColumn("npl_ratio", F.try_divide("npl_outstanding_vnd", "outstanding_vnd"))
    )


def count_monthly_status_transitions(loan_changes: DataFrame) -> DataFrame:
    """Count status transitions and distinct loans by month, old status and new status."""
    return (
        find_transitions(loan_changes, ["id"], "status")
        .groupBy(utc_month("effective_time"), "old_value", "new_value")
        .agg(F.count("*"), F.count_distinct("id"))
        .toDF(
            "month_start", "from_status", "to_status", "transition_count", "loan_count"
        )
    )


def reconcile_repayments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments and lateness per loan, and reconcile against the remaining balance."""
    payment_stats = payments.groupBy("loan_id").agg(
        F.count("*").alias("payment_count"),
        F.count_if(F.col("late_days") > 0).alias("late_count"),
        F.sum("amount").alias("total_paid"),
        F.max("late_days").alias("max_late_days"),
        F.max("payment_date").alias("last_payment_time"),
    )
    return (
        select_with_join_key(
            loans, "loan_id", "status", F.expr("amount - remaining_balance AS repaid")
        )
        .join(payment_stats, "loan_id", "left")
        .fillna(0, ["payment_count", "late_count", "total_paid"])
        .withColumn(
            "is_reconciled", F.expr("abs(repaid - total_paid)") <= BALANCE_TOLERANCE
        )
        .drop("repaid")
    )


def compute_arrears_aging(
    loans: DataFrame, payments: DataFrame, rates: Rates, as_of_date: date
) -> DataFrame:
    """Bucket active loans by days from the last payment (or start date if none) to `as_of_date`."""
    last_payments = (
        payments.filter(F.col("payment_date") <= end_of_day(as_of_date))
        .groupBy("loan_id")
        .agg(utc_day(F.max("payment_date")).alias("last_paid"))
    )
    active_loans = loans.filter("status = 'ACTIVE'").withColumnRenamed("id", "loan_id")
    unpaid_days = F.datediff(F.lit(as_of_date), F.coalesce("last_paid", "start_date"))
    return (
        rates.convert(active_loans, as_of_date, outstanding="remaining_balance")
        .join(last_payments, "loan_id", "left")
        .groupBy(unpaid_days_bucket(unpaid_days).alias("days_unpaid"))
        .agg(
            F.count("*").alias("total_loans"),
            sum_or_zero("outstanding").alias("outstanding_vnd"),
        )
        .withColumn("outstanding_share", share_of_total("outstanding_vnd"))
    )
