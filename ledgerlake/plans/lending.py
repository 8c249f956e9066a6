"""Reports on the loan book."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.analytics import credit, lending
from ledgerlake.bank import open_bank
from ledgerlake.defaults import MONTH_ENDS, PERIOD_START, REPORTING_DATE
from ledgerlake.lake import Lake

# Hold out the period's last month so that its defaults can be used to evaluate the model.
TRAINING_DAYS = (PERIOD_START, *MONTH_ENDS[:-1])


def debt_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outstanding debt and loan count by currency."""
    return lending.sum_debt_by_currency(
        open_bank(spark, data_dir).current("loan_account")
    )


def portfolio_quality(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Summarize the loan book by risk category."""
    bank = open_bank(spark, data_dir)
    return lending.summarize_portfolio_by_risk(
        bank.current("loan_account"), bank.rates(), run_date
    )


def npl_ratio(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Compute the bank's non-performing loan ratio."""
    bank = open_bank(spark, data_dir)
    return lending.compute_npl_ratio(
        bank.current("loan_account"), bank.rates(), run_date
    )


def loan_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly loan status transitions: defaults, cures and closures."""
    return lending.count_monthly_status_transitions(
        open_bank(spark, data_dir).changes("loan_account")
    )


def loan_repayment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loan's payments and lateness, and reconcile its remaining balance."""
    bank = open_bank(spark, data_dir)
    return lending.reconcile_repayments(
        bank.current("loan_account"), bank.current("loan_payment")
    )


def loan_arrears(
    spark: SparkSession, data_dir: str, run_date: date = REPORTING_DATE
) -> DataFrame:
    """Report arrears aging for active loans, as an early warning before their status changes."""
    bank = open_bank(spark, data_dir)
    loans = bank.current("loan_account")
    payments = bank.current("loan_payment")
    return lending.compute_arrears_aging(loans, payments, bank.rates(), run_date)


def loan_default_scores(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    days: Sequence[date] = TRAINING_DAYS,
) -> DataFrame:
    """Score each active loan by its probability of default within a month.

    The model is trained on the months between `days` and saved to the lake. It then scores the
    loans that were active on the last of those dates.
    """
    bank = open_bank(spark, data_dir)
    model_dir = Lake.at(spark, lake_dir).path(
        "models", "loan_default", f"{days[-1]}-{uuid4().hex}"
    )
    model = credit.train(credit.build_training_examples(bank, days), model_dir)
    return credit.score(
        model, credit.build_active_loan_features(bank.at_close_of(days[-1]))
    )
