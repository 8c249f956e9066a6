"""The bank's business classifications."""

from collections.abc import Iterable, Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.cleaning import UNKNOWN
from ledgerlake.functions.measures import is_true

# Buckets: label -> exclusive upper bound (None if unbounded).
AGE_GROUPS = {
    "Gen Z (<25)": 25,
    "Millennials (25-40)": 40,
    "Gen X (40-60)": 60,
    "Boomers (>60)": None,
}
ACCOUNT_TIERS_USD = {
    "Standard": 2_000,
    "Silver": 10_000,
    "Gold": 50_000,
    "Platinum": 200_000,
    "Diamond": None,
}
UNPAID_DAYS_BUCKETS = {"0-30": 31, "31-60": 61, "61-90": 91, "91+": None}

# Net worth in the base currency that a customer must exceed to enter a VIP segment.
VIP_DIAMOND_NET_WORTH = 1_000_000_000
VIP_GOLD_NET_WORTH = 100_000_000

# US dollars per unit of currency. Rates are fixed so that tiers do not move with the market.
USD_FACTORS = {
    "VND": 0.000038,
    "EUR": 1.1257,
    "JPY": 0.0063,
    "GBP": 1.3255,
    "AUD": 0.6547,
    "CAD": 0.7181,
    "CHF": 1.0957,
    "CNY": 0.1346,
    "SGD": 0.7440,
    "THB": 0.0284,
    "KRW": 0.0007,
}


def is_successful() -> Column:
    """Return whether a transfer or sign-in succeeded. Misspelt statuses do not count as success."""
    return F.col("status") == "SUCCESS"


def is_failed() -> Column:
    """Return whether a transfer or sign-in did not succeed; false if the status is null."""
    return is_true(~is_successful())


def is_untrusted() -> Column:
    """Return whether a device is untrusted; false if `is_trusted` is null."""
    return is_true(~F.col("is_trusted"))


def is_known_city(city: Column) -> Column:
    """Return whether a title-cased city name is neither empty nor `UNKNOWN`."""
    return ~city.isin("", UNKNOWN)


def is_outside_home_city(city: Column, home_city: Column) -> Column:
    """Return whether title-cased cities differ; false for nulls or an `UNKNOWN` home city."""
    return is_true((city != home_city) & (home_city != UNKNOWN))


def risk_category(status: Column) -> Column:
    cases = [(status == "DEFAULT", "High Risk"), (status == "CLOSED", "No Risk")]
    return _first_match(cases).otherwise("Standard")


def unpaid_days_bucket(days: Column) -> Column:
    return _bucketize(days, UNPAID_DAYS_BUCKETS).otherwise(UNKNOWN)


def age(birth_date: Column | str, run_date: date) -> Column:
    """Return the age a person turns in the year of `run_date`."""
    return run_date.year - F.year(birth_date)


def age_group(years: Column) -> Column:
    return _bucketize(years, AGE_GROUPS).otherwise(UNKNOWN)


def customer_segment(is_blocked: Column, assets: Column, debt: Column) -> Column:
    net_worth = assets - debt
    cases = [
        (is_blocked, "Blocked"),
        (net_worth > VIP_DIAMOND_NET_WORTH, "VIP Diamond"),
        (net_worth > VIP_GOLD_NET_WORTH, "VIP Gold"),
        (debt > assets, "High Debt"),
    ]
    return _first_match(cases).otherwise("Standard")


def to_usd(amount: Column, currency: Column) -> Column:
    """Convert `amount` to USD at the fixed tiering rates; unlisted currencies count as USD."""
    rates = F.create_map(*map(F.lit, chain.from_iterable(USD_FACTORS.items())))
    return amount * F.coalesce(F.try_element_at(rates, currency), F.lit(1.0))


def account_tier(usd_balance: Column) -> Column:
    return _bucketize(usd_balance, ACCOUNT_TIERS_USD)


def _bucketize(value: Column, buckets: Mapping[str, int | None]) -> Column:
    return _first_match(
        (value.isNotNull() if upper_bound is None else value < upper_bound, label)
        for label, upper_bound in buckets.items()
    )


def _first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    first, *rest = cases
    label = F.when(*first)
    for case in rest:
        label = label.when(*case)
    return label
