"""Cleaning rules that normalize free text and fix data entry errors from the source system."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
DEFAULT_EMAIL = "no-email@bank.example"
EARLIEST_PLAUSIBLE_YEAR = 1920
PHONE_DIGITS = (9, 12)

# Canonical value -> accepted upper-case variants.
GENDER_SPELLINGS = {"Male": ("M", "MALE"), "Female": ("F", "FEMALE")}

# Account type -> regex matched against the upper-cased text. The first match wins.
ACCOUNT_TYPE_PATTERNS = {
    "CHECKING": "CHECK|CHK",
    "SAVING": "SAV",
    "VIP": r"VIP|V\.I\.P",
    "BUSINESS": "BUSINESS|BUSSINESS",
}


def title_case(text: Column | str) -> Column:
    """Trim surrounding spaces and capitalize each space-separated word."""
    return F.initcap(F.trim(text))


def place_name(text: Column | str, default: str = UNKNOWN) -> Column:
    """Title-case a place name and replace null with `default`. Empty strings stay empty."""
    return F.coalesce(title_case(text), F.lit(default))


def gender(text: Column | str) -> Column:
    normalized = F.upper(F.trim(text))
    matches = [
        F.when(normalized.isin(*variants), value)
        for value, variants in GENDER_SPELLINGS.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def account_type(text: Column | str) -> Column:
    normalized = F.upper(text)
    matches = [
        F.when(normalized.rlike(pattern), value)
        for value, pattern in ACCOUNT_TYPE_PATTERNS.items()
    ]
    return F.coalesce(*matches, F.lit("UNKNOWN"))


def money(amount: Column | str) -> Column:
    """Return the absolute value, since negative source amounts and rates are data entry errors."""
    return F.abs(amount)


def phone_number(text: Column | str) -> Column:
    """Keep only ASCII digits, returning null if the length is invalid for a phone number."""
    digits = F.regexp_replace(text, r"\D+", "")
    return F.when(F.length(digits).between(*PHONE_DIGITS), digits)


def email(text: Column | str, default: str = DEFAULT_EMAIL) -> Column:
    return F.coalesce(F.lower(F.trim(text)), F.lit(default))


def past_date(day: Column | str, run_date: date) -> Column:
    """Null out a birth or opening date whose year is implausibly early or after the run year."""
    day = F.col(day) if isinstance(day, str) else day
    return F.when(F.year(day).between(EARLIEST_PLAUSIBLE_YEAR, run_date.year), day)


def unwrap_array_text(text: Column | str) -> Column:
    """Strip the braces and quotes from a value stored as a one-element SQL array."""
    return F.translate(text, '{}"', "")
