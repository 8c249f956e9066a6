"""Convert bronze rows into cleaned CDC records by applying per-column cleaning rules."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import cleaning as rule
from ledgerlake.tables import DATE, TIMESTAMP, SourceTable

CleaningRule = Callable[[Column], Column]

# Timestamps are stored as 64-bit microseconds, so an epoch value sent in nanoseconds would overflow.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

_DECODERS = {DATE: F.date_from_unix_date, TIMESTAMP: F.timestamp_micros}


def get_cleaning_rules(table: SourceTable, run_date: date) -> dict[str, CleaningRule]:
    """Return the table's cleaning rules by column. Columns without a rule keep their source values."""
    past_date = partial(rule.past_date, run_date=run_date)
    return {
        "person": {
            "name": rule.title_case,
            "gender": rule.gender,
            "birthday": past_date,
            "country": rule.place_name,
            "city": rule.place_name,
        },
        "account": {
            "account_type": rule.account_type,
            "balance": rule.money,
            "phone_number": rule.phone_number,
            "email": rule.email,
        },
        "loan_account": {"amount": rule.money, "remaining_balance": rule.money},
        "device": {
            "device_model": rule.title_case,
            "os_version": rule.unwrap_array_text,
        },
        "branch": {
            "branch_name": rule.title_case,
            "city": rule.title_case,
            "open_date": past_date,
        },
        "currency": {"code": F.trim, "name": rule.title_case},
        "channel": {"channel_code": F.trim, "description": F.trim},
        "merchant": {"name": rule.title_case, "category": F.trim},
        "transfer": {"amount": rule.money},
        "loan_payment": {"amount": rule.money},
        "exchange_rate": {"rate": rule.money},
        "sign_in": {},
    }[table.name]


def decode_column(table: SourceTable, column: str) -> Column:
    """Decode a bronze column to its logical type, converting epoch values to dates and timestamps."""
    return _DECODERS.get(table.columns[column], F.col)(column)


def has_key_and_timestamp(*keys: str) -> Column:
    """Check that a bronze row's key columns and CDC timestamp are non-null."""
    return F.expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, "cdc_timestamp"))
    )


def is_valid_change(*keys: str) -> Column:
    """Check that a bronze row has non-null keys and a CDC timestamp in the representable range."""
    return has_key_and_timestamp(*keys) & is_in_timestamp_range(F.col("cdc_timestamp"))


def is_in_timestamp_range(epoch_millis: Column) -> Column:
    return epoch_millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS)


def is_delete() -> Column:
    return F.expr("cdc_operation <=> 'd'")


def clean_changes(
    change_log: DataFrame, table: SourceTable, run_date: date, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows of a bronze change log, decoded and cleaned, in the table's `change_schema`.

    `keys` defaults to the table's silver key.
    """
    rules = get_cleaning_rules(table, run_date)

    def clean_column(name: str) -> Column | str:
        if name in rules:
            return rules[name](decode_column(table, name)).alias(name)
        return (
            decode_column(table, name).alias(name)
            if table.columns[name] in _DECODERS
            else name
        )

    priority = (
        "cdc_priority"
        if "cdc_priority" in change_log.columns
        else F.lit(0).alias("cdc_priority")
    )
    return change_log.filter(is_valid_change(*(keys or [table.silver_key]))).select(
        *map(clean_column, table.columns),
        is_delete().alias("is_deleted"),
        "cdc_timestamp",
        "cdc_offset",
        priority,
    )
