"""Tests for exchange rate lookups and missing-rate policies."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.fx import Rates


def june(day):
    return day and date(2025, 6, day)


RATE_ROWS = [
    (1, "USD", "VND", 20.0, june(2)),
    (2, "USD", "VND", 25.0, june(2)),
    (3, "USD", "VND", 26.0, june(3)),
    (4, "USD", "VND", None, june(3)),
    (5, "USD", "EUR", 0.9, june(4)),
    (6, "USD", "VND", 27.0, june(5)),
]
RATE_LOOKUPS = [("USD", day) for day in (1, 2, 3, 4, 5, 9, None)] + [
    ("VND", None),
    (None, 2),
]


@pytest.fixture
def rates(spark):
    schema = "id int, from_currency string, to_currency string, rate double, effective_date date"
    return Rates.from_table(spark.createDataFrame(RATE_ROWS, schema))


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        ("one", [1, 25, 1, 1, 27, 1, 1, 1, 1]),
        ("null", [None, 25, None, None, 27, None, None, 1, None]),
        ("last_known", [None, 25, 25, 25, 27, 27, None, 1, None]),
    ],
)
def test_missing_rate_policy(spark, rates, policy, expected):
    lookups = [(i, code, june(day)) for i, (code, day) in enumerate(RATE_LOOKUPS)]
    input_df = spark.createDataFrame(
        lookups, "number int, currency_code string, day date"
    )
    actual = rates.attach(input_df, F.col("day"), policy).orderBy("number").collect()
    assert [row.rate for row in actual] == expected
    assert [row.number for row in actual if not row.rate_missing] == [1, 4, 7]


def test_unknown_policy_raises(rates):
    with pytest.raises(ValueError, match="policy"):
        rates.attach(rates.quotes.select("currency_code"), june(1), "guess")
