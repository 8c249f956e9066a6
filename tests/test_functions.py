"""Table-driven tests for cleaning rules, business labels and UTC date arithmetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import cleaning, labels
from ledgerlake.functions.utc import utc_day
from tests.samples import utc

RUN_DATE = date(2025, 6, 30)

# Case name -> (function, input type, {input: expected}). Names and contact details are fictitious.
CASES = {
    "title_case": (
        cleaning.title_case,
        "string",
        {
            "  o'brien SMITH-jones ": "O'brien Smith-jones",
            "đà  NẴNG": "Đà  Nẵng",
            "\tTab ": "\ttab",
            "": "",
            None: None,
        },
    ),
    "place_name": (
        cleaning.place_name,
        "string",
        {" ha NOI ": "Ha Noi", "": "", None: "Unknown"},
    ),
    "gender": (
        cleaning.gender,
        "string",
        {
            "m": "Male",
            "Male ": "Male",
            " f": "Female",
            "\tM": "Unknown",
            None: "Unknown",
        },
    ),
    "account_type": (
        cleaning.account_type,
        "string",
        {
            "chk": "CHECKING",
            "Checking savings": "CHECKING",
            "vip saver": "SAVING",
            "v.i.p": "VIP",
            "VxIxP": "UNKNOWN",
            "bussiness": "BUSINESS",
            None: "UNKNOWN",
        },
    ),
    "money": (cleaning.money, "double", {-5.25: 5.25, 0.0: 0.0, None: None}),
    "phone_number": (
        cleaning.phone_number,
        "string",
        {
            "(000) 456.7890": "0004567890",
            "0" * 8: None,
            "0" * 9: "0" * 9,
            "0" * 12: "0" * 12,
            "0" * 13: None,
            "０" + "0" * 8: None,
            None: None,
        },
    ),
    "email": (
        cleaning.email,
        "string",
        {" An@Post.Example ": "an@post.example", "": "", None: cleaning.DEFAULT_EMAIL},
    ),
    "past_date": (
        partial(cleaning.past_date, run_date=RUN_DATE),
        "date",
        {
            date(1919, 12, 31): None,
            date(1920, 1, 1): date(1920, 1, 1),
            date(2025, 12, 31): date(2025, 12, 31),
            date(2026, 1, 1): None,
        },
    ),
    "unwrap_array_text": (
        cleaning.unwrap_array_text,
        "string",
        {'{"OS 26"} ': "OS 26 "},
    ),
    "age_group": (
        labels.age_group,
        "int",
        {
            24: "Gen Z (<25)",
            25: "Millennials (25-40)",
            40: "Gen X (40-60)",
            60: "Boomers (>60)",
            None: "Unknown",
        },
    ),
    "account_tier": (
        labels.account_tier,
        "double",
        {
            1999.99: "Standard",
            2e3: "Silver",
            1e4: "Gold",
            5e4: "Platinum",
            2e5: "Diamond",
        },
    ),
    "risk_category": (
        labels.risk_category,
        "string",
        {
            "DEFAULT": "High Risk",
            "CLOSED": "No Risk",
            "default": "Standard",
            None: "Standard",
        },
    ),
    "customer_segment": (
        lambda row: labels.customer_segment(row["blocked"], row["assets"], row["debt"]),
        "struct<blocked: boolean, assets: double, debt: double>",
        {
            (True, 5e9, 0.0): "Blocked",
            (None, 1e9 + 1, 0.0): "VIP Diamond",
            (False, 1e9, 0.0): "VIP Gold",
            (False, 1e8, 0.0): "Standard",
            (False, 1.0, 2.0): "High Debt",
        },
    ),
    "utc_day": (
        utc_day,
        "timestamp",
        {
            utc("2025-06-30 23:59:59.999999"): RUN_DATE,
            utc("1969-12-31 23:59:59.5"): date(1969, 12, 31),
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    column_fn, data_type, expected = CASES[name]
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    results = input_df.select(column_fn(F.col("value"))).collect()
    assert [result for (result,) in results] == list(expected.values())
