"""Conversion to the base currency at daily exchange rates."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.defaults import BASE_CURRENCY
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.joins import lookup

MissingRate = Literal["one", "null", "last_known"]


@dataclass(frozen=True)
class Rates:
    """Daily exchange rates to `base`, with columns `currency_code`, `rate_date` and `rate`.

    There is at most one quote per currency and calendar day, regardless of transaction volume.
    """

    quotes: DataFrame
    base: str = BASE_CURRENCY

    @classmethod
    def from_table(
        cls, exchange_rates: DataFrame, base: str = BASE_CURRENCY
    ) -> "Rates":
        """Build from current exchange rate rows, keeping the highest id per currency and day."""
        quotes = (
            exchange_rates.filter(F.col("to_currency") == base)
            .groupBy("from_currency", "effective_date")
            .agg(F.max_by("rate", "id"))
            .toDF("currency_code", "rate_date", "rate")
        )
        return cls(filter_not_null(quotes, *quotes.columns), base)

    def attach(
        self, df: DataFrame, rate_date: Column | date, missing: MissingRate = "one"
    ) -> DataFrame:
        """Add the `rate` for each row's `currency_code` on `rate_date` and a `rate_missing` flag.

        The base currency always has rate 1. `missing` sets the fallback for dates with no quote:
        "one" uses a rate of 1, "null" leaves the rate null, and "last_known" uses the most recent
        earlier quote, if any.
        """
        dated = df.withColumn("rate_date", F.lit(rate_date))
        joined = lookup(dated, self.quotes, ["currency_code", "rate_date"])
        if missing == "last_known":
            joined = self._with_earlier_rate(joined)
            fallback = F.col("_earlier_rate")
        elif missing in ("one", "null"):
            fallback = F.lit(1.0 if missing == "one" else None)
        else:
            raise ValueError(f"unknown policy for missing rates: {missing!r}")

        rate = F.when(F.col("currency_code") == self.base, 1.0).otherwise(F.col("rate"))
        return joined.select(
            *df.columns,
            F.coalesce(rate, fallback).alias("rate"),
            rate.isNull().alias("rate_missing"),
        )

    def convert(
        self, df: DataFrame, rate_date: Column | date, **amount_cols: str
    ) -> DataFrame:
        """Add a base-currency column for each `output=source` pair. Missing rates default to 1."""
        converted = {
            name: F.col(source) * F.col("rate") for name, source in amount_cols.items()
        }
        return (
            self.attach(df, rate_date)
            .withColumns(converted)
            .drop("rate", "rate_missing")
        )

    def _with_earlier_rate(self, df: DataFrame) -> DataFrame:
        """Forward-fill the rates before joining, so `df` only joins two calendar-sized tables."""
        window = Window.partitionBy("currency_code").orderBy("rate_date")
        intervals = self.quotes.withColumn(
            "next_date", F.lead("rate_date").over(window)
        )
        gaps = intervals.filter("datediff(next_date, rate_date) > 1").selectExpr(
            "currency_code",
            "explode(sequence(rate_date + 1, next_date - 1)) AS rate_date",
            "rate AS _gap_rate",
        )
        latest = intervals.filter("next_date IS NULL").selectExpr(
            "currency_code", "rate_date AS _final_date", "rate AS _final_rate"
        )
        joined = lookup(
            lookup(df, gaps, ["currency_code", "rate_date"]), latest, "currency_code"
        )
        return joined.withColumn(
            "_earlier_rate",
            F.expr("IF(rate_date > _final_date, _final_rate, _gap_rate)"),
        )
