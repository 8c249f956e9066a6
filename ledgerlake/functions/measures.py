"""Reusable column expressions for report measures."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def share_of_total(measure: str) -> Column:
    """Return each row's share of the column total, or null if the total is 0.

    The window uses a single partition, so use this only on aggregated reports with one row per
    category.
    """
    return F.try_divide(measure, F.sum(measure).over(Window.partitionBy()))


def is_true(condition: Column | str) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))
