"""Top-k selection, sampling and ranking without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by` and numbered from 1 in `rank_col`.

    Spark plans this pattern as a window group limit: each map task keeps only its top `k` rows per
    key before the shuffle, so even a hot key shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {k}")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Nulls are not filled from earlier rows."""
    newest_first = [F.desc(name) for name in order_by]
    return top_k_per_key(df, keys, newest_first, 1, "_position").drop("_position")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the global top `k` rows, numbered from 1 in `rank_col`. Only they enter the window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, row_number)


def sample_exactly(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Uniformly sample `k` rows by a unique `key`. The result depends only on the seed and keys."""
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(k)


def rank_by_count(
    df: DataFrame,
    count_col: str,
    rank_col: str,
    within: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Rank rows by `count_col`, descending. Ties share a rank; `dense` leaves no gaps after them.

    Only distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) + 1 distinct
    values, so the sort stays small regardless of the number of rows.
    """
    window = Window.partitionBy(*within).orderBy(F.desc(count_col))
    preceding_count = F.sum("_ties").over(window) - F.col("_ties")
    rank_expr = (
        F.row_number().over(window) if dense else (preceding_count + 1).cast("int")
    )
    ranks = (
        df.groupBy(*within, count_col)
        .agg(F.count("*").alias("_ties"))
        .select(*within, count_col, rank_expr.alias(rank_col))
    )
    return lookup(df, ranks, [*within, count_col]).select(*df.columns, rank_col)
