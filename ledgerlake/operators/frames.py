"""Utilities for creating, combining, filtering and caching DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.measures import sum_or_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, adding each one's name as the leading column `label_col`."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def fill_missing_counts(
    counts: DataFrame, keys: Sequence[str], expected_keys: Sequence[tuple[str, ...]]
) -> DataFrame:
    """Add a row of zeros for each key in `expected_keys` that is missing from `counts`."""
    key_literals = [F.lit(value) for row in expected_keys for value in row]
    expected_df = counts.sparkSession.range(1, numPartitions=1).select(
        F.stack(F.lit(len(expected_keys)), *key_literals).alias(*keys)
    )
    measure_cols = [name for name in counts.columns if name not in keys]
    return (
        counts.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*[sum_or_zero(name).alias(name) for name in measure_cols])
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in `columns`. Unlike `dropna`, this supports predicate pushdown."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
