"""Data profiling for any DataFrame. All profiles use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import rank_by_count

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def null_profile(df: DataFrame) -> DataFrame:
    """Compute `row_count` and `null_count` for each `column_name` in a single pass."""
    non_null_counts = [f"count(`{name}`) AS `{name}`" for name in df.columns]
    return (
        df.selectExpr("count(*) AS _rows", *non_null_counts)
        .unpivot("_rows", None, "column_name", "_filled")
        .selectExpr(
            "column_name", "_rows AS row_count", "_rows - _filled AS null_count"
        )
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Return a single row with `total_rows`, `distinct_rows` and `duplicate_rows`."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return counts.selectExpr(
        "coalesce(sum(_copies), 0) AS total_rows",
        "count(*) AS distinct_rows",
        "coalesce(sum(_copies - 1), 0) AS duplicate_rows",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `row_count` and `frequency_rank` for each `raw_value` in the string `columns`."""
    counts = (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    return rank_by_count(counts, "row_count", "frequency_rank", within=["column_name"])


def numeric_profile(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute row count, min, max, mean and sample standard deviation of `column` per group."""
    statistics = {"min": F.min, "max": F.max, "avg": F.avg, "stddev": F.stddev_samp}
    return df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        *[
            agg_func(column).alias(f"{name}_{column}")
            for name, agg_func in statistics.items()
        ],
    )


def percentile_profile(
    df: DataFrame, column: str, by: str, percents: Sequence[int]
) -> DataFrame:
    """Compute the non-null count and approximate percentiles (`p<n>`) of `column` per group."""
    fractions = [percent / 100 for percent in percents]
    aggregated = df.groupBy(by).agg(
        F.count(column).alias(f"{column}_count"),
        F.percentile_approx(column, fractions, PERCENTILE_ACCURACY).alias("_values"),
    )
    percentile_cols = {
        f"p{percent}": F.get("_values", i) for i, percent in enumerate(percents)
    }
    return aggregated.withColumns(percentile_cols).drop("_values")


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per violated `rule_name`. A rule is violated when its SQL is true."""
    violations = F.array(
        *[F.when(F.expr(condition), name) for name, condition in rules.items()]
    )
    return df.withColumn("rule_name", F.explode(violations)).filter(
        "rule_name IS NOT NULL"
    )
