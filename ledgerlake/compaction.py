"""Deduplicate an append-only bronze log and compact it into a few large files per day."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.sinks.scratch import materialize, materialize_with_metric

TARGET_FILE_BYTES = 128 << 20

_MAX_TIMESTAMP_MILLIS = 253_402_300_799_999
# Generous upper bound on bronze row size, used to skip size estimation for small partitions.
_MAX_ROW_BYTES = 2048
_SIZE_SAMPLE_ROWS = 500_000
# Duplicates up to this count or fraction of a day cause too little skew to justify a shuffle.
_FEW_COPIES, _SMALL_SHARE = 1000, 0.05
_IS_FIRST_ROW_IN_FILE = "_metadata.row_index = 0"


class CompactionFailed(RuntimeError):
    """Raised when a compacted table does not contain each offset of its log exactly once."""


class _FileLayout(NamedTuple):
    """Daily offset counts, the largest daily count, and rows per file (None for no limit)."""

    days: DataFrame
    largest_day: int
    rows_per_file: int | None


def compact(
    log: DataFrame, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Overwrite `path` with `log` deduplicated by offset, validate it and return a report.

    The table is partitioned by `change_date`: the UTC date of the change, or null if unknown or
    outside the years 1970 to 9999. Each partition is split evenly into files of about
    `target_bytes`. The log is never modified, so an interrupted run can safely be retried.
    """
    df = _with_change_date(log)
    table = _get_compacted_table(log, path)
    daily_stats, totals = _compute_daily_stats(log)
    # Write tasks deduplicate locally, unless duplicates differ in timestamp or would cause skew.
    if totals["times_differ"] or totals["has_many_copies"]:
        df = df.dropDuplicates(["cdc_offset"])

    max_daily_rows = totals["largest_day"] or 0
    rows_per_file = None
    if max_daily_rows * _MAX_ROW_BYTES > target_bytes:
        rows_per_file = _estimate_rows_per_file(df, totals["offsets"], target_bytes)
    table.replace_all(
        _dealt_to_files(df, _FileLayout(daily_stats, max_daily_rows, rows_per_file))
    )

    report_df = build_compaction_report(
        log, path, None if totals["times_differ"] else daily_stats
    )
    materialized_report, fault_count = materialize_with_metric(
        report_df, "report", F.sum("faults")
    )
    if fault_count:
        raise CompactionFailed(
            f"{path}: {fault_count} offsets are missing, repeated or foreign"
        )
    return materialized_report.drop("faults")


def build_compaction_report(
    log: DataFrame, path: str, days: DataFrame | None = None
) -> DataFrame:
    """Report daily row counts for `log` and row, null, offset and file stats after compaction.

    `faults` counts missing, duplicate or unexpected offsets in the compacted table; the other
    metrics are valid only if it is zero. `days` optionally supplies precomputed `rows_before`.
    """
    if days is None:
        days = (
            _with_change_date(log)
            .groupBy("change_date")
            .agg(F.count("*").alias("rows_before"))
        )
    null_count_expr = " + ".join(f"int(`{name}` IS NULL)" for name in log.columns)
    compacted_df = (
        _get_compacted_table(log, path)
        .read()
        .selectExpr(
            "cdc_offset",
            "change_date",
            f"{null_count_expr} AS nulls",
            f"{_IS_FIRST_ROW_IN_FILE} AS starts_file",
        )
    )
    per_offset = (
        compacted_df.unionByName(log.select("cdc_offset"), allowMissingColumns=True)
        .groupBy("cdc_offset")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("change_date", "nulls", "starts_file")
            ],
            F.expr("count(nulls) = 1 AND count(*) > 1 AS is_sound"),
        )
    )
    return (
        days.select("change_date", "rows_before")
        .unionByName(per_offset, allowMissingColumns=True)
        .groupBy("change_date")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.expr("sum(int(is_sound)) AS rows_after"),
            F.sum("nulls").alias("null_values"),
            F.min("cdc_offset").alias("min_offset"),
            F.max("cdc_offset").alias("max_offset"),
            F.count_if("starts_file").alias("file_count"),
            F.expr("count_if(NOT is_sound) AS faults"),
        )
    )


def _get_compacted_table(log: DataFrame, path: str) -> ParquetTable:
    schema = _with_change_date(log).schema
    return ParquetTable(
        log.sparkSession, path, schema, ("change_date",), ("cdc_offset",), False
    )


def _with_change_date(log: DataFrame) -> DataFrame:
    is_in_range = F.col("cdc_timestamp").between(0, _MAX_TIMESTAMP_MILLIS)
    change_date = F.expr("date_from_unix_date(int(cdc_timestamp DIV 86400000))")
    return log.withColumn("change_date", F.when(is_in_range, change_date))


def _compute_daily_stats(log: DataFrame) -> tuple[DataFrame, dict]:
    """Return daily `rows_before` and `offsets` counts, and overall metrics (null for an empty log).

    If rows with the same offset have different timestamps, all are counted on the latest date.
    """
    timestamp_or_sentinel = F.coalesce("cdc_timestamp", F.lit(-1))
    per_offset = log.groupBy("cdc_offset").agg(
        F.count("*").alias("landed"),
        F.min(timestamp_or_sentinel).alias("earliest"),
        F.max(timestamp_or_sentinel).alias("cdc_timestamp"),
    )
    duplicate_count = F.col("landed") - 1
    exceeds_duplicate_limit = F.sum(
        duplicate_count
    ) > _FEW_COPIES + _SMALL_SHARE * F.count("*")
    daily_stats = (
        _with_change_date(per_offset)
        .groupBy("change_date")
        .agg(
            F.sum("landed").alias("rows_before"),
            F.count("*").alias("offsets"),
            F.expr("bool_or(earliest != cdc_timestamp) AS times_differ"),
            (exceeds_duplicate_limit | (F.max(duplicate_count) > _FEW_COPIES)).alias(
                "has_many_copies"
            ),
        )
    )
    totals = Observation()
    observed_df = daily_stats.observe(
        totals,
        F.sum("offsets").alias("offsets"),
        F.max("offsets").alias("largest_day"),
        *[F.bool_or(name).alias(name) for name in ("times_differ", "has_many_copies")],
    )
    return materialize(observed_df, "days"), totals.get


def _estimate_rows_per_file(df: DataFrame, offset_count: int, target_bytes: int) -> int:
    """Estimate how many rows fit in a file by writing a hash-based sample of the log."""
    is_sampled = (
        F.pmod(
            F.xxhash64("cdc_offset"), F.lit(math.ceil(offset_count / _SIZE_SAMPLE_ROWS))
        )
        == 0
    )
    sample = materialize(
        _repartition_by_day_and_deduplicate(df.filter(is_sampled)), "sample"
    )
    file_size = F.when(F.expr(_IS_FIRST_ROW_IN_FILE), F.col("_metadata.file_size"))
    row_count, total_bytes = sample.agg(F.count("*"), F.sum(file_size)).first()
    return max(target_bytes * row_count // total_bytes, 1)


def _dealt_to_files(df: DataFrame, layout: _FileLayout) -> DataFrame:
    """Repartition and deduplicate so that each day spans one write task per output file."""
    if layout.rows_per_file is None or layout.largest_day <= layout.rows_per_file:
        return _repartition_by_day_and_deduplicate(df)

    join_key = F.struct("change_date")
    num_files = F.ceil(F.col("offsets") / layout.rows_per_file)
    files_per_day = layout.days.select(
        join_key.alias("_day"), num_files.alias("_files")
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        layout.largest_day // layout.rows_per_file + 1, shuffle_partitions
    )
    file_index = F.expr("pmod(xxhash64(cdc_offset), coalesce(_files, 1))")
    partition_id = F.pmod(F.hash("change_date") + file_index, F.lit(num_partitions))
    partitioned_df = (
        lookup(df.withColumn("_day", join_key), files_per_day, "_day")
        .select(*df.columns, partition_id.cast("int").alias("_task"))
        .repartitionById(num_partitions, "_task")
    )
    return _deduplicate_within_partitions(
        partitioned_df, "change_date", "cdc_offset", "_task"
    ).drop("_task")


def _repartition_by_day_and_deduplicate(df: DataFrame) -> DataFrame:
    return _deduplicate_within_partitions(
        df.repartition("change_date"), "change_date", "cdc_offset"
    )


def _deduplicate_within_partitions(partitioned_df: DataFrame, *keys: str) -> DataFrame:
    """Drop duplicates already in the same partition, reusing the sort required by the write."""
    return latest_per_key(partitioned_df, keys, ["cdc_offset"])
