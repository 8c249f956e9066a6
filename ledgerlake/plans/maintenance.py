"""Jobs that write compacted or redacted copies of the bronze logs, leaving the originals intact."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.bank import open_bank
from ledgerlake.compaction import TARGET_FILE_BYTES, compact
from ledgerlake.erasure import PERSONAL_DATA, erase_deleted_customers
from ledgerlake.lake import Lake
from ledgerlake.operators.frames import union_with_label
from ledgerlake.sources.export import EXPORTED_TABLES
from ledgerlake.steps import run_steps


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each bronze table into a few large files per day, dropping re-ingested duplicates."""
    bank = open_bank(spark, data_dir)
    output_dir = Lake.at(spark, lake_dir).path("compacted")
    tables = {
        name: (bank.log(name).drop("cdc_priority"), f"{output_dir}/{name}")
        for name in EXPORTED_TABLES
    }
    reports: dict[str, DataFrame] = {}

    def compact_table(name: str) -> None:
        reports[name] = compact(*tables[name], target_bytes)

    run_steps(spark, {name: partial(compact_table, name) for name in tables})
    return union_with_label({name: reports[name] for name in tables})


def customer_erasure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rewrite the logs without deleted customers' personal data, and return erasure counts."""
    bank = open_bank(spark, data_dir)
    output_dir = Lake.at(spark, lake_dir).path("erased")
    return erase_deleted_customers(
        {name: bank.log(name) for name in PERSONAL_DATA}, output_dir
    )
