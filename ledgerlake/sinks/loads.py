"""Append-only streaming sinks, keyed by load so that replaying a batch is idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.operators.frames import create_empty_df
from ledgerlake.sinks import files
from ledgerlake.tables import BIGINT, STRING, schema_of


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table with one subfolder per load."""

    spark: SparkSession
    path: str
    schema: StructType

    def has(self, load: str) -> bool:
        return files.exists(self.spark, f"{self.path}/{load}/_SUCCESS")

    def write(self, df: DataFrame, load: str, keep_finished: bool = False) -> None:
        """Write the rows of `load`, overwriting the output of any earlier attempt.

        With `keep_finished`, skip the write if an earlier attempt completed.
        """
        if keep_finished and self.has(load):
            return
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/{load}"
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class LoadLog:
    """Read and rejected row counts for each load of a table, persisted across restarts."""

    spark: SparkSession
    path: str

    SCHEMA = schema_of(load=STRING, rows_read=BIGINT, rows_rejected=BIGINT)

    def record(self, load: str, rows_read: int, rows_rejected: int) -> None:
        entry = {"load": load, "rows_read": rows_read, "rows_rejected": rows_rejected}
        files.write_json(self.spark, f"{self.path}/{load}.json", entry)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).json(self.path)
