"""Reader for a folder of exported change logs, the input to every job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.envelope import bronze_columns, open_envelopes
from ledgerlake.sources.feeds import ParquetArchiveFeed
from ledgerlake.sources.parquet import MAX_BATCH_BYTES, stream_parquet
from ledgerlake.tables import TABLES, SourceTable

# Currencies have no exported log: all their changes arrive as CDC messages.
EXPORTED_TABLES = tuple(name for name in TABLES if name != "currency")


@dataclass(frozen=True)
class Export:
    """Landed changes in `bronze_<table>.parquet`, and waiting ones in `cdc_messages.parquet`.

    Each may be a file or a folder. Nothing here is ever written to.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/bronze_{name}.parquet"

    def log(self, table: SourceTable) -> DataFrame:
        """Read a table's bronze rows, falling back to its messages if it has no exported log."""
        if table.name in EXPORTED_TABLES:
            return self.spark.read.schema(table.bronze_schema).parquet(
                self.path(table.name)
            )
        envelopes = open_envelopes(self.messages.read(self.spark, table.name), table)
        return envelopes.filter("reason IS NULL").select(*bronze_columns(table))

    def stream(
        self, table: SourceTable, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        path = self.path(table.name)
        return stream_parquet(self.spark, path, table.bronze_schema, max_batch_bytes)

    @property
    def messages(self) -> ParquetArchiveFeed:
        return ParquetArchiveFeed(f"{self.folder}/cdc_messages.parquet")
