"""Directory layout and table accessors for a data lake."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.merge import Bucketing, HistoryTable, KeyedTable, LatestTable
from ledgerlake.sinks import files
from ledgerlake.sinks.loads import AppendTable, LoadLog
from ledgerlake.sinks.scratch import new_scratch_path
from ledgerlake.sources.envelope import DEAD_LETTER_SCHEMA
from ledgerlake.sources.evolution import AddedColumnRegistry, extend_schema
from ledgerlake.sources.export import EXPORTED_TABLES, Export
from ledgerlake.sources.parquet import MAX_BATCH_BYTES, stream_parquet
from ledgerlake.tables import TABLES, SourceTable

_EXPORTED, _LANDED = 0, 1


@dataclass(frozen=True)
class Lake:
    """A data lake that stores all job output under one root directory."""

    spark: SparkSession
    root: str
    bucketing: Bucketing = Bucketing()
    max_batch_bytes: int = MAX_BATCH_BYTES

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at `root`, or a new one in scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> "Lake":
        """Open `data_dir` as a lake or, if it is an export, bootstrap a lake at `root` from it."""
        if not is_lake(spark, data_dir):
            return cls.at(spark, root).starting_from(data_dir)
        if root not in (None, data_dir):
            raise ValueError(
                f"{data_dir} is a lake itself and cannot feed the one in {root}"
            )
        return cls(spark, data_dir)

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def starting_from(self, export_dir: str) -> "Lake":
        """Register an export's change logs as the initial bronze data, without copying them."""
        existing_export = self._export()
        if existing_export is None:
            # A streaming checkpoint is tied to its sources, so a source cannot be added later.
            if files.exists(self.spark, self.path("checkpoints", "silver")):
                raise ValueError(
                    f"{self.root} has loaded silver tables without an export"
                )
            files.write_json(self.spark, self.path("export.json"), export_dir)
        elif existing_export.folder != export_dir:
            raise ValueError(
                f"{self.root} already starts from {existing_export.folder}"
            )
        return self

    def table(self, name: str) -> SourceTable:
        """Return a source table, including columns added by schema evolution in this lake."""
        return extend_schema(TABLES[name], self.added_columns(name).read())

    def added_columns(self, name: str) -> AddedColumnRegistry:
        return AddedColumnRegistry(self.spark, self.path("added_columns", name))

    def bronze(self, name: str) -> AppendTable:
        return AppendTable(
            self.spark, self.path("bronze", name), self.table(name).bronze_schema
        )

    def silver(self, name: str) -> KeyedTable:
        table = self.table(name)
        table_cls = HistoryTable if table.keeps_history else LatestTable
        path = self.path("silver", name)
        return table_cls(
            self.spark, path, table.change_schema, [table.silver_key], self.bucketing
        )

    def rejected_messages(self, name: str) -> AppendTable:
        path = self.path("quarantine", "messages", name)
        return AppendTable(self.spark, path, DEAD_LETTER_SCHEMA)

    def rejected_rows(self, name: str) -> AppendTable:
        path = self.path("quarantine", "rows", name)
        return AppendTable(self.spark, path, self.table(name).bronze_schema)

    def loads(self, layer: str, name: str) -> LoadLog:
        return LoadLog(self.spark, self.path("loads", layer, name))

    def checkpoint(self, layer: str, name: str) -> str:
        return self.path("checkpoints", layer, name)

    def landed(self, name: str) -> DataFrame:
        """Read the bronze rows landed in this lake. They outrank exported rows on an exact tie."""
        return _with_priority(self.bronze(name).read(), _LANDED)

    def log(self, name: str) -> DataFrame:
        """Read all bronze rows of a table: the union of the initial export and the landed rows."""
        export, df = self._export(), self.landed(name)
        if export and name in EXPORTED_TABLES:
            df = df.unionByName(_with_priority(export.log(self.table(name)), _EXPORTED))
        return df

    def log_stream(self, name: str) -> DataFrame:
        """Read `log` as a stream that also picks up newly landed rows."""
        export, bronze = self._export(), self.bronze(name)
        files.make_folder(self.spark, bronze.path)
        df = stream_parquet(
            self.spark,
            bronze.path,
            bronze.schema,
            self.max_batch_bytes,
            recursiveFileLookup=True,
        )
        df = _with_priority(df, _LANDED)
        if export and name in EXPORTED_TABLES:
            export_df = export.stream(self.table(name), self.max_batch_bytes)
            df = df.unionByName(_with_priority(export_df, _EXPORTED))
        return df

    def _export(self) -> Export | None:
        export_dir = files.read_json(self.spark, self.path("export.json"))
        return export_dir and Export(self.spark, export_dir)


def is_lake(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, f"{path}/bronze")


def _with_priority(df: DataFrame, priority: int) -> DataFrame:
    return df.withColumn("cdc_priority", F.lit(priority))
