"""Partitioned Parquet tables with a declared schema."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.frames import create_empty_df
from ledgerlake.sinks import files

# A value of a table's first partition column, in its native type or as a string.
PartitionValue = int | date | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class SchemaMismatchError(ValueError):
    """Raised when columns or types differ from a table's declared schema."""


@dataclass(frozen=True)
class ParquetTable:
    """A standard partitioned Parquet folder, readable by other tools.

    Each file is sorted by `sort_by`, so that filters on those columns skip most of its pages.
    Tables written one or two partitions at a time can disable `gather` to avoid a shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    gather: bool = True

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others.

        Return an empty DataFrame if the table has never been written.
        """
        stored = self._scan(self.path, partitions)
        pending_path = self._pending()
        if pending_path is None:
            return stored
        staged = self._scan(pending_path, partitions)
        superseded = staged.select(*self.partition_by).distinct()
        return staged.unionByName(
            stored.join(superseded, list(self.partition_by), "left_anti")
        )

    def has_partitions(self) -> bool:
        return bool(self._folders_in(self.path))

    def existing(self, partitions: Iterable[PartitionValue]) -> list[PartitionValue]:
        """Return the subset of `partitions` that have been written."""
        return self._found_in(self.path, partitions)

    def check_stored_schema(self, optional_columns: Collection[str] = ()) -> None:
        """Raise `SchemaMismatchError` if stored columns or types differ from those declared."""
        if self.has_partitions():
            self._check(
                self.spark.read.parquet(self.path, mergeSchema=True).schema,
                optional_columns,
            )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table. The old rows remain until all new rows are written."""
        old_folders = self._folders_in(self.path)
        self._clear(old_folders - set(map(self._folder, self.replace_partitions(df))))

    def replace_partitions(
        self, df: DataFrame, covering: Collection[PartitionValue] = ()
    ) -> set[str | None]:
        """Overwrite only the partitions present in `df`, and return their values as strings.

        Partitions listed in `covering` are overwritten even if `df` has no rows for them. `df`
        must not be derived from the partitions it replaces: see `rewrite_partitions`.
        """
        column = self.partition_by[0]
        observation = Observation()
        partition_values = F.collect_set(F.struct(F.col(column).cast("string"))).alias(
            "partitions"
        )
        self._overwrite(self._clustered(df).observe(observation, partition_values))
        written = {partition for (partition,) in observation.get["partitions"]}
        self._clear(set(map(self._folder, covering)) - set(map(self._folder, written)))
        return written

    def append(self, df: DataFrame) -> None:
        """Append `df` to its partitions. Not idempotent: repeating it duplicates the rows."""
        self._writer(self._clustered(df)).mode("append").parquet(self.path)

    def file_sizes(self, partition: PartitionValue) -> list[int]:
        """Return the byte size of each data file directly in a partition's folder."""
        return files.data_file_sizes(
            self.spark, f"{self.path}/{self._folder(partition)}"
        )

    def rewrite_partitions(
        self, df: DataFrame, covering: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite partitions with rows derived from them, without data loss if interrupted.

        Spark swaps a partition by deleting the old folder before moving in the new one, so the new
        data is first fully staged and marked as pending. Until the swap completes, `read` serves
        those partitions from the staged copy, and `recover` can retry the swap.
        """
        with files.own_folder(self.spark, f"{self.path}/_staged") as name:
            staging_path = f"{self.path}/_staged/{name}"
            self._writer(self._clustered(df)).parquet(staging_path)
            self._note_pending(name)
            self._publish(staging_path)
            self._clear(
                set(map(self._folder, covering)) - self._folders_in(staging_path)
            )

    def recover(self) -> None:
        """Complete an interrupted rewrite from an earlier run, if any."""
        pending_path = self._pending()
        if pending_path is not None:
            self._publish(pending_path)

    def _publish(self, staging_path: str) -> None:
        self._overwrite(self._scan(staging_path, None))
        self._note_pending(None)

    def _note_pending(self, name: str | None) -> None:
        files.write_json(self.spark, f"{self.path}/_pending.json", name)

    def _pending(self) -> str | None:
        name = files.read_json(self.spark, f"{self.path}/_pending.json")
        return name and f"{self.path}/_staged/{name}"

    def _scan(
        self, root: str, partitions: Iterable[PartitionValue] | None
    ) -> DataFrame:
        if partitions is None:
            paths = [root] if files.exists(self.spark, root) else []
        else:
            paths = [
                f"{root}/{self._folder(value)}"
                for value in self._found_in(root, partitions)
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*paths).select(*self.schema.names)

    def _found_in(
        self, root: str, partitions: Iterable[PartitionValue]
    ) -> list[PartitionValue]:
        folders = self._folders_in(root)
        return [
            partition for partition in partitions if self._folder(partition) in folders
        ]

    def _folders_in(self, root: str) -> set[str]:
        prefix = f"{self.partition_by[0]}="
        return {
            name
            for name in files.list_names(self.spark, root)
            if name.startswith(prefix)
        }

    def _folder(self, partition: PartitionValue) -> str:
        return f"{self.partition_by[0]}={_NULL_PARTITION if partition is None else partition}"

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns for evenly sized files, splitting large partitions."""
        return df.hint("rebalance", *self.partition_by) if self.gather else df

    def _overwrite(self, df: DataFrame) -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def _clear(self, folders: Iterable[str]) -> None:
        """Truncate partitions, skipping any with a `_SUCCESS` marker from an earlier truncation."""
        for path in (f"{self.path}/{folder}" for folder in folders):
            if files.exists(self.spark, path) and not files.exists(
                self.spark, f"{path}/_SUCCESS"
            ):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    self.partition_by[0]
                )
                empty_df.write.mode("overwrite").parquet(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        self._check(df.schema)
        projected_df = df.select(*self.schema.names)
        sorted_df = projected_df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return sorted_df.write.partitionBy(*self.partition_by)

    def _check(
        self, schema: StructType, optional_columns: Collection[str] = ()
    ) -> None:
        ignored = set(optional_columns) - set(schema.names)
        expected = {
            field.simpleString() for field in self.schema if field.name not in ignored
        }
        actual = {field.simpleString() for field in schema}
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.path}: missing {sorted(expected - actual)}, "
                f"unexpected {sorted(actual - expected)}"
            )
