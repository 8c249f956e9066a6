"""Schema evolution that tracks source changes without rewriting stored data.

Evolution is additive. A value that does not fit the declared columns, because its field is new or
has changed type, is stored in an added column named after the field and the value's type, such as
`fee__double` or `amount__string`. Older files read as null there, a dropped field is null from then
on, and jobs that rely on the declared columns keep working. `widen_columns` coalesces each field's
columns for readers that need the current source schema.

A source that sends data as field names would grow the schema without bound. Fields beyond the
limits below get no dedicated column and are stored together as a JSON object in `surplus__json`.
"""

import re
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlake.sinks import files
from ledgerlake.sources.envelope import infer_json_type, raw_after_fields
from ledgerlake.tables import BIGINT, BOOLEAN, DOUBLE, STRING, SourceTable

MAX_ADDED_COLUMNS = 500
MAX_UNDECLARED_PER_MESSAGE = 200

_JSON_TO_SPARK_TYPES = {
    "bigint": BIGINT,
    "double": DOUBLE,
    "boolean": BOOLEAN,
    "string": STRING,
    "json": STRING,
}


@dataclass(frozen=True)
class AddedColumn:
    """A column that stores a source field's values of one JSON type."""

    field: str
    kind: str

    @property
    def stem(self) -> str:
        """The sanitized field name, with a checksum suffix to avoid collisions if it changed."""
        sanitized = re.sub(r"[^a-z0-9]+", "_", self.field.lower())
        return (
            sanitized
            if sanitized == self.field
            else f"{sanitized}_{zlib.crc32(self.field.encode()):08x}"
        )

    @property
    def name(self) -> str:
        return f"{self.stem}__{self.kind}"


OVERFLOW_COLUMN = AddedColumn("surplus", "json")


@dataclass(frozen=True)
class AddedColumnRegistry:
    """The columns added to a table, stored as one JSON metadata file per column in `path`."""

    spark: SparkSession
    path: str

    def read(self) -> list[AddedColumn]:
        names = files.list_names(self.spark, self.path)
        entries = (files.read_json(self.spark, f"{self.path}/{name}") for name in names)
        return [AddedColumn(**entry) for entry in entries if entry]

    def add(self, columns: Iterable[AddedColumn]) -> None:
        for column in columns:
            files.write_json(
                self.spark, f"{self.path}/{column.name}.json", asdict(column)
            )


def rescued_fields(table: SourceTable) -> Column:
    """Return the fields of a valid envelope that were not parsed into the declared columns."""
    cases = (
        f"IF(payload.after.`{name}` IS NULL, NULL, '{name}')" for name in table.columns
    )
    parsed_names = F.expr(f"array_compact(array({', '.join(cases)}))")
    rescued = F.map_filter(
        raw_after_fields(), lambda name, _: ~F.array_contains(parsed_names, name)
    )
    return F.when(F.expr("reason IS NULL AND payload.op != 'd'"), rescued)


def infer_new_columns(df: DataFrame, added: Sequence[AddedColumn]) -> list[AddedColumn]:
    """Infer the new columns needed for the rescued fields in the `unheld` column of `df`.

    The most frequent fields get the remaining column slots; the rest go to `OVERFLOW_COLUMN`.
    """
    free_slots = MAX_ADDED_COLUMNS - len(set(added) - {OVERFLOW_COLUMN})
    is_within_limit = (F.size("unheld") <= MAX_UNDECLARED_PER_MESSAGE).alias(
        "is_modest"
    )
    fields = (
        df.select(is_within_limit, F.explode(_unmapped_fields(F.col("unheld"), added)))
        .groupBy("key", infer_json_type(F.col("value")).alias("kind"))
        .agg(F.count_if("is_modest").alias("messages"))
        .orderBy(F.desc("messages"), "key", "kind")
        .take(free_slots + 1)
    )
    columns = [
        AddedColumn(field.key, field.kind)
        for field in fields[:free_slots]
        if field.messages
    ]
    return columns + [OVERFLOW_COLUMN] * (
        len(columns) < len(fields) and OVERFLOW_COLUMN not in added
    )


def extract_added_values(rescued: Column, added: Sequence[AddedColumn]) -> list[Column]:
    """Extract the value of each added column from a message's `rescued` fields."""

    def extract_value(column: AddedColumn) -> Column:
        if column == OVERFLOW_COLUMN:
            return F.nullif(F.to_json(_unmapped_fields(rescued, added)), F.lit("{}"))
        value = F.try_element_at(rescued, F.lit(column.field))
        return F.when(infer_json_type(value) == column.kind, value.cast(column.kind))

    return [extract_value(column).alias(column.name) for column in added]


def _unmapped_fields(rescued: Column, added: Sequence[AddedColumn]) -> Column:
    mapped_fields = [f"{column.kind} {column.field}" for column in added]

    def is_unmapped(name: Column, value: Column) -> Column:
        json_type = infer_json_type(value)
        return json_type.isNotNull() & ~F.concat_ws(" ", json_type, name).isin(
            mapped_fields
        )

    return F.map_filter(rescued, is_unmapped)


def extend_schema(table: SourceTable, added: Sequence[AddedColumn]) -> SourceTable:
    added_types = {column.name: _JSON_TO_SPARK_TYPES[column.kind] for column in added}
    return replace(table, columns={**table.columns, **added_types})


def widen_columns(df: DataFrame, added: Sequence[AddedColumn]) -> DataFrame:
    """Coalesce each source field's columns into one, using their narrowest common type."""
    added = [column for column in added if column != OVERFLOW_COLUMN]
    columns_by_stem: dict[str, list[str]] = {}
    for column in added:
        declared = [column.stem] if column.stem in df.columns else []
        columns_by_stem.setdefault(column.stem, declared).append(column.name)

    def coalesce_columns(names: list[str]) -> Column:
        dtypes = {df.schema[name].dataType for name in names}
        if len(dtypes) == 1 or all(isinstance(dtype, NumericType) for dtype in dtypes):
            return F.coalesce(*names)
        return F.coalesce(*[F.col(name).cast("string") for name in names])

    merged = df.withColumns(
        {stem: coalesce_columns(names) for stem, names in columns_by_stem.items()}
    )
    return merged.drop(*[column.name for column in added])
