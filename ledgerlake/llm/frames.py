"""DataFrame helpers for adding computed columns and materialising intermediate results."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.operators.joins import lookup
from ledgerlake.sinks.scratch import materialize_with_metric

# Bytes of text that a task converts to arrays per batch. A longer text is never split.
BATCH_BYTES = 3 << 20

# Applied while materialising a step: clean up shuffle files afterwards and cap Arrow batch size.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(int(1.9 * BATCH_BYTES)),
}


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices of up to roughly `BATCH_BYTES` in their first column."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy().astype(np.int64)
            + 1
        )
        total_bytes = int(sizes.sum())
        n_slices = -(-total_bytes // BATCH_BYTES)
        slice_ids = (np.cumsum(sizes) - sizes) * n_slices // max(total_bytes, 1)
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    schema: str,
    compute_factory: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """Add the columns in `schema` to `df`, computing them in Python without a shuffle.

    Each task calls `compute_factory` once. The returned function receives a size-limited batch of
    `inputs` as Arrow arrays and returns the values of each new column. The first input must be a
    text column.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    replaced = {name.lower() for name in added_schema.names}
    n_inputs = len(inputs)
    retained = {
        n_inputs + i: name
        for i, name in enumerate(df.columns)
        if name.lower() not in replaced
    }
    # Rename columns by position so that passthrough columns can have any name.
    positional_df = df.select(*inputs, "*").toDF(
        *(f"_{i}" for i in range(n_inputs + len(df.columns)))
    )
    passthrough = [f"_{i}" for i in retained]
    output_schema = StructType(
        [*(positional_df.schema[name] for name in passthrough), *added_schema]
    )
    output_names = output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = compute_factory()
        for batch in split_batches_by_size(batches):
            computed = map(pa.array, compute(*batch.columns[:n_inputs]), arrow_types)
            yield pa.record_batch(
                [*batch.columns[n_inputs:], *computed], names=output_names
            )

    output_df = positional_df.select(
        *positional_df.columns[:n_inputs], *passthrough
    ).mapInArrow(append_columns, output_schema)
    return output_df.toDF(*retained.values(), *added_schema.names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` to `df` as columns, evaluating the struct only once."""
    temp_col = _generate_unique_name()
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def left_join_results(df: DataFrame, key: Column, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` to `df`, matching its `key` column to the `key` expression."""
    key_col = _generate_unique_name()
    results_df = results_df.withColumnRenamed("key", key_col)
    keyed_df = df.withColumn(key_col, key).drop(*results_df.drop(key_col).columns)
    return lookup(keyed_df, results_df, key_col).drop(key_col)


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to filter rows and update `text`, leaving other columns unchanged.

    The other columns get temporary names so they cannot collide with any that `transform` adds.
    """
    aliases = [
        "text" if name.lower() == "text" else _generate_unique_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def materialize(
    df: DataFrame, label: str, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Write `df` to shared scratch space and return it with `metric` (the row count by default).

    Later steps read the written table, even after executor loss. Upstream shuffle files can
    therefore be deleted immediately, so a job only needs enough disk for its largest step.
    """
    with step_settings(df.sparkSession):
        materialized_df, metric_value = materialize_with_metric(
            df, label, F.count("*") if metric is None else metric
        )
    return materialized_df, metric_value or 0


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the Spark settings for materialising a step, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    for name, value in _STEP_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _generate_unique_name() -> str:
    return f"_{uuid4().hex}"
