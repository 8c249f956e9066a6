"""Skew-resistant window operations per key: lead/lag, running aggregates and consecutive runs.

A standard window sends all rows of a key to one task. These operators split each key's rows into
slices along the ordering column and process each slice independently. Only the one or two boundary
rows of each slice are then shuffled together by key, to propagate values between slices. The
results match those of a standard window, and the input is scanned once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.functions.utc import add_duration, time_bucket

# Limits a window partition to 15 minutes of one key, or two boundary rows per 15-minute slice.
SLICE_WIDTH = timedelta(minutes=15)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of `value`. `combine` merges an earlier and a later partial result."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, earlier, later)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_last(value: Column | str) -> RunningAggregate:
    """Return a running aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `keys` and sorted ascending by `order`.

    `slicing` must be non-decreasing in that order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slicing: Column

    @classmethod
    def over_time(
        cls, keys: Sequence[str], order: Sequence[str], width: timedelta = SLICE_WIDTH
    ) -> "SlicedWindow":
        """Create a window sliced by time bucket. The first ordering column must be a timestamp."""
        return cls(keys, order, time_bucket(order[0], width))

    def lead(self, df: DataFrame, output_col: str, columns: Sequence[str]) -> DataFrame:
        """Add the next row's `columns` as the struct `output_col`; null on a key's last row."""
        return self._neighbour(df, output_col, columns, F.lead, F.lag)

    def lag(self, df: DataFrame, output_col: str, columns: Sequence[str]) -> DataFrame:
        """Add the previous row's `columns` as the struct `output_col`; null on a key's first row."""
        return self._neighbour(df, output_col, columns, F.lag, F.lead)

    def running(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add each named running aggregate per key, up to and including the current row."""
        slice_window = self._window("_slice")
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_cols = {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
        partial_cols["_is_last"] = F.lead(F.lit(False), default=True).over(slice_window)

        # The last row of each slice holds that slice's partial aggregate. Aggregate the last rows
        # of all preceding slices, then propagate this carry to every row in the current slice.
        is_last = F.col("_is_last")
        preceding_window = self._among_edges(is_last).rowsBetween(
            Window.unboundedPreceding, -1
        )
        full_slice_window = Window.partitionBy(*self.keys, "_slice")
        carry_cols, combined_cols = {}, {}
        for name, agg in aggregates.items():
            carry_name = f"_before_{name}"
            slice_result = F.when(is_last, F.col(name))
            carry_cols[carry_name] = agg.aggregate(slice_result).over(preceding_window)
            carry_value = F.first(carry_name, ignorenulls=True).over(full_slice_window)
            combined_cols[name] = agg.combine(carry_value, F.col(name))

        return (
            df.withColumn("_slice", self.slicing)
            .withColumns(partial_cols)
            .withColumns(carry_cols)
            .withColumns(combined_cols)
            .drop("_slice", "_is_last", *carry_cols)
        )

    def runs(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return one row per maximal run of a key's consecutive rows with equal `columns`.

        Each row has the keys, `columns`, the run's `length` and three structs of the ordering
        columns: the run's `first` and `last` rows, and the `following` row, if any.
        """
        position = F.struct(*self.order)
        single_row_runs = df.select(
            *self.keys,
            *columns,
            self.slicing.alias("_slice"),
            F.lit(1).cast("long").alias("length"),
            position.alias("first"),
            position.alias("last"),
            F.when(F.lit(False), position).alias("following"),
        )
        slice_runs = self._join_stretches(single_row_runs, columns)
        is_interior = (F.col("_run") > 1) & F.col("following").isNotNull()
        regrouped_runs = slice_runs.withColumn(
            "_slice", F.when(is_interior, F.col("_slice"))
        )
        return self._join_stretches(regrouped_runs, columns).drop("_slice", "_run")

    def _join_stretches(
        self, partial_runs: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Within each key and slice, merge each open-ended run with the next if `columns` match."""
        window = Window.partitionBy(*self.keys, "_slice").orderBy("first")
        values = F.struct(*columns)
        open_run_values = F.when(F.col("following").isNull(), values)
        starts_run = ~F.lag(open_run_values).over(window).eqNullSafe(values)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            partial_runs.withColumns(
                {
                    "_starts_run": starts_run,
                    "following": F.coalesce("following", F.lead("first").over(window)),
                }
            )
            .withColumn("_run", F.count_if("_starts_run").over(running_window))
            .groupBy(*self.keys, "_slice", "_run", *columns)
            .agg(
                F.sum("length").alias("length"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max_by("following", "last").alias("following"),
            )
        )

    def _neighbour(
        self,
        df: DataFrame,
        output_col: str,
        columns: Sequence[str],
        offset_fn: Callable,
        reverse_fn: Callable,
    ) -> DataFrame:
        values = F.struct(*columns)
        slice_window = self._window("_slice")
        is_boundary = F.col(output_col).isNull() | F.col("_is_far_end")
        return (
            df.withColumn("_slice", self.slicing)
            .withColumns(
                {
                    output_col: offset_fn(values).over(slice_window),
                    "_is_far_end": reverse_fn(F.lit(False), default=True).over(
                        slice_window
                    ),
                }
            )
            .withColumn(
                output_col,
                F.coalesce(
                    output_col, offset_fn(values).over(self._among_edges(is_boundary))
                ),
            )
            .drop("_slice", "_is_far_end")
        )

    def _window(self, partition_col: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, partition_col).orderBy(*self.order)

    def _among_edges(self, is_boundary: Column) -> WindowSpec:
        """Return a window that partitions boundary rows by key, and other rows by key and slice."""
        return self._window(F.when(~is_boundary, F.col("_slice")))


def trailing_count(
    df: DataFrame, key: str, time_col: str, lookback: timedelta, output_col: str
) -> DataFrame:
    """Add a rolling row count per key over the `lookback` period ending at each row's `time_col`.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Instead, time
    is split into slices of width `lookback`, and each row emits an expiry marker in the next slice.
    The count is then the slice's rows so far plus its remaining markers: two running totals.
    """
    with_markers = df.withColumn(
        "_is_marker", F.explode(F.lit([False, True]))
    ).withColumn(
        time_col,
        F.when(F.col("_is_marker"), add_duration(time_col, lookback)).otherwise(
            F.col(time_col)
        ),
    )
    running_window = Window.partitionBy(key, time_bucket(time_col, lookback)).orderBy(
        time_col, "_is_marker"
    )
    full_slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    marker_count = F.count_if("_is_marker")
    count = F.count_if(~F.col("_is_marker")).over(running_window) + (
        marker_count.over(full_slice_window) - marker_count.over(running_window)
    )
    return (
        with_markers.withColumn(output_col, count)
        .filter("NOT _is_marker")
        .drop("_is_marker")
    )
