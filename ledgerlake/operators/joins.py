"""Lookup and as-of joins that tolerate skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.utc import add_duration, time_bucket
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.sequences import SLICE_WIDTH, SlicedWindow, running_last


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` on shared columns, tolerating hot keys (including null) in `df`.

    There is no broadcast hint: Spark broadcasts `lookup_df` if it is under the size threshold and
    shuffles otherwise, in which case AQE splits the skewed partition. AQE only does so if the join
    shares its partitioning with neither the upstream deduplication of `lookup_df` nor a downstream
    step on the same key. Wrapping the join keys in no-op expressions prevents both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_exprs = {key: F.expr(f"IF(`{key}` IS NULL, NULL, `{key}`)") for key in keys}
    return df.join(lookup_df.withColumns(key_exprs), keys, how).withColumns(key_exprs)


def select_with_join_key(
    df: DataFrame, join_key: str, *columns: Column | str
) -> DataFrame:
    """Select `id`, aliased to the referencing table's `join_key`, along with `columns`."""
    return df.select(F.col("id").alias(join_key), *columns)


def asof_join(
    df: DataFrame,
    events: DataFrame,
    on: str,
    time_col: str,
    event_time_col: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same key at or before its `time_col`.

    Event columns are null if there is no match or it is older than `tolerance`. `events` must be
    unique by key and time, apart from exact duplicates, and share only the `on` column with `df`.

    Rows and events are unioned and sorted, then the last event is forward-filled. A key with
    m rows and n events therefore costs m + n, whereas a range join would compare m * n pairs.
    """
    event_cols = [name for name in events.columns if name != on]
    packed_events = filter_not_null(events, on, event_time_col).select(
        on,
        F.col(event_time_col).alias(time_col),
        F.lit(False).alias("_is_row"),
        F.struct(*event_cols).alias("_event"),
    )
    combined = df.withColumn("_is_row", F.lit(True)).unionByName(
        packed_events, allowMissingColumns=True
    )
    if tolerance is None:
        window = SlicedWindow(
            [on], [time_col, "_is_row"], _time_slice(df, time_col, SLICE_WIDTH)
        )
        matched = window.running(combined, _event=running_last("_event"))
    else:
        # An event can only match rows in its own time slice or the next, so replicate it to both.
        width = max(tolerance, SLICE_WIDTH)
        slice_offsets = F.when(F.col("_is_row"), F.lit([0])).otherwise(F.lit([0, 1]))
        running_window = (
            Window.partitionBy(on, _time_slice(df, time_col, width) + F.col("_ahead"))
            .orderBy(time_col, "_is_row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        is_recent = F.col("_event")[event_time_col] >= add_duration(
            time_col, -tolerance
        )
        matched = (
            combined.withColumn("_ahead", F.explode(slice_offsets))
            .withColumn(
                "_event", F.last("_event", ignorenulls=True).over(running_window)
            )
            .withColumn("_event", F.when(is_recent, F.col("_event")))
        )
    return matched.filter("_is_row").select(*df.columns, "_event.*")


def _time_slice(df: DataFrame, time_col: str, width: timedelta) -> Column:
    """Return the time slice id. Rows with a null time hash to large negative ids to avoid skew."""
    null_salt = F.hash(*df.columns).cast("long") - 2**62
    return F.coalesce(time_bucket(time_col, width), null_salt)
