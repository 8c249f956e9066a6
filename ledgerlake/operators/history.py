"""Slowly changing dimensions derived from CDC records.

Changes include `is_deleted` and the `CHANGE_ORDER` columns. Results are unaffected by out-of-order
or duplicate changes, which makes merges safe to replay.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.utc import to_epoch_millis, utc_day
from ledgerlake.operators.joins import asof_join
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.operators.sequences import SlicedWindow
from ledgerlake.tables import CHANGE_ORDER

VALIDITY_COLUMNS = ("effective_time", "end_time", "is_current")


def get_current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, excluding deleted keys."""
    return latest_per_key(changes, keys, CHANGE_ORDER).filter("NOT is_deleted")


def get_rows_as_of(
    changes: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return the rows that were current at `as_of`."""
    return get_current_rows(
        changes.filter(F.col("cdc_timestamp") <= to_epoch_millis(as_of)), keys
    )


def build_timeline(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate changes by key and CDC timestamp, adding that timestamp as `effective_time`."""
    deduplicated = latest_per_key(changes, [*keys, "cdc_timestamp"], CHANGE_ORDER[1:])
    return deduplicated.withColumn(
        "effective_time", F.timestamp_millis("cdc_timestamp")
    )


def with_validity(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the timeline with `end_time` set to the time of the key's next change, or null.

    Deletes are retained as tombstones and are never current. All other rows are record versions.
    """
    window = SlicedWindow.over_time(keys, ["effective_time"])
    with_next = window.lead(build_timeline(changes, keys), "_next", ["effective_time"])
    return _flag_current(
        with_next.withColumn("end_time", F.col("_next.effective_time"))
    ).drop("_next")


def build_daily_versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build versions from each key's last change per UTC day, as a daily load would."""
    timestamped = changes.withColumn(
        "effective_time", F.timestamp_millis("cdc_timestamp")
    )
    daily_latest = latest_per_key(
        timestamped, [*keys, utc_day("effective_time")], CHANGE_ORDER
    )
    window = Window.partitionBy(*keys).orderBy("effective_time")
    versions = daily_latest.withColumn(
        "end_time", F.lead("effective_time").over(window)
    )
    return _flag_current(versions).filter("NOT is_deleted")


def build_tracked_versions(
    changes: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build versions closed only by a delete or a change in `tracked_cols`, with `change_count`."""
    window = SlicedWindow.over_time(keys, ["effective_time"])
    runs = window.runs(build_timeline(changes, keys), ["is_deleted", *tracked_cols])
    return runs.filter("NOT is_deleted").select(
        *keys,
        "first.effective_time",
        F.col("following.effective_time").alias("end_time"),
        F.col("following").isNull().alias("is_current"),
        *tracked_cols,
        F.col("length").alias("change_count"),
    )


def find_transitions(changes: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return `old_value` and `new_value` for each change to `column` on a non-deleted record."""
    window = SlicedWindow.over_time(keys, ["effective_time"])
    with_previous = window.lag(
        build_timeline(changes, keys), "_before", ["is_deleted", column]
    )
    return (
        with_previous.filter("NOT is_deleted AND NOT _before.is_deleted")
        .select(
            *keys,
            "effective_time",
            F.col("_before")[column].alias("old_value"),
            F.col(column).alias("new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def temporal_join(
    facts: DataFrame,
    changes: DataFrame,
    on: str,
    time_col: str,
    columns: Sequence[str],
    dimension_key: str = "id",
) -> DataFrame:
    """Join each fact by `on` to the dimension version that was valid at its `time_col`.

    Adds `columns` and the version's start time, `version_time`. All are null if no version matches.
    """
    version = F.struct(F.col("effective_time").alias("version_time"), *columns)
    events = build_timeline(changes, [dimension_key]).select(
        F.col(dimension_key).alias(on),
        F.col("effective_time").alias("_changed_at"),
        F.when(~F.col("is_deleted"), version).alias("_version"),
    )
    return asof_join(facts, events, on, time_col, "_changed_at").select(
        *facts.columns, "_version.*"
    )


def _flag_current(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "is_current", F.expr("end_time IS NULL AND NOT is_deleted")
    )
