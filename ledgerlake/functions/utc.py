"""Date and time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = timedelta(hours=1), timedelta(days=1)

_MAX_PUSHED_RANGES = 32
_MAX_EPOCH_MICROS = 2**63 - 1


def time_bucket(moment: Column | str, width: timedelta) -> Column:
    """Return the ID of the epoch-aligned bucket of `width` (whole seconds) containing `moment`."""
    return F.floor(F.unix_seconds(moment) / width.total_seconds())


def in_time_buckets(
    moment: str, width: timedelta, bucket_ids: Collection[int | None]
) -> Column:
    """Return whether a column's `time_bucket` is in `bucket_ids`; None matches null timestamps.

    The buckets are also expressed as a few range predicates, which can be pushed down to skip files
    and pages.
    """
    ids = sorted(bucket_id for bucket_id in set(bucket_ids) if bucket_id is not None)
    null_predicate = F.col(moment).isNull() & F.lit(None in bucket_ids)
    if not ids:
        return null_predicate
    gaps = sorted(
        ((b - a, i) for i, (a, b) in enumerate(zip(ids, ids[1:]), 1)), reverse=True
    )
    split_points = sorted(i for gap, i in gaps[: _MAX_PUSHED_RANGES - 1] if gap > 1)

    def to_timestamp_sql(micros: int) -> str:
        return f"timestamp_micros({max(-_MAX_EPOCH_MICROS, min(micros, _MAX_EPOCH_MICROS))})"

    ranges_sql = " OR ".join(
        f"`{moment}` BETWEEN {to_timestamp_sql(ids[start] * to_micros(width))}"
        f" AND {to_timestamp_sql((ids[end - 1] + 1) * to_micros(width) - 1)}"
        for start, end in zip([0, *split_points], [*split_points, len(ids)])
    )
    id_sql = f"floor(unix_seconds(`{moment}`) / {int(width.total_seconds())})"
    return null_predicate | F.expr(
        f"({ranges_sql}) AND {id_sql} IN ({', '.join(map(str, ids))})"
    )


def utc_day(moment: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of the UTC month containing `moment`."""
    return F.trunc(utc_day(moment), "month")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(moment: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `moment` as elapsed time, unaffected by daylight saving changes."""
    return F.timestamp_micros(F.unix_micros(moment) + to_micros(duration))


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of `day`."""
    return datetime.combine(day, time.max, UTC)


def to_epoch_millis(moment: datetime) -> int:
    """Convert `moment` to whole epoch milliseconds, treating naive datetimes as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)
