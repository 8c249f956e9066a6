"""Sessionize the sign-in stream. Late attempts can still extend or merge existing sessions."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.labels import is_failed
from ledgerlake.functions.utc import HOUR, add_duration, time_bucket
from ledgerlake.lake import Lake
from ledgerlake.streaming.restatement import Monitor
from ledgerlake.tables import BIGINT, TIMESTAMP, schema_of

_SESSION_SCHEMA = schema_of(
    account_id=BIGINT,
    session_start=TIMESTAMP,
    last_attempt=TIMESTAMP,
    attempt_count=BIGINT,
    failure_count=BIGINT,
)


@dataclass(frozen=True)
class Sessionizer:
    """Group each account's sign-in attempts into sessions that end when inactivity exceeds `gap`.

    Sessions are split at hour boundaries for storage, so an attempt recomputes only its own hour,
    regardless of its lateness or the session's length. Partial sessions are merged on read.
    """

    gap: timedelta = timedelta(minutes=30)
    name: str = "sign_in_sessions"

    def start(
        self, lake: Lake, events: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return self._by_hour.start(lake, events.filter("account_id IS NOT NULL"), every)

    def read(self, lake: Lake) -> DataFrame:
        return self._joined(self._by_hour.read(lake), "account_id")

    @property
    def _by_hour(self) -> Monitor:
        time_columns = ("sign_in_time", "session_start")
        return Monitor(
            self.name,
            self._hourly_pieces,
            _SESSION_SCHEMA,
            *time_columns,
            key="account_id"
        )

    def _hourly_pieces(self, attempts: DataFrame) -> DataFrame:
        """Build partial sessions for each account and hour.

        Attempts in the same `gap`-sized time bucket always share a session, so they are
        pre-aggregated. This reduces even the busiest account to a few rows per hour.
        """
        single_attempt_sessions = attempts.distinct().withColumns(
            {
                "hour": time_bucket("sign_in_time", HOUR),
                "slice": time_bucket("sign_in_time", self.gap),
                "session_start": F.col("sign_in_time"),
                "last_attempt": F.col("sign_in_time"),
                "attempt_count": F.lit(1),
                "failure_count": is_failed().cast("int"),
            }
        )
        return self._joined(
            _aggregate_sessions(single_attempt_sessions, "account_id", "hour", "slice"),
            "account_id",
            "hour",
        )

    def _joined(self, partial_sessions: DataFrame, *keys: str) -> DataFrame:
        """Merge consecutive partial sessions for each key if they are at most `gap` apart."""
        window_spec = Window.partitionBy(*keys).orderBy("session_start")
        previous_expiry = add_duration(
            F.lag("last_attempt").over(window_spec), self.gap
        )
        numbered_df = partial_sessions.withColumn(
            "opens", F.col("session_start") > previous_expiry
        ).withColumn("number", F.count_if("opens").over(window_spec))
        return _aggregate_sessions(numbered_df, *keys, "number").select(
            *_SESSION_SCHEMA.names
        )


def _aggregate_sessions(partial_sessions: DataFrame, *keys: str) -> DataFrame:
    return partial_sessions.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_attempt").alias("last_attempt"),
        F.sum("attempt_count").alias("attempt_count"),
        F.sum("failure_count").alias("failure_count"),
    )
