"""Streaming alerts and metrics over the transfer and sign-in feeds.

Rows are processed as they arrive: later changes to a transfer or sign-in do not retract results.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.bank import Bank
from ledgerlake.functions.cleaning import title_case
from ledgerlake.functions.labels import is_failed, is_successful, is_untrusted
from ledgerlake.lake import Lake
from ledgerlake.operators.frames import filter_not_null
from ledgerlake.operators.joins import asof_join, select_with_join_key, lookup
from ledgerlake.sinks.loads import AppendTable
from ledgerlake.streaming.batches import run_streams, start_stream
from ledgerlake.streaming.restatement import Monitor
from ledgerlake.tables import BIGINT, STRING, TABLES, TIMESTAMP, schema_of

VELOCITY_WINDOW = "60 minutes"
VELOCITY_SLIDE = "15 minutes"
VELOCITY_RECEIPTS = 5
FAST_ALERT_LATENESS = timedelta(days=4)
CATCH_UP_INTERVAL = timedelta(minutes=15)
SELF_SERVICE_CHANNELS = ("MOBILE", "ONLINE")
SIGN_IN_VALIDITY = timedelta(minutes=60)


def select_incoming_transfers(transfer_log: DataFrame) -> DataFrame:
    """Select successful transfers with a destination account from bronze rows."""
    valid_df = filter_not_null(
        transfer_log.filter(is_successful()), "id", "to_account_id", "txn_time"
    )
    return valid_df.selectExpr(
        "id", "to_account_id AS account_id", "timestamp_micros(txn_time) AS txn_time"
    )


def busy_windows(
    received: DataFrame, min_receipts: int = VELOCITY_RECEIPTS
) -> DataFrame:
    """Return each account's one-hour sliding windows with at least `min_receipts` distinct receipts."""
    return (
        received.dropDuplicates()
        .groupBy("account_id", F.window("txn_time", VELOCITY_WINDOW, VELOCITY_SLIDE))
        .agg(F.count("*").alias("receipt_count"))
        .filter(F.col("receipt_count") >= min_receipts)
        .select("account_id", "window.*", "receipt_count")
        .withColumnsRenamed({"start": "window_start", "end": "window_end"})
    )


VELOCITY_ALERTS = Monitor(
    "velocity_alerts",
    busy_windows,
    schema_of(
        account_id=BIGINT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        receipt_count=BIGINT,
    ),
    event_time="txn_time",
    result_time="window_start",
    key="account_id",
    hours_ahead=1,
)


class WatermarkedVelocityAlerts:
    """Low-latency velocity alerts backed by Spark's state store, for triggers seconds apart.

    Each micro-batch processes only its own rows. The trade-off is that a watermark bounds the state,
    so transfers more than `max_lateness` behind the latest event time are dropped. Transfers dated
    after their CDC timestamp are also dropped, as they would advance the watermark prematurely.
    A second, exact query counts all transfers on a slower trigger. The low-latency query can only
    undercount, so the higher of the two counts is used.
    """

    name = "fast_velocity_alerts"
    _exact = replace(VELOCITY_ALERTS, name="settled_velocity_alerts")

    def __init__(self, max_lateness: timedelta = FAST_ALERT_LATENESS):
        self.max_lateness = max_lateness

    def run(self, lake: Lake, every: timedelta | None = None) -> None:
        """Run both queries over all available data or, if `every` is set, until they are stopped."""

        def start_query(name: str) -> StreamingQuery:
            transfer_log = lake.log_stream("transfer")
            if name == self._exact.name:
                exact_interval = every and max(every, CATCH_UP_INTERVAL)
                return self._exact.start(
                    lake, select_incoming_transfers(transfer_log), exact_interval
                )
            not_future_dated = (
                "txn_time / 1000 - 60000 <= least(cdc_timestamp, unix_millis(now()))"
            )
            watermark_delay = f"{self.max_lateness.total_seconds()} seconds"
            alerts_df = busy_windows(
                select_incoming_transfers(
                    transfer_log.filter(not_future_dated)
                ).withWatermark("txn_time", watermark_delay)
            )
            checkpoint = lake.checkpoint("monitors", name)
            return start_stream(alerts_df, self._updates(lake).write, checkpoint, every)

        run_streams(lake.spark, start_query, [self.name, self._exact.name])

    def read(self, lake: Lake) -> DataFrame:
        """Return each alert with its latest count. Alerts are re-emitted as their counts increase."""
        counts_df = self._updates(lake).read().unionByName(self._exact.read(lake))
        grouped_counts = counts_df.groupBy("account_id", "window_start", "window_end")
        return grouped_counts.agg(F.max("receipt_count").alias("receipt_count"))

    def _updates(self, lake: Lake) -> AppendTable:
        return AppendTable(
            lake.spark, lake.path("monitors", self.name), VELOCITY_ALERTS.columns
        )


def select_sign_in_attempts(sign_in_log: DataFrame) -> DataFrame:
    """Select sign-in attempts as first recorded, using the bronze insert and snapshot rows."""
    inserts_df = sign_in_log.filter("cdc_operation IN ('c', 'r')").select(
        *TABLES["sign_in"].columns
    )
    valid_df = filter_not_null(inserts_df, "id", "sign_in_time")
    return valid_df.withColumn("sign_in_time", F.timestamp_micros("sign_in_time"))


def build_hourly_security_monitor(bank: Bank) -> Monitor:
    """Build a monitor that counts total, failed and untrusted-device sign-ins per hour and city.

    Expects events from `select_sign_in_attempts`. The device table is reloaded for each
    micro-batch so that a long-running query picks up new devices.
    """

    def count_by_hour(attempts: DataFrame) -> DataFrame:
        devices = select_with_join_key(bank.devices(), "device_id", "is_trusted")
        return (
            lookup(attempts.distinct(), devices, "device_id")
            .withColumn("hour_start", F.window("sign_in_time", "1 hour")["start"])
            .groupBy("hour_start", title_case("location_city").alias("location_city"))
            .agg(
                F.count("*").alias("total_login"),
                F.count_if(is_failed()).alias("total_failed_logins"),
                F.count_if(is_untrusted()).alias("total_untrusted_device_logins"),
            )
        )

    schema = schema_of(
        hour_start=TIMESTAMP,
        location_city=STRING,
        total_login=BIGINT,
        total_failed_logins=BIGINT,
        total_untrusted_device_logins=BIGINT,
    )
    return Monitor(
        "hourly_security", count_by_hour, schema, "sign_in_time", "hour_start"
    )


def build_account_activity(
    transfer_log: DataFrame, sign_in_log: DataFrame, channels: DataFrame
) -> DataFrame:
    """Union successful self-service transfers and sign-ins. Sign-ins have a null `transfer_id`."""
    self_service_channels = channels.filter(
        F.col("channel_code").isin(*SELF_SERVICE_CHANNELS)
    )
    outgoing_df = filter_not_null(
        transfer_log.filter(is_successful()), "id", "from_account_id", "txn_time"
    )
    transfers = lookup(
        outgoing_df,
        select_with_join_key(self_service_channels, "channel_id"),
        "channel_id",
        "left_semi",
    )
    sign_ins = filter_not_null(
        sign_in_log.filter(is_successful()), "account_id", "sign_in_time"
    )
    return transfers.selectExpr(
        "id AS transfer_id",
        "from_account_id AS account_id",
        "timestamp_micros(txn_time) AS time",
    ).unionByName(
        sign_ins.selectExpr("account_id", "timestamp_micros(sign_in_time) AS time"),
        allowMissingColumns=True,
    )


def without_sign_in(activity: DataFrame) -> DataFrame:
    """Return transfers with no preceding sign-in on the same account within `SIGN_IN_VALIDITY`."""
    events = activity.distinct()
    transfers = events.filter("transfer_id IS NOT NULL").withColumnRenamed(
        "time", "txn_time"
    )
    sign_ins = events.filter("transfer_id IS NULL").selectExpr(
        "account_id", "time AS signed_in"
    )
    joined_df = asof_join(
        transfers, sign_ins, "account_id", "txn_time", "signed_in", SIGN_IN_VALIDITY
    )
    return joined_df.filter("signed_in IS NULL").drop("signed_in")


UNEXPLAINED_TRANSFERS = Monitor(
    "unexplained_transfers",
    without_sign_in,
    schema_of(transfer_id=BIGINT, account_id=BIGINT, txn_time=TIMESTAMP),
    event_time="time",
    result_time="txn_time",
    key="account_id",
    hours_back=1,
)
