"""Monitors of the live transfer and sign-in feeds.

Each monitor incrementally processes new bronze rows and returns its output table. If `every` is
set, it keeps polling at that trigger interval until stopped. `data_dir` may point to a lake.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.bank import LakeBank
from ledgerlake.lake import Lake
from ledgerlake.streaming import monitors
from ledgerlake.streaming.restatement import Monitor
from ledgerlake.streaming.sessions import Sessionizer


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Raise an alert when an account receives many transfers within a one-hour sliding window."""
    lake = Lake.over(spark, data_dir, lake_dir)
    incoming_transfers = monitors.select_incoming_transfers(lake.log_stream("transfer"))
    return _run_monitor(monitors.VELOCITY_ALERTS, lake, incoming_transfers, every)


def stream_velocity_watermarked(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: timedelta | None = None,
    max_lateness: timedelta = monitors.FAST_ALERT_LATENESS,
) -> DataFrame:
    """Raise velocity alerts within seconds for on-time transfers, and after a delay for late ones."""
    lake = Lake.over(spark, data_dir, lake_dir)
    monitor = monitors.WatermarkedVelocityAlerts(max_lateness)
    monitor.run(lake, every)
    return monitor.read(lake)


def stream_security_summary(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly counts of sign-ins, failures and untrusted devices per city."""
    lake = Lake.over(spark, data_dir, lake_dir)
    attempts = monitors.select_sign_in_attempts(lake.log_stream("sign_in"))
    return _run_monitor(
        monitors.build_hourly_security_monitor(LakeBank(lake)), lake, attempts, every
    )


def stream_login_sessions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Sessionize sign-ins per account, with attempt and failure counts."""
    lake = Lake.over(spark, data_dir, lake_dir)
    attempts = monitors.select_sign_in_attempts(lake.log_stream("sign_in"))
    return _run_monitor(Sessionizer(), lake, attempts, every)


def stream_transfers_without_login(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain a table of online transfers with no matching recent sign-in."""
    lake = Lake.over(spark, data_dir, lake_dir)
    activity = monitors.build_account_activity(
        lake.log_stream("transfer"),
        lake.log_stream("sign_in"),
        LakeBank(lake).current("channel"),
    )
    return _run_monitor(monitors.UNEXPLAINED_TRANSFERS, lake, activity, every)


def _run_monitor(
    monitor: Monitor | Sessionizer,
    lake: Lake,
    events: DataFrame,
    every: timedelta | None,
) -> DataFrame:
    monitor.start(lake, events, every).awaitTermination()
    return monitor.read(lake)
