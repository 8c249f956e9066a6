"""Streaming results do not depend on arrival order, batch boundaries or restarts."""

import random
from dataclasses import replace
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.bank import Bank, open_bank
from ledgerlake.plans import monitors, statements
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.streaming import restatement
from ledgerlake.streaming.financial import start_financial_refresh
from ledgerlake.streaming.monitors import VELOCITY_ALERTS, select_incoming_transfers
from ledgerlake.streaming.restatement import HourlyTable
from tests.comparing import assert_results_equal, connect_duckdb, sorted_rows
from tests.faults import stopping_once_after
from tests.samples import (
    make_change,
    list_data_files,
    epoch_micros,
    generate_dirty_rows,
    utc,
)


def run_reference_query(inbox, name):
    return connect_duckdb(inbox.folder).sql(statements.get_statement(name))


def sign_in(offset, event_time):
    return make_change(
        offset,
        event_time,
        "c",
        id=offset,
        account_id=1,
        sign_in_time=epoch_micros(event_time),
    )


def make_transfer(offset, event_time, id=None, status="SUCCESS"):
    values = {
        "txn_time": epoch_micros(event_time),
        "to_account_id": 1,
        "amount": 5.0,
        "status": status,
    }
    return make_change(offset, "2025-07-01", id=id or offset, **values)


@pytest.mark.parametrize(
    "plan",
    [
        monitors.stream_velocity_alerts,
        monitors.stream_security_summary,
        monitors.stream_login_sessions,
        monitors.stream_transfers_without_login,
    ],
)
def test_out_of_order_batches_with_restarts_match_reference_query(lake, inbox, plan):
    rng = random.Random(8)
    inbox.deliver("device", generate_dirty_rows("device", rng))
    channels = [
        make_change(n, "2025-01-01", id=n, channel_code="MOBILE") for n in range(6)
    ]
    inbox.deliver("channel", channels)
    logs = {
        "transfer": generate_dirty_rows("transfer", rng),
        "sign_in": generate_dirty_rows("sign_in", rng)[:150],
    }
    for batch_index in range(3):
        for name, rows in logs.items():
            inbox.deliver(name, rows[batch_index::3])
        if batch_index:
            with stopping_once_after(
                HourlyTable, "add" if batch_index == 1 else "compact"
            ):
                with pytest.raises(StreamingQueryException):
                    plan(lake.spark, inbox.folder, lake.root)
        result_df = plan(lake.spark, inbox.folder, lake.root)
    assert not result_df.isEmpty()
    assert_results_equal(result_df, run_reference_query(inbox, plan.__name__))


def test_late_sign_in_merges_multi_day_sessions(lake, inbox):
    times = [utc("2025-06-01") + step * timedelta(minutes=30) for step in range(300)]
    attempts = [sign_in(offset, f"{time:%F %T}") for offset, time in enumerate(times)]
    for batch in (attempts[:200], attempts[201:280], attempts[280:], attempts[200:201]):
        inbox.deliver("sign_in", batch)
        sessions_df = monitors.stream_login_sessions(
            lake.spark, inbox.folder, lake.root
        )
        assert_results_equal(
            sessions_df, run_reference_query(inbox, "stream_login_sessions")
        )
    assert sorted_rows(sessions_df.select("attempt_count")) == [(300,)]


def test_late_sign_in_retracts_the_only_alert_for_a_day(lake, inbox):
    def count_alerts():
        return monitors.stream_transfers_without_login(
            lake.spark, inbox.folder, lake.root
        ).count()

    inbox.deliver(
        "channel", [make_change(1, "2025-01-01", id=1, channel_code="ONLINE")]
    )
    inbox.deliver(
        "transfer",
        [make_transfer(1, "2025-06-02") | {"from_account_id": 1, "channel_id": 1}],
    )
    assert count_alerts() == 1
    inbox.deliver("sign_in", [sign_in(1, "2025-06-01 23:00") | {"status": "SUCCESS"}])
    assert count_alerts() == 0


def run(monitor, lake, inbox):
    stream_df = lake.starting_from(inbox.folder).log_stream("transfer")
    monitor.start(lake, select_incoming_transfers(stream_df)).awaitTermination()
    return monitor.read(lake)


def epoch_hour(timestamp):
    return epoch_micros(timestamp) // 3_600_000_000


@pytest.mark.parametrize("hourly_from", [date(2025, 1, 1), date(2025, 6, 30)])
def test_batch_recomputes_only_affected_hours_and_accounts(lake, inbox, hourly_from):
    evaluated_rows = []

    def evaluate(events_df):
        evaluated_rows[:] = events_df.collect()
        return VELOCITY_ALERTS.evaluate(events_df)

    monitor = replace(VELOCITY_ALERTS, evaluate=evaluate, hourly_from=hourly_from)
    times = [
        f"2025-06-{day:02} {hour}:30" for day in range(1, 31) for hour in (10, 20)
    ] * 4
    june_rows = [
        make_transfer(offset, time) for offset, time in enumerate(times, start=1)
    ]
    inbox.deliver(
        "transfer",
        [*june_rows, make_transfer(900, "2025-06-07 10:00") | {"to_account_id": 2}],
    )
    assert run(monitor, lake, inbox).isEmpty()

    affected_periods = {
        epoch_hour(time)
        for time in ("2025-06-07", "2025-06-07 10:00", "2025-06-30 20:00")
    }
    for file in list_data_files(lake.path("state")):
        if int(file.parent.name.removeprefix("period=")) not in affected_periods:
            file.write_text("corrupted on purpose, so that reading it would fail")
    on_time_row = make_transfer(901, "2025-06-30 20:31")
    late_row = make_transfer(902, "2025-06-07 10:31")
    inbox.deliver("transfer", [on_time_row, late_row])
    alerts_df = run(monitor, lake, inbox)
    assert_results_equal(
        alerts_df, run_reference_query(inbox, "stream_velocity_alerts")
    )
    assert (alerts_df.count(), len(evaluated_rows)) == (8, 10)


def test_restatement_interrupted_before_partition_swap_completes_on_restart(
    lake, inbox
):
    inbox.deliver(
        "transfer",
        [make_transfer(n, f"2025-06-01 1{n % 2 * 5}:00") for n in range(1, 11)],
    )
    run(VELOCITY_ALERTS, lake, inbox)
    inbox.deliver("transfer", [make_transfer(11, "2025-06-01 10:00")])
    with stopping_once_after(ParquetTable, "_note_pending"), pytest.raises(
        StreamingQueryException
    ):
        run(VELOCITY_ALERTS, lake, inbox)
    assert_results_equal(
        run(VELOCITY_ALERTS, lake, inbox),
        run_reference_query(inbox, "stream_velocity_alerts"),
    )


def test_small_event_files_are_compacted(lake, inbox, monkeypatch):
    monkeypatch.setattr(restatement, "MAX_SMALL_FILES", 2)
    for start_offset in (1, 3, 5):
        inbox.deliver(
            "transfer",
            [make_transfer(start_offset + n, "2025-06-01 10:00") for n in range(3)],
        )
        alerts_df = run(VELOCITY_ALERTS, lake, inbox)
    assert len(list_data_files(lake.path("state"))) == 1
    assert sorted_rows(alerts_df.select("receipt_count")) == [(7,)] * 4


@pytest.mark.parametrize("last_day", [3, 30])
def test_watermarked_alerts_include_arbitrarily_late_transfers(lake, inbox, last_day):
    rng = random.Random(9)
    days = [rng.choice([1, 2, last_day]) for _ in range(40)]
    times = [f"2025-06-{day:02} 10:{rng.randrange(60):02}" for day in days]
    rows = [make_transfer(offset, time) for offset, time in enumerate(times, start=1)]
    for batch in (rows[:15], rows[10:30], rows[30:]):
        inbox.deliver("transfer", batch)
        alerts_df = monitors.stream_velocity_watermarked(
            lake.spark, inbox.folder, lake.root
        )
    assert_results_equal(
        alerts_df, run_reference_query(inbox, "stream_velocity_alerts")
    )


def test_future_dated_transfer_does_not_suppress_early_alerts(lake, inbox):
    on_time_rows = [make_transfer(offset, "2025-06-30 10:00") for offset in range(2, 8)]
    for batch in ([make_transfer(1, "2026-06-30")], on_time_rows[:3], on_time_rows[3:]):
        inbox.deliver("transfer", batch)
        alerts_df = monitors.stream_velocity_watermarked(
            lake.spark, inbox.folder, lake.root
        )
    assert sorted_rows(alerts_df.select("receipt_count")) == [(6,)] * 4
    early_alerts_df = lake.spark.read.parquet(
        lake.path("monitors", "fast_velocity_alerts", "*")
    )
    assert_results_equal(early_alerts_df, alerts_df)


def test_lookup_tables_are_computed_once_across_backlog_batches(lake, inbox):
    for day in (1, 2):
        inbox.deliver("transfer", [make_transfer(day, f"2025-06-0{day}")])
    stream_df = (
        replace(lake, max_batch_bytes=1)
        .starting_from(inbox.folder)
        .log_stream("transfer")
    )
    log_spy = Mock(wraps=open_bank(lake.spark, inbox.folder).log)
    start_financial_refresh(lake, stream_df, Bank(log_spy)).awaitTermination()
    tables_read = sorted(call.args[0] for call in log_spy.call_args_list)
    assert tables_read == ["account", "branch", "channel", "exchange_rate"]
