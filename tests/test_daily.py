"""Tests for the daily pipeline and CLI: stage order, retries, restarts and exit codes."""

import json
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerlake.cli import main
from ledgerlake.lake import Lake
from ledgerlake.marts import MARTS
from ledgerlake.operators.merge import HistoryTable
from ledgerlake.plans import statements
from ledgerlake.plans.catalog import PLANS
from ledgerlake.plans.daily import daily_etl_run, run_daily
from ledgerlake.plans.ingest import cdc_field_audit
from ledgerlake.sources.export import Export
from ledgerlake.sources.feeds import TextFileFeed
from ledgerlake.steps import StepsFailedError, run_steps
from tests.comparing import assert_results_equal, connect_duckdb, sorted_rows
from tests.faults import stopping_once_after
from tests.samples import make_change, make_message

RUN_DATE = date(2025, 7, 7)


def run_daily_cli(lake, export):
    source_args = ["--export", export, "--archive", f"{export}/cdc_messages.parquet"]
    timing_args = ["--run-date", str(RUN_DATE), "--retry-delay", "0"]
    return main(["daily", "--lake", lake.root, *source_args, *timing_args])


def stages(lake):
    run_log = json.loads(Path(lake.path("runs", f"{RUN_DATE}.json")).read_text())
    return {stage["stage"]: (stage["status"], stage["attempts"]) for stage in run_log}


@pytest.fixture(scope="module")
def loaded(spark, odd_export, tmp_path_factory):
    """Return a lake built by a daily run whose dimension stage failed once and was retried."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    with stopping_once_after(HistoryTable, "merge"):
        assert run_daily_cli(lake, odd_export) == 0
    assert stages(lake)["silver_dimensions"] == ("ok", 2)
    return lake


@pytest.mark.parametrize(
    "name", ["scd2_temporal_join", "segment_migration", "dq_currency_codes"]
)
def test_reports_on_lake_match_reference_sql_on_export(loaded, odd_export, name):
    reference_sql = statements.prepend_views(f"SELECT * FROM {name}", with_backlog=True)
    assert_results_equal(
        PLANS[name](loaded.spark, loaded.root),
        connect_duckdb(odd_export).sql(reference_sql),
    )


def test_validation_passes_only_for_processed_run_date(loaded, capsys):
    assert main(["validate", "--lake", loaded.root, "--run-date", str(RUN_DATE)]) == 0
    assert "is_faulty=True" not in capsys.readouterr().out
    assert main(["validate", "--lake", loaded.root, "--run-date", "2025-07-08"]) == 1


def test_all_layers_can_be_queried_with_sql(loaded, tmp_path):
    query = """
        SELECT count(*) FROM GOLD_customer_360 JOIN silver_person ON id = person_id AND is_current
        WHERE id IN (SELECT id FROM bronze_person)"""
    assert main(["sql", query, "--lake", loaded.root, "--out", f"{tmp_path}/out"]) == 0
    customer_count = loaded.silver("person").current().count()
    assert sorted_rows(loaded.spark.read.parquet(f"{tmp_path}/out")) == [
        (customer_count,)
    ]


def test_poison_messages_do_not_block_daily_run(lake, inbox):
    after_image = {"id": 1, "balance": 9.0}
    payload = {
        "op": "u",
        "ts_ms": 1751328000000000000,
        "before": {"id": 1},
        "after": after_image,
    }
    extra_fields = {f"field_{i}": i for i in range(501)}
    inbox.deliver("person", [make_change(1, "2025-01-01", id=1)])
    inbox.send(
        "account",
        json.dumps({"payload": payload}),
        make_message(id=1, owner_id=1, balance=2.0),
    )
    inbox.send("account", make_message(id=2, owner_id=1, balance=3.0, **extra_fields))
    feed = Export(lake.spark, inbox.folder).messages
    run_daily(
        lake.starting_from(inbox.folder), feed, RUN_DATE, None, True, timedelta(0)
    )

    assert MARTS["customer_360"].read(lake).first().total_balance_vnd == 5.0
    assert sorted_rows(lake.rejected_rows("account").read().select("balance")) == [
        (9.0,)
    ]
    wide_row = lake.silver("account").current().filter("id = 2").first()
    assert json.loads(wide_row.surplus__json) == extra_fields
    audit_df = cdc_field_audit(lake.spark, inbox.folder).select(
        "column_name", "changed_at"
    )
    assert sorted_rows(audit_df) == [("balance", None)]


def test_downstream_stages_are_skipped_after_failure(lake, tmp_path):
    with pytest.raises(StepsFailedError):
        run_daily(
            lake,
            TextFileFeed(str(tmp_path / "missing")),
            RUN_DATE,
            retry_delay=timedelta(0),
        )
    skipped_stages = dict.fromkeys(
        ["silver_dimensions", "silver_facts", *MARTS], ("skipped", 0)
    )
    assert stages(lake) == {"bronze": ("failed", 2), **skipped_stages}


def test_failed_step_does_not_block_steps_in_same_group(spark):
    flaky = Mock(side_effect=[OSError(), None])
    broken = Mock(side_effect=OSError())
    with pytest.raises(
        StepsFailedError, match="flaky: ok, broken: failed, next: skipped"
    ):
        run_steps(
            spark, {"flaky": flaky, "broken": broken}, {"next": Mock()}, retries=1
        )


def test_cli_options_are_passed_to_report(spark, odd_export, tmp_path):
    options = [
        "--data",
        odd_export,
        "--out",
        f"{tmp_path}/out",
        "--tracked",
        "email",
        "nickname",
    ]
    assert main(["run", "scd2_tracked_columns", *options]) == 0
    expected_df = PLANS["scd2_tracked_columns"](
        spark, odd_export, ["email", "nickname"]
    )
    assert_results_equal(spark.read.parquet(f"{tmp_path}/out"), expected_df)


def test_every_plan_is_listed(capsys):
    assert main(["list"]) == 0
    assert set(PLANS) <= set(capsys.readouterr().out.split())
