"""Merges are order-independent, rewrite only affected partitions, and recover from failures."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerlake.analytics.quality import count_history_violations
from ledgerlake.lake import Lake
from ledgerlake.operators.cleansing import clean_changes
from ledgerlake.operators.history import get_current_rows, get_rows_as_of, with_validity
from ledgerlake.operators.merge import Bucketing, LatestTable
from ledgerlake.plans import statements
from ledgerlake.sinks.parquet import ParquetTable
from ledgerlake.tables import TABLES
from tests.comparing import assert_results_equal, connect_duckdb, sorted_rows
from tests.faults import stopping_once_after
from tests.samples import make_change, list_data_files, generate_dirty_rows, utc


@pytest.fixture
def changes(spark):
    def make_cleaned_changes(name, rows):
        bronze_df = spark.createDataFrame(rows, TABLES[name].bronze_schema).coalesce(1)
        return clean_changes(bronze_df, TABLES[name], date(2025, 6, 30))

    return make_cleaned_changes


def periods(table):
    columns = (
        "id",
        "string(date(effective_time))",
        "string(date(end_time))",
        "balance",
    )
    return sorted_rows(table.read().selectExpr(*columns))


@pytest.mark.parametrize("name", ["account", "transfer", "device"])
def test_merge_is_independent_of_batching_order_and_replay(lake, inbox, changes, name):
    rows = generate_dirty_rows(name, random.Random(5))
    table = lake.silver(name)
    for batch in (rows[::3], [], rows[2::3], rows[1::3], rows[::3]):
        table.merge(changes(name, batch))

    inbox.deliver(name, rows)
    expected = connect_duckdb(inbox.folder).sql(
        statements.get_statement(f"silver_{name}")
    )
    assert_results_equal(table.read().select(*expected.columns), expected)
    assert_results_equal(
        table.current(), get_current_rows(changes(name, rows), table.keys)
    )


def test_late_change_adds_closed_version_without_restoring_deleted_key(lake, changes):
    accounts = lake.silver("account")
    insert = make_change(1, "2025-01-01", "c", id=1, balance=1.0)
    accounts.merge(
        changes("account", [insert, make_change(2, "2025-05-01", "d", id=1)])
    )
    accounts.merge(
        changes("account", [make_change(3, "2025-03-01", id=1, balance=2.0)])
    )
    assert periods(accounts) == [
        (1, "2025-01-01", "2025-03-01", 1.0),
        (1, "2025-03-01", "2025-05-01", 2.0),
    ]
    assert accounts.current().isEmpty()


def test_point_in_time_reads_match_change_log(lake, changes):
    changes_df = changes("account", generate_dirty_rows("account", random.Random(6)))
    accounts = lake.silver("account")
    accounts.merge(changes_df)
    for timestamp in map(
        utc, ("2025-01-01", "2025-04-30 23:59:59.999999", "2025-05-01")
    ):
        assert_results_equal(
            accounts.as_of(timestamp), get_rows_as_of(changes_df, ["id"], timestamp)
        )


@pytest.fixture
def transfers(lake, changes):
    """Return a table with four buckets of 100 transfers each, all with null amounts."""
    table = lake.silver("transfer")
    table.merge(
        changes("transfer", [make_change(n, "2025-01-02", id=n) for n in range(400)])
    )
    return table


@pytest.fixture
def priced(changes):
    """Return a factory for transfer updates on a January day, using the day number as amount."""

    def make_batch(day, *ids):
        rows = [
            make_change(400 + n, f"2025-01-{day:02}", id=n, amount=float(day))
            for n in ids
        ]
        return changes("transfer", rows)

    return make_batch


def amounts_by_id(table):
    rows = table.read().collect()
    assert sorted(row.id for row in rows) == list(range(400))
    return {row.id: row.amount for row in rows if row.amount}


def merge_and_get_rewritten_partitions(table, batch_df):
    files_before = set(Path(table.store.path).glob("bucket=*/*.parquet"))
    table.merge(batch_df)
    return {file.parent.name for file in files_before if not file.exists()}


def test_small_batch_rewrites_only_its_bucket(transfers, priced):
    assert merge_and_get_rewritten_partitions(transfers, priced(3, 250)) == {"bucket=2"}
    assert amounts_by_id(transfers) == {250: 3}


def test_small_merge_into_large_bucket_is_visible_to_parquet_readers(
    spark, tmp_path, changes
):
    table = Lake(spark, str(tmp_path)).silver("transfer")
    num_rows = 150_000
    outlier_id = 5_000_000
    template_df = changes("transfer", [make_change(0, "2025-01-01", id=0, amount=1.0)])
    table.merge(
        template_df.withColumn(
            "id", F.expr(f"explode(sequence(1, {num_rows}) || array({outlier_id}))")
        )
    )
    batch = [
        make_change(1, "2025-01-02", "c", id=num_rows + 1, amount=2.0),
        make_change(2, "2025-01-02", id=7, amount=3.0),
        make_change(3, "2025-01-02", "d", id=8),
    ]
    assert merge_and_get_rewritten_partitions(table, changes("transfer", batch)) == {
        "bucket=0"
    }

    stored_df = spark.read.parquet(table.store.path)
    changed_df = stored_df.filter("amount IS DISTINCT FROM 1").select(
        "id", "amount", "is_deleted"
    )
    assert set(sorted_rows(changed_df)) == {
        (num_rows + 1, 2.0, False),
        (7, 3.0, False),
        (8, None, True),
    }
    assert stored_df.count() == num_rows + 2


def test_file_count_does_not_grow_with_shuffle_partitions(lake, transfers):
    session = lake.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = replace(lake, spark=session, root=f"{lake.root}-copy").silver("transfer")
    for _ in range(2):
        target.merge(session.read.parquet(transfers.store.path))
        assert len(list_data_files(target.store.path)) == 4
    assert_results_equal(target.read(), transfers.read())


def test_stale_and_duplicate_changes_do_not_rewrite_partitions(transfers, priced):
    assert merge_and_get_rewritten_partitions(transfers, priced(3, 5, 150)) == {
        "bucket=0",
        "bucket=1",
    }
    batch_df = priced(3, 5).union(priced(1, 399)).union(priced(4, 150))
    assert merge_and_get_rewritten_partitions(transfers, batch_df) == {"bucket=1"}
    assert merge_and_get_rewritten_partitions(transfers, batch_df) == set()
    assert amounts_by_id(transfers) == {5: 3, 150: 4}


@pytest.mark.parametrize("step", ["_note_pending", "_overwrite", "rewrite_partitions"])
def test_interrupted_merge_recovers_without_data_loss(transfers, priced, step):
    transfers.merge(priced(3, 5, 6, 150))
    batch_df = priced(4, 250, *range(6, 14))
    with stopping_once_after(ParquetTable, step), pytest.raises(OSError):
        transfers.merge(batch_df)
    assert amounts_by_id(transfers).items() >= {5: 3, 150: 3}.items()
    transfers.merge(batch_df)
    assert amounts_by_id(transfers) == {5: 3, 150: 3} | dict.fromkeys(
        [250, *range(6, 14)], 4
    )


def test_preview_reports_merge_actions(transfers, priced):
    transfers.merge(priced(5, 7))
    actions_df = transfers.preview(priced(4, 7, 8, 900)).select("id", "merge_action")
    assert sorted_rows(actions_df) == [(7, "stale"), (8, "updated"), (900, "inserted")]


def test_new_change_does_not_rewrite_closed_versions(lake, changes):
    accounts = lake.silver("account")
    accounts.merge(
        changes("account", [make_change(n, f"2025-0{n}-10", id=1) for n in (1, 2, 3)])
    )
    files_before = list_data_files(accounts.store.path)
    accounts.merge(changes("account", [make_change(4, "2025-04-10", id=1)]))
    replaced_files = files_before - list_data_files(accounts.store.path)
    assert {file.parent.name for file in replaced_files} == {"end_month=9999-12-01"}
    assert accounts.read().count() == 4


def test_late_change_rewrites_only_affected_month_partitions(lake, changes):
    accounts = lake.silver("account")
    monthly_rows = [
        make_change(9 * k + n, f"2025-0{n}-10", id=k)
        for k in (1, 2)
        for n in range(1, 8)
    ]
    accounts.merge(changes("account", monthly_rows))
    files_before = list_data_files(accounts.store.path)
    late_rows = [make_change(99, "2025-02-20", id=1)]
    accounts.merge(changes("account", late_rows))
    files_after = list_data_files(accounts.store.path)
    changed_partitions = {file.parent.name for file in files_before ^ files_after}
    assert changed_partitions == {"end_month=2025-02-01", "end_month=2025-03-01"}

    accounts.merge(changes("account", late_rows))
    assert list_data_files(accounts.store.path) == files_after
    expected_df = with_validity(changes("account", monthly_rows + late_rows), ["id"])
    assert_results_equal(accounts.read(), expected_df.select(*accounts.read().columns))


def test_merge_recovers_from_interrupted_partition_swap(lake, changes, monkeypatch):
    accounts = lake.silver("account")
    accounts.merge(
        changes(
            "account", [make_change(n, "2025-01-01", id=n, balance=1.0) for n in (1, 2)]
        )
    )
    batch_df = changes("account", [make_change(3, "2025-02-01", id=1, balance=2.0)])

    def fail_during_overwrite(table, df):
        """Simulate the worst case: fail after deleting the old files, before replacing them."""
        for file in list_data_files(f"{table.path}/bucket=0"):
            file.unlink()
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(ParquetTable, "_overwrite", fail_during_overwrite)
        accounts.merge(batch_df)

    expected = [
        (1, "2025-01-01", "2025-02-01", 1.0),
        (1, "2025-02-01", None, 2.0),
        (2, "2025-01-01", None, 1.0),
    ]
    assert periods(accounts) == expected
    accounts.merge(batch_df)
    assert periods(accounts) == expected
    assert lake.spark.read.parquet(accounts.store.path).count() == 3


def test_reopened_table_keeps_original_bucketing(lake, changes):
    original = lake.silver("transfer")
    original.merge(
        changes("transfer", [make_change(1, "2025-01-01", id=250, amount=1.0)])
    )
    schema = TABLES["transfer"].change_schema
    new_bucketing = Bucketing(ids_per_range=7)
    reopened = LatestTable(
        lake.spark, original.store.path, schema, ["id"], new_bucketing
    )
    reopened.merge(
        changes("transfer", [make_change(2, "2025-01-02", id=250, amount=2.0)])
    )
    assert sorted_rows(reopened.read().select("id", "amount")) == [(250, 2.0)]
    assert not any(Path(original.store.path, "_staged").iterdir())


def test_counts_history_violations(spark):
    january, march, may = map(utc, ("2025-01-01", "2025-03-01", "2025-05-01"))
    versions = [
        (1, january, None, True),
        (1, march, None, True),
        (2, january, may, False),
        (2, march, march, False),
        (3, january, march, True),
        (3, march, None, True),
    ]
    schema = "id int, effective_time timestamp, end_time timestamp, is_current boolean"
    assert count_history_violations(
        spark.createDataFrame(versions, schema), "id"
    ).first().asDict() == {
        "version_count": 6,
        "empty_periods": 1,
        "overlapping_periods": 2,
        "wrong_flags": 1,
    }
