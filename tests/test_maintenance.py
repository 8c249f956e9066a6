"""Tests for bronze log compaction and erasure of deleted customers' personal data."""

import random
from datetime import date

import pytest

from ledgerlake import compaction, erasure
from ledgerlake.plans.maintenance import bronze_compaction, customer_erasure
from ledgerlake.steps import StepsFailedError
from tests.comparing import assert_results_equal, sorted_rows
from tests.metrics import task_metrics
from tests.samples import make_change, list_data_files


def test_large_date_partition_is_split_into_evenly_sized_files(lake, inbox):
    rng, target_bytes = random.Random(1), 40_000
    same_day_rows = [
        make_change(n, "2025-06-01", id=n, comment=rng.randbytes(50).hex())
        for n in range(1500)
    ]
    undated_rows = [
        make_change(2000, None, id=1),
        make_change(2001, "1969-12-31", id=2),
    ]
    inbox.deliver("transfer", [*same_day_rows, *same_day_rows[:10], *undated_rows])
    for _ in range(2):
        report_df = bronze_compaction(lake.spark, inbox.folder, lake.root, target_bytes)

    sizes = [
        file.stat().st_size
        for file in list_data_files(lake.root)
        if "2025-06-01" in str(file)
    ]
    counts_df = report_df.select("rows_before", "rows_after", "file_count")
    assert sorted_rows(counts_df) == [(1510, 1500, len(sizes)), (2, 2, 1)]
    assert len(sizes) > 2 and all(
        target_bytes / 2 < size < target_bytes * 1.3 for size in sizes
    )


def test_row_loss_fails_compaction_only_for_affected_table(lake, inbox, monkeypatch):
    inbox.deliver("branch", [make_change(1, "2025-06-01", id=1)])
    inbox.deliver("channel", [make_change(2, "2025-06-01", id=2)])
    monkeypatch.setattr(
        compaction, "_dealt_to_files", lambda df, _: df.filter("id != 1")
    )
    with pytest.raises(StepsFailedError, match="branch: failed, channel: ok"):
        bronze_compaction(lake.spark, inbox.folder, lake.root)


def make_synthetic_log(spark, size, offset_expr="id"):
    """Build a CDC log spread over ten days by `offset_expr`, a SQL expression over `id`."""
    offsets_df = spark.range(size, numPartitions=4).selectExpr(
        f"{offset_expr} AS cdc_offset"
    )
    return offsets_df.selectExpr(
        "*", "cdc_offset % 10 * 86400000 AS cdc_timestamp", "'u' AS op"
    )


def test_compaction_shuffles_full_rows_once_and_scans_table_once(spark, tmp_path):
    num_rows = 5000
    with task_metrics(spark) as tasks:
        report_df = compaction.compact(
            make_synthetic_log(spark, num_rows), str(tmp_path)
        )
    # The other shuffles carry only offsets: one for daily counts and one per side for validation.
    assert sum(task.shuffled_rows for task in tasks) < 4.1 * num_rows
    with task_metrics(spark) as report_tasks:
        assert (
            sorted_rows(report_df.select("rows_before", "rows_after"))
            == [(500, 500)] * 10
        )
    assert sum(task.input_rows for task in tasks + report_tasks) < 4.1 * num_rows


def test_file_routing_is_skipped_when_each_partition_fits_in_one_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        compaction, "lookup", lambda *_: pytest.fail("rows were routed to files")
    )
    report_df = compaction.compact(
        make_synthetic_log(spark, 5000), str(tmp_path), 500_000
    )
    assert sorted_rows(report_df.select("rows_after", "file_count")) == [(500, 1)] * 10


def test_heavily_duplicated_offset_does_not_cause_shuffle_skew(spark, tmp_path):
    log_df = make_synthetic_log(spark, 20_000, "IF(id < 1000, id, 0)")
    with task_metrics(spark) as tasks:
        report_df = compaction.compact(log_df, str(tmp_path))
    assert max(task.shuffled_rows for task in tasks) < 3000
    assert sorted_rows(report_df.selectExpr("sum(rows_before)", "sum(rows_after)")) == [
        (20_000, 1000)
    ]


@pytest.mark.parametrize("target", [compaction.TARGET_FILE_BYTES, 2000])
def test_offsets_are_deduplicated_across_date_partitions(spark, tmp_path, target):
    rows = [
        (1, 0, "u"),
        (1, 86_400_000, "u"),
        (2, None, None),
        (2, 0, "u"),
        *[(None, 0, "u")] * 2,
    ]
    log_df = spark.createDataFrame(
        rows, "cdc_offset long, cdc_timestamp long, op string"
    ).coalesce(1)
    assert sorted_rows(compaction.compact(log_df, str(tmp_path), target)) == [
        (None, 1, 1, 2, 2, 2, 1),
        (date(1970, 1, 1), 4, 2, 1, 1, 1, 1),
        (date(1970, 1, 2), 1, None, None, None, None, 0),
    ]


def test_empty_log_returns_empty_report(spark, tmp_path):
    assert compaction.compact(
        make_synthetic_log(spark, 0), str(tmp_path / "new")
    ).isEmpty()


@pytest.mark.parametrize("offset", ["cdc_offset", "cdc_offset + 100"])
def test_duplicate_or_unexpected_output_offset_fails_compaction(
    spark, tmp_path, monkeypatch, offset
):
    def append_extra_row(df, _):
        return df.union(df.filter("cdc_offset = 3").selectExpr(offset, *df.columns[1:]))

    monkeypatch.setattr(compaction, "_dealt_to_files", append_extra_row)
    with pytest.raises(compaction.CompactionFailed, match=": 1 offsets"):
        compaction.compact(make_synthetic_log(spark, 10), str(tmp_path))


@pytest.fixture
def customers(inbox):
    """Build an export where person 1 is deleted and person 2 is deleted, then recreated.

    Account 10 was last owned by person 1, and account 20 by person 2.
    """
    inbox.deliver(
        "person",
        [
            *(
                make_change(n, "2025-01-01", id=n, name="someone", city="")
                for n in (1, 2)
            ),
            *(make_change(2 + n, "2025-02-01", "d", id=n) for n in (1, 2)),
            make_change(5, "2025-03-01", id=2, name="someone"),
            make_change(6, None, id=1, name="unusable"),
        ],
    )
    inbox.deliver(
        "account",
        [
            make_change(1, "2025-01-01", id=10, owner_id=1, nickname="a"),
            make_change(2, "2025-02-01", "d", id=10),
            make_change(3, "2025-01-01", id=20, owner_id=1, nickname="b"),
            make_change(4, "2025-01-02", id=20, owner_id=2, nickname="c"),
        ],
    )
    account_pairs = [(10, 20), (20, 10), (20, None)]
    inbox.deliver(
        "transfer",
        [
            make_change(
                n,
                "2025-01-05",
                id=n,
                from_account_id=src,
                to_account_id=dst,
                comment="rent",
            )
            for n, (src, dst) in enumerate(account_pairs)
        ],
    )
    return inbox.folder


def test_erases_personal_data_only_for_deleted_customers(lake, customers):
    files_before = list_data_files(customers)
    report_df = customer_erasure(lake.spark, customers, lake.root)
    assert sorted_rows(report_df.filter("erased_values > 0")) == [
        ("account", "nickname", 4, 1, 2),
        ("person", "city", 6, 1, 1),
        ("person", "name", 6, 2, 2),
        ("transfer", "comment", 3, 2, 1),
    ]
    audit_df = lake.spark.read.parquet(lake.path("erased", "erased_ids"))
    assert sorted_rows(audit_df) == [("account", 10), ("person", 1)]
    assert list_data_files(customers) == files_before

    read_parquet = lake.spark.read.parquet
    erased_logs = {
        name: read_parquet(lake.path("erased", name)) for name in erasure.PERSONAL_DATA
    }
    rerun_report_df = erasure.erase_deleted_customers(erased_logs, lake.path("again"))
    assert rerun_report_df.filter("erased_values > 0").isEmpty()
    assert_results_equal(
        rerun_report_df.drop("erased_values"), report_df.drop("erased_values")
    )
