"""Tests for ingesting CDC messages into bronze and loading them into silver."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from threading import Barrier
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.analytics.quality import check_log_health
from ledgerlake.plans.ingest import bronze_schema_evolution, dq_dead_letters
from ledgerlake.plans.quality import cdc_feed_health
from ledgerlake.sinks.loads import AppendTable
from ledgerlake.sources import evolution
from ledgerlake.sources.envelope import bronze_columns, open_envelopes
from ledgerlake.sources.evolution import AddedColumn
from ledgerlake.sources.export import Export
from ledgerlake.sources.feeds import (
    MESSAGE_SCHEMA,
    KafkaFeed,
    ParquetArchiveFeed,
    TextFileFeed,
)
from ledgerlake.steps import StepsFailedError
from ledgerlake.streaming.batches import CHECKPOINT_MANAGER_KEY, quick_checkpoints
from ledgerlake.streaming.bronze import land
from ledgerlake.streaming.silver import load_silver
from ledgerlake.tables import TABLES
from tests.comparing import sorted_rows
from tests.faults import stopping_once_after
from tests.metrics import task_metrics
from tests.samples import make_change, make_message

RUN_DATE = date(2025, 7, 7)

# Message -> rejection reason (None if accepted). Invalid messages are malformed on purpose.
EXPECTED_REJECTION_REASONS = {
    make_message(id=1): None,
    make_message(id=2**40, amount="n/a", novel=[1]): None,
    make_message(op="d", id=1): None,
    make_message(id=1, amount="n/a").replace('"id": 1', '"id": 1, "id": 1'): None,
    '{"_seal": [1], ' + make_message(id=1)[1:]: None,
    f" {make_message(id=1)}\n": None,
    make_message(id=1) + '],"x":[': "not_json",
    make_message(id=1) + ',{"_seal":"1"}]': "not_json",
    make_message(id=1) + "," + make_message(id=2): "not_json",
    make_message(id=1, comment="x").replace("x", "\\x"): "not_json",
    '"text"': "not_json",
    "": "not_json",
    "plain text": "not_json",
    "null": "not_json",
    f"[{make_message(id=1)}]": "not_json",
    make_message(id=1)[:-1]: "not_json",
    make_message(id=1) + " trailing": "not_json",
    make_message(id=1).replace('"', "'"): "not_json",
    "{}": "no_payload",
    '{"payload": "text"}': "no_payload",
    make_message(op="C", id=1): "bad_op",
    '{"payload": {"op": "c", "ts_ms": 1.5, "after": {"id": 1}}}': "no_time",
    '{"payload": {"op": "c", "ts_ms": "1", "after": {"id": 1}}}': "no_time",
    '{"payload": {"op": "d", "ts_ms": 1, "after": {"id": 1}}}': "no_key",
    make_message(id="1"): "no_key",
}


def make_envelopes(spark, table_name, messages):
    rows = [(table_name, offset, message) for offset, message in enumerate(messages)]
    return open_envelopes(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), TABLES[table_name]
    )


@pytest.fixture
def feed(spark, inbox):
    return Export(spark, inbox.folder).messages


def read_bronze_ids(lake, table_name):
    return sorted(row.id for row in lake.bronze(table_name).read().collect())


def test_messages_are_rejected_with_first_matching_reason(spark):
    actual_df = make_envelopes(
        spark, "transfer", [*EXPECTED_REJECTION_REASONS, None]
    ).select("msg_value", "reason")
    assert dict(actual_df.collect()) == EXPECTED_REJECTION_REASONS


def test_every_message_is_ingested_or_dead_lettered(lake, inbox, feed):
    inbox.send("transfer", *EXPECTED_REJECTION_REASONS)
    land(lake, feed, ["transfer"])
    bronze_df = lake.bronze("transfer").read().selectExpr("cdc_offset", "string(NULL)")
    rejected_df = dq_dead_letters(lake.spark, inbox.folder).select(
        "msg_offset", "reason"
    )
    assert sorted(sorted_rows(bronze_df.union(rejected_df))) == list(
        enumerate(EXPECTED_REJECTION_REASONS.values())
    )


def test_currency_code_must_be_string(spark):
    actual = make_envelopes(
        spark, "currency", [make_message(code="USD"), make_message(code=840)]
    ).collect()
    assert [row.reason for row in actual] == [None, "no_key"]


@pytest.mark.parametrize(
    "value", ["n/a", "", True, [1, [2]], {"status": "x", "id": {"id": 9}}]
)
def test_type_mismatch_nulls_only_affected_field(spark, value):
    parsed_df = make_envelopes(
        spark, "transfer", [make_message(amount=value, id=7, status="SUCCESS")]
    )
    row = parsed_df.select("reason", *bronze_columns(TABLES["transfer"])).first()
    assert (row.reason, row.id, row.amount, row.status) == (None, 7, None, "SUCCESS")


def test_delete_event_keeps_only_key_columns(spark):
    delete_message = make_message(
        op="d", id=1, device_fingerprint="f", device_model="m"
    )
    row = (
        make_envelopes(spark, "device", [delete_message])
        .select(*bronze_columns(TABLES["device"]))
        .first()
    )
    assert (row.id, row.device_fingerprint, row.device_model) == (1, "f", None)


def test_restart_does_not_ingest_messages_twice(lake, inbox, feed):
    inbox.send("branch", make_message(id=1), make_message(id=1), "broken")
    for writes_before_failure in (1, 2):
        with stopping_once_after(
            AppendTable, "write", writes_before_failure
        ), pytest.raises(StepsFailedError):
            land(lake, feed, ["branch"])
    inbox.send("branch", make_message(id=2))
    land(lake, feed, ["branch"])

    assert read_bronze_ids(lake, "branch") == [1, 1, 2]
    rejected_df = lake.rejected_messages("branch").read().select("reason", "msg_value")
    assert sorted_rows(rejected_df) == [("not_json", "broken")]


def test_failed_table_does_not_block_other_tables(lake, tmp_path):
    (tmp_path / "channel").mkdir()
    (tmp_path / "channel" / "a.json").write_text(make_message(id=1))
    with pytest.raises(StepsFailedError, match="branch: failed, channel: ok"):
        land(lake, TextFileFeed(str(tmp_path)), ["branch", "channel"], max_parallel=1)
    assert read_bronze_ids(lake, "channel") == [1]


def test_archive_is_scanned_once_for_all_tables(lake, inbox, feed):
    inbox.send("heartbeat", *["{}"] * 10)
    inbox.send_mixed(
        {name: [make_message(id=n) for n in range(100)] for name in TABLES}
    )
    with task_metrics(lake.spark) as tasks:
        land(lake, feed)
    # Each message is read from the archive and the inbox. A scan per table (12) would read more.
    assert 2 * 1200 <= sum(task.input_rows for task in tasks) < 3 * 1200
    assert read_bronze_ids(lake, "branch") == list(range(100))


def test_sources_and_failures_are_isolated_per_table(lake, inbox, feed):
    inbox.send_mixed(
        {name: [make_message(id=1)] for name in ("branch", "channel", "merchant")}
    )
    land(lake, feed, ["branch"])
    inbox.send_mixed(
        {name: [make_message(id=2)] for name in ("branch", "channel", "merchant")}
    )
    tables = ["channel", "merchant", "branch"]
    with stopping_once_after(AppendTable, "write"):
        with pytest.raises(
            StepsFailedError, match="channel: failed, merchant: ok, branch: ok"
        ):
            land(lake, feed, tables, max_parallel=1)
    land(lake, feed, ["channel"])
    assert [read_bronze_ids(lake, name) for name in tables] == [[1, 2]] * 3


def test_continuous_ingestion_picks_up_new_archive_files(lake, inbox, feed):
    tables = ["branch", "channel"]
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            land, lake, feed, tables, every=timedelta(milliseconds=200)
        )
        try:
            for batch_number in (1, 2):
                inbox.send_mixed(dict.fromkeys(tables, [make_message(id=batch_number)]))
                while (
                    len(list(Path(lake.path("bronze")).glob("*/*/_SUCCESS")))
                    < 2 * batch_number
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for stream in lake.spark.streams.active:
                stream.stop()
    assert [read_bronze_ids(lake, name) for name in tables] == [[1, 2]] * 2


def test_text_file_feed_has_no_offset_gaps(lake, tmp_path):
    (tmp_path / "branch").mkdir()
    (tmp_path / "branch" / "a.json").write_text(
        "\n".join(make_message(id=n) for n in range(2000))
    )
    land(lake, TextFileFeed(str(tmp_path)), ["branch"])
    health = (
        cdc_feed_health(lake.spark, lake.root).filter("table_name = 'branch'").first()
    )
    assert (health.message_count, health.missing_offsets) == (2000, 0)


def test_continuous_ingestion_reads_only_new_files_in_bounded_batches(lake, tmp_path):
    (tmp_path / "branch").mkdir()
    for branch_ids in ([1, 2], [3]):
        for branch_id in branch_ids:
            Path(tmp_path, "branch", f"{branch_id}.json").write_text(
                make_message(id=branch_id)
            )
        file_feed = TextFileFeed(str(tmp_path), max_batch_files=1)
        land(
            lake,
            file_feed,
            ["branch"],
            every=timedelta(milliseconds=20),
            until_idle=True,
        )
    assert read_bronze_ids(lake, "branch") == [1, 2, 3]
    assert (
        sorted_rows(lake.loads("bronze", "branch").read().select("rows_read"))
        == [(1,)] * 3
    )


def test_stream_builds_parsing_plan_once_for_all_batches(lake, tmp_path):
    (tmp_path / "branch").mkdir()
    for branch_id in range(3):
        Path(tmp_path, "branch", f"{branch_id}.json").write_text(
            make_message(id=branch_id)
        )
    with patch(
        "ledgerlake.streaming.bronze.open_envelopes", wraps=open_envelopes
    ) as parse_spy:
        land(lake, TextFileFeed(str(tmp_path), max_batch_files=1), ["branch"])
    assert parse_spy.call_count == 1
    assert read_bronze_ids(lake, "branch") == [0, 1, 2]


def test_bronze_and_quarantine_are_written_concurrently(lake, inbox, feed):
    inbox.send("branch", make_message(id=1), make_message(id="one"))
    original_write = AppendTable.write
    barrier = Barrier(2, timeout=20)

    def write_after_barrier(*args, **kwargs):
        barrier.wait()
        original_write(*args, **kwargs)

    with patch.object(AppendTable, "write", write_after_barrier):
        land(lake, feed, ["branch"])
    assert read_bronze_ids(lake, "branch") == [1]
    assert sorted_rows(lake.rejected_messages("branch").read().select("reason")) == [
        ("no_key",)
    ]


@pytest.mark.parametrize("output", ["bronze", "rejected_messages"])
def test_batch_is_replayed_if_either_write_fails(lake, inbox, feed, output):
    inbox.send("branch", make_message(id=1), make_message(id="one"))
    original_write = AppendTable.write
    failing_path = getattr(lake, output)("branch").path

    def write_or_fail(table, *args, **kwargs):
        if table.path == failing_path:
            raise OSError(f"cannot write {table.path}")
        original_write(table, *args, **kwargs)

    with patch.object(AppendTable, "write", write_or_fail), pytest.raises(
        StepsFailedError
    ):
        land(lake, feed, ["branch"])
    committed_files = list(Path(lake.path("bronze")).glob("*/*/part-*"))
    land(lake, feed, ["branch"])

    assert all(file.exists() for file in committed_files)
    assert read_bronze_ids(lake, "branch") == [1]
    assert sorted_rows(lake.rejected_messages("branch").read().select("reason")) == [
        ("no_key",)
    ]
    assert sorted_rows(lake.loads("bronze", "branch").read().drop("load")) == [(2, 1)]


def test_single_partition_kafka_batch_is_parsed_by_multiple_tasks(
    spark, lake, tmp_path
):
    records_df = spark.range(5000, numPartitions=1).selectExpr(
        "'branch' AS topic",
        "0 AS partition",
        "id AS offset",
        f"binary('{make_message(id=1)}') AS value",
    )
    records_df.write.parquet(topic_dir := str(tmp_path / "topic"))
    stream_df = spark.readStream.schema(records_df.schema).parquet(topic_dir)
    with patch.object(DataStreamReader, "load", return_value=stream_df), task_metrics(
        spark
    ) as tasks:
        land(lake, KafkaFeed("broker.example:9092"), ["branch"])

    shuffled_rows_per_task = [task.shuffled_rows for task in tasks]
    assert sum(shuffled_rows_per_task) == 5000 and max(shuffled_rows_per_task) < 2000
    offsets = sorted(row.cdc_offset for row in lake.bronze("branch").read().collect())
    assert offsets == list(range(5000))
    assert len(list(Path(lake.path("bronze")).glob("*/*/part-*"))) == 1


def test_checkpoint_manager_is_overridden_temporarily_and_only_if_unset(
    spark, tmp_path
):
    with quick_checkpoints(spark, str(tmp_path)):
        with quick_checkpoints(spark, str(tmp_path)):
            pass
        assert spark.conf.get(CHECKPOINT_MANAGER_KEY).endswith(
            "FileSystemBasedCheckpointFileManager"
        )
    assert spark.conf.get(CHECKPOINT_MANAGER_KEY, None) is None


def test_kafka_topics_are_read_from_earliest_offset_in_bounded_batches(spark):
    assert KafkaFeed("broker.example:9092", "core.").options("person") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "core.person",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5000",
    }


def test_offsets_do_not_collide_across_kafka_partitions(spark):
    value = make_message(id=1, city="Huế").encode()
    branch_table = TABLES["branch"]
    records = [
        ("branch", *position, value) for position in [(0, 4), (0, 5), (1, 4), (1, 7)]
    ]
    schema = "topic string, partition int, offset long, value binary"
    messages_df = KafkaFeed.as_messages(spark.createDataFrame(records, schema))
    log_df = open_envelopes(messages_df, branch_table).select(
        *bronze_columns(branch_table)
    )

    assert messages_df.schema == MESSAGE_SCHEMA
    health = check_log_health({"branch": log_df}, partitioned=True).first()
    assert (health.message_count, health.missing_offsets) == (4, 2)


def test_message_overrides_exported_row_with_same_timestamp_and_offset(
    lake, inbox, feed
):
    inbox.deliver("merchant", [make_change(0, "2025-07-01", id=1, name="exported")])
    inbox.send("merchant", make_message("2025-07-01", id=1, name="sent"))
    land(lake.starting_from(inbox.folder), feed, ["merchant"])
    load_silver(lake, ["merchant"], RUN_DATE)
    assert lake.silver("merchant").read().first().name == "Sent"


def test_changing_initial_export_raises(lake, inbox):
    with pytest.raises(ValueError, match="already starts from"):
        lake.starting_from(inbox.folder).starting_from(f"{inbox.folder}-other")


def test_schema_evolution_prefers_most_frequent_fields_at_column_limit(
    lake, inbox, feed, monkeypatch
):
    monkeypatch.setattr(evolution, "MAX_ADDED_COLUMNS", 1)
    inbox.send(
        "branch", make_message(id=1, floor=2, area=1.5), make_message(id=2, floor=3)
    )
    land(lake, feed, ["branch"], evolve=True)
    bronze_df = (
        lake.bronze("branch").read().select("id", "floor__bigint", "surplus__json")
    )
    assert sorted_rows(bronze_df) == [
        (1, 2, json.dumps({"area": 1.5}, separators=",:")),
        (2, 3, None),
    ]


def test_sample_migration_message_counts_reconcile(lake, sample_export):
    tables = ["merchant", "transfer"]
    migration_feed = ParquetArchiveFeed(f"{sample_export}/cdc_migration.parquet")
    land(lake, migration_feed, tables, evolve=True)
    for name in tables:
        source_count = (
            migration_feed.read(lake.spark, name)
            .filter("msg_value IS NOT NULL")
            .count()
        )
        rejected_count = lake.rejected_messages(name).read().count()
        assert lake.bronze(name).read().count() == source_count - rejected_count
        assert 0 < len(lake.added_columns(name).read()) < 20


def test_fields_differing_in_case_or_punctuation_get_distinct_columns():
    fields = ["fee", "Fee", "fee!", "fee?"]
    assert len({AddedColumn(field, "double").name.lower() for field in fields}) == len(
        fields
    )


def test_schema_changes_are_reported(spark, inbox):
    inbox.deliver("branch", [make_change(0, "2025-01-01", id=1, city="x")])
    inbox.send("branch", make_message(id=2, open_date="soon", region="north"))
    report_df = bronze_schema_evolution(spark, inbox.folder).filter(
        "table_name = 'branch'"
    )
    assert sorted_rows(
        report_df.select("column_name", "data_type", "change", "current_values")
    ) == [
        ("branch_name", "string", "kept", 0),
        ("city", "string", "kept", 1),
        ("id", "bigint", "kept", 2),
        ("open_date", "string", "retyped", 1),
        ("region", "string", "added", 1),
    ]
