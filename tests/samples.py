"""Helpers for building small test exports. All rows and messages are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.defaults import TOPIC_PREFIX
from ledgerlake.sources.export import EXPORTED_TABLES
from ledgerlake.tables import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TABLES,
    TIMESTAMP,
)

MESSAGE_COLUMNS = pa.schema(
    {
        "msg_offset": pa.int64(),
        "topic": pa.string(),
        "msg_time": pa.timestamp("us", "UTC"),
        "msg_value": pa.string(),
    }
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_micros(text: str) -> int:
    return (utc(text) - utc("1970-01-01")) // timedelta(microseconds=1)


def days(text: str) -> int:
    return (utc(text) - utc("1970-01-01")).days


def make_change(
    offset: int, change_time: str | None, op: str = "u", **values: object
) -> dict:
    """Build a bronze row with CDC metadata columns."""
    timestamp_ms = change_time and epoch_micros(change_time) // 1000
    return {
        **values,
        "cdc_operation": op,
        "cdc_timestamp": timestamp_ms,
        "cdc_offset": offset,
    }


def make_message(change_time: str = "2025-07-01", op: str = "c", **row: object) -> str:
    """Build the JSON envelope for a CDC event."""
    image_field = "before" if op == "d" else "after"
    return json.dumps(
        {
            "payload": {
                image_field: row,
                "op": op,
                "ts_ms": epoch_micros(change_time) // 1000,
            }
        }
    )


class ExportBuilder:
    """Build an initially empty export, appending one Parquet file per batch."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._files, self._offsets = count(), count()
        for table_name in EXPORTED_TABLES:
            self.deliver(table_name, [])
        self.send("currency")

    def deliver(self, table_name: str, rows: Iterable[dict]) -> None:
        self._write(
            f"bronze_{table_name}",
            rows,
            to_arrow_schema(TABLES[table_name].bronze_schema),
        )

    def send(self, table_name: str, *messages: str | None) -> None:
        self.send_mixed({table_name: messages})

    def send_mixed(self, messages_by_table: Mapping[str, Iterable[str | None]]) -> None:
        """Write CDC messages for multiple tables to a single file."""
        common_fields = {"msg_time": utc("2025-07-01 00:00:30")}
        rows = [
            dict(
                common_fields,
                topic=TOPIC_PREFIX + table_name,
                msg_offset=next(self._offsets),
                msg_value=message,
            )
            for table_name, messages in messages_by_table.items()
            for message in messages
        ]
        self._write("cdc_messages", rows, MESSAGE_COLUMNS)

    def _write(self, table_name: str, rows: Iterable[dict], schema: pa.Schema) -> None:
        folder = Path(self.folder, f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), schema)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(table, folder / "_unfinished")
        (folder / "_unfinished").rename(folder / f"{next(self._files)}.parquet")


def list_data_files(folder: str) -> set[Path]:
    """List Parquet files under `folder`. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(folder).rglob("*.parquet"))


# Low-cardinality columns produce many ties, duplicates and coincidental matches. Timestamps are
# spaced at fixed intervals around two midnights to exercise day, month and window boundaries.
_EVENT_TIMES = [
    epoch_micros(midnight) + step * 900_000_000 + offset_micros
    for midnight in ("2025-05-01", "2025-06-30")
    for step in range(-6, 7)
    for offset_micros in (0, 0, 1)
]
_CHANGE_TIMES = [event_time // 1000 for event_time in _EVENT_TIMES] + [
    epoch_micros("2025-03-15") // 1000
] * 20
_CITIES = ["da nang", " DA NANG ", "Huế", "ềa\tb", "", "unknown"]
_CURRENCIES = ["VND", "VND", "USD", "EUR", "usd"]
_VALUES_BY_TYPE = {
    BIGINT: range(1, 8),
    BOOLEAN: [True, False, False],
    DATE: [
        days(day) for day in ("1919-12-31", "1965-06-01", "2000-12-31", "2026-01-01")
    ],
    DOUBLE: [0.0, -12.5, 40.25, 2_000.0, 60_000_000.0, 3e9],
    INT: [0, 3, 12],
    STRING: ["", " mixed CASE ", "élan vital", '{"quoted"}'],
    TIMESTAMP: _EVENT_TIMES,
}
_VALUES_BY_COLUMN = {
    "account_type": ["chk", "V.I.P", "vip saver", "bussiness", "other"],
    "channel_code": ["MOBILE", " ONLINE ", "ATM"],
    "city": _CITIES,
    "code": ["VND", " USD ", "XXX"],
    "currency_code": _CURRENCIES,
    "device_fingerprint": list("abcdefghA"),
    "effective_date": [days(day) for day in ("2025-04-27", "2025-04-30", "2025-06-30")],
    "from_currency": _CURRENCIES,
    "gender": ["m", " Female ", "x"],
    "location_city": _CITIES,
    "phone_number": ["(000) 111-2222", "123"],
    "status": ["SUCCESS", "SUCCESS", "SUCCESS", "FAILED", "success"],
    "to_currency": ["VND", "VND", "USD"],
}
_LOAN_STATUSES = ["ACTIVE", "CLOSED", "DEFAULT", "default"]
_KEY_COUNTS = {"transfer": 250, "sign_in": 400, "loan_payment": 20, "exchange_rate": 30}


def generate_dirty_rows(table_name: str, rng: random.Random) -> list[dict]:
    """Generate out-of-order bronze rows with nulls, duplicates, ties, deletes and orphaned keys."""
    n_keys = _KEY_COUNTS.get(table_name, 7)
    values_by_column = {**_VALUES_BY_COLUMN, "id": range(n_keys)}
    if table_name == "loan_account":
        values_by_column["status"] = _LOAN_STATUSES

    def sample_or_null(values: Iterable) -> object:
        return None if rng.random() < 0.07 else rng.choice(list(values))

    def generate_row(offset: int) -> dict:
        operation = sample_or_null("rccccuuuud")
        values = {
            column: sample_or_null(
                values_by_column.get(column, _VALUES_BY_TYPE[data_type])
            )
            for column, data_type in TABLES[table_name].columns.items()
            if operation != "d" or column in ("id", "code", "device_fingerprint")
        }
        timestamp_ms = sample_or_null(_CHANGE_TIMES)
        return values | {
            "cdc_operation": operation,
            "cdc_timestamp": timestamp_ms,
            "cdc_offset": offset,
        }

    rows = [
        generate_row(offset)
        for offset in rng.sample(range(3 * n_keys + 60), 2 * n_keys + 40)
    ]
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def fill_with_dirty_rows(builder: ExportBuilder, seed: int) -> None:
    rng = random.Random(seed)
    for table_name in EXPORTED_TABLES:
        builder.deliver(table_name, generate_dirty_rows(table_name, rng))
    for table_name in TABLES:
        rows = generate_dirty_rows(table_name, rng)[:30]
        builder.send(
            table_name,
            *[_generate_dirty_message(row, rng.choice(rows), rng) for row in rows],
        )


def _generate_dirty_message(
    row: dict, before_row: dict, rng: random.Random
) -> str | None:
    def make_row_image(values: dict) -> dict:
        schema_drift = rng.choice(
            [{}, {}, {}, {"extra": None}, {"amount": "n/a"}, {"id": "x"}]
        )
        return {
            column: value for column, value in values.items() if "cdc_" not in column
        } | schema_drift

    operation = row["cdc_operation"]
    before, after = (
        (make_row_image(row), None)
        if operation == "d"
        else (make_row_image(before_row), make_row_image(row))
    )
    payload = {
        "before": before,
        "after": after,
        "op": operation,
        "ts_ms": row["cdc_timestamp"],
    }
    text = json.dumps({"payload": payload}, indent=rng.choice([None, 1]))
    # Deliberately corrupt some of the messages.
    return rng.choice(
        [text] * 20 + [text[:-3], text + "}", "[]", '{"payload": 1}', "", None]
    )
