"""Analytics on raw CDC messages, covering details that bronze tables do not retain."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlake.functions.utc import utc_day
from ledgerlake.operators.cleansing import is_in_timestamp_range
from ledgerlake.sources.envelope import infer_json_type, raw_after_fields
from ledgerlake.tables import DOUBLE, TABLES, SourceTable


def extract_changed_fields(envelopes: DataFrame, table: SourceTable) -> DataFrame:
    """Compare the before and after images of valid updates, returning one row per changed column.

    `changed_at` is null if the event time is outside the supported timestamp range.
    """

    def to_string_expr(image: str, name: str) -> str:
        value = f"payload.{image}.`{name}`"
        if table.columns[name] == DOUBLE:
            return f"IF({value} IS NULL, NULL, format_string('%.2f', {value}))"
        return f"string({value})"

    diff_exprs = [
        f"""IF(payload.before.`{name}` <=> payload.after.`{name}`, NULL, named_struct(
            'column_name', '{name}',
            'old_value', {to_string_expr("before", name)},
            'new_value', {to_string_expr("after", name)}))""" for name in table.columns
    ]
    millis = F.col("payload.ts_ms")
    return (
        envelopes.filter(
            "reason IS NULL AND payload.op = 'u' AND payload.before IS NOT NULL"
        )
        .withColumn(
            "changed_at",
            F.when(is_in_timestamp_range(millis), F.timestamp_millis(millis)),
        )
        .selectExpr(
            "msg_offset",
            "payload.after.id AS record_id",
            "changed_at",
            f"inline(array_compact(array({', '.join(diff_exprs)})))",
        )
        .select(
            "msg_offset",
            "column_name",
            "record_id",
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def detect_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Report unknown, missing and mistyped fields in valid messages, per `table_name`."""
    valid_df = envelopes.filter("reason IS NULL AND payload.op != 'd'").withColumn(
        "sent", raw_after_fields()
    )
    numeric_columns = _columns_for_source_table(
        lambda table: [
            n
            for n, dtype in table.wire_columns.items()
            if isinstance(dtype, NumericType)
        ]
    )
    mistyped = F.filter(
        numeric_columns,
        lambda name: infer_json_type(F.try_element_at("sent", name)).isin(
            "string", "boolean"
        ),
    )
    # There are few distinct message schemas, so aggregate by schema before comparing fields.
    schema_counts = valid_df.groupBy(
        "table_name", F.map_keys("sent").alias("names"), mistyped.alias("mistyped")
    ).agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    expected_columns = _columns_for_source_table(lambda table: list(table.columns))
    return (
        schema_counts.withColumn("unknown", F.array_except("names", expected_columns))
        .withColumn("missing", F.array_except(expected_columns, "names"))
        .unpivot(
            ["table_name", "messages", "first_offset"],
            ["unknown", "missing", "mistyped"],
            "drift",
            "fields",
        )
        .withColumn("field_name", F.explode("fields"))
        .groupBy("table_name", "field_name", "drift")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
        )
    )


def compute_arrival_lags(envelopes: DataFrame, allowed_lag: timedelta) -> DataFrame:
    """Summarize the source-to-broker lag of valid messages by `table_name` and arrival date."""
    lag = F.expr("(double(unix_millis(msg_time)) - payload.ts_ms) / 1000")
    return (
        envelopes.filter("reason IS NULL")
        .groupBy("table_name", utc_day("msg_time").alias("arrival_date"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(lag > allowed_lag.total_seconds()).alias("late_messages"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def _columns_for_source_table(
    get_columns: Callable[[SourceTable], Sequence[str]],
) -> Column:
    """Return an array of the column names that `get_columns` gives for each row's `table_name`."""
    columns_by_table = {
        name: ", ".join(map(repr, get_columns(table))) for name, table in TABLES.items()
    }
    entries = ", ".join(
        f"'{name}', array({columns})" for name, columns in columns_by_table.items()
    )
    return F.expr(f"map({entries})[table_name]")
