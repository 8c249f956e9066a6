"""Parsing of CDC JSON envelopes: `{"payload": {"before": row, "after": row, "op", "ts_ms"}}`."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from ledgerlake.tables import BIGINT, STRING, SourceTable, schema_of

# Snapshot read, insert, update and delete.
OPERATIONS = ("r", "c", "u", "d")

DEAD_LETTER_SCHEMA = schema_of(
    topic=STRING, msg_offset=BIGINT, reason=STRING, msg_value=STRING
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def envelope_schema(table: SourceTable) -> StructType:
    row_type = schema_of(**table.wire_columns)
    return schema_of(
        payload=schema_of(before=row_type, after=row_type, op=STRING, ts_ms=BIGINT)
    )


def key_only_table(table: SourceTable) -> SourceTable:
    """Prune `table` to its source key, so messages are validated without parsing other columns."""
    return replace(table, columns={table.source_key: table.columns[table.source_key]})


def open_envelopes(messages: DataFrame, table: SourceTable) -> DataFrame:
    """Parse each message, adding a typed `payload` and a rejection `reason` (null if valid).

    The reason is the first match of "not_json", "no_payload", "bad_op", "no_time" and "no_key".
    A field that cannot be parsed as its type becomes null, and only causes a rejection if one of
    those checks needs it. Tombstones (null-valued messages sent after deletes) are dropped.
    """
    envelope = F.from_json("msg_value", envelope_schema(table), _STRICT_JSON)
    result = F.struct(
        envelope.alias("_envelope"), is_json_object("msg_value").alias("_is_object")
    )
    # Use a generator to parse only once; a projection would be inlined into every later filter.
    parsed = messages.filter("msg_value IS NOT NULL").select(
        "*", F.inline(F.array(result))
    )
    payload = F.col("_envelope.payload")
    reason = (
        F.when(~F.col("_is_object"), "not_json")
        .when(payload.isNull(), "no_payload")
        .when(~payload["op"].isin(*OPERATIONS).eqNullSafe(True), "bad_op")
        .when(payload["ts_ms"].isNull(), "no_time")
        .when(~_has_key(payload, table), "no_key")
    )
    return parsed.select(
        *messages.columns, payload.alias("payload"), reason.alias("reason")
    )


def is_json_object(column: str) -> Column:
    """Check whether a column holds exactly one complete JSON object, regardless of its fields.

    Spark's parser stops after the first value and ignores trailing content. To detect that, wrap
    the text in an array followed by a sentinel, which is the second element only if the text is a
    single value. The sentinel is a hash of the text, so the text cannot contain it.
    """
    sentinel = F.xxhash64(column)
    wrapped = F.concat(F.lit("["), column, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON)

    def is_expected_element(value: Column, index: Column) -> Column:
        is_sentinel = value["_seal"] == sentinel.cast("string")
        return F.when(index == 0, value.isNotNull()).otherwise(is_sentinel)

    return F.transform(parsed, is_expected_element).eqNullSafe(F.lit([True, True]))


def bronze_columns(table: SourceTable) -> list[Column]:
    """Return the bronze column expressions for a valid envelope. Deletes keep only their keys."""
    keys = (table.source_key, table.silver_key)

    def extract_column(name: str) -> str:
        if_deleted = f"payload.before.`{name}`" if name in keys else "NULL"
        return f"IF(payload.op = 'd', {if_deleted}, payload.after.`{name}`) AS `{name}`"

    columns = [
        *map(extract_column, table.columns),
        "payload.op AS cdc_operation",
        "payload.ts_ms AS cdc_timestamp",
        "msg_offset AS cdc_offset",
    ]
    return [F.expr(column) for column in columns]


def select_dead_letters(envelopes: DataFrame) -> DataFrame:
    """Return the rejected `envelopes`, each with its rejection reason and raw value."""
    return envelopes.filter("reason IS NOT NULL").select(*DEAD_LETTER_SCHEMA.names)


def raw_after_fields() -> Column:
    """Return a message's raw `after` image as a map of field names to variant values."""
    return F.expr(
        "try_variant_get(try_parse_json(msg_value), '$.payload.after', 'map<string, variant>')"
    )


def infer_json_type(value: Column) -> Column:
    """Infer the column type of a JSON value: bigint, double, boolean or string (null for null).

    Objects and arrays are stored as JSON strings.
    """
    # Match on the prefix because DECIMAL(p,s), OBJECT<...> and ARRAY<...> are parameterized.
    type_prefix = F.substring(F.schema_of_variant(value), 1, 3)
    types_by_prefix = F.expr(
        "map('BIG', 'bigint', 'DEC', 'double', 'DOU', 'double', 'BOO', 'boolean',"
        " 'STR', 'string', 'OBJ', 'string', 'ARR', 'string')"
    )
    return F.try_element_at(types_by_prefix, type_prefix)


def _has_key(payload: Column, table: SourceTable) -> Column:
    key = table.source_key
    is_delete = payload["op"] == "d"
    if table.columns[key] != STRING:
        row = F.when(is_delete, payload["before"]).otherwise(payload["after"])
        return row[key].isNotNull()
    # The typed parser coerces any JSON value to a string, so check the key's original JSON type.
    row = schema_of(**{key: VariantType()})
    images = F.from_json(
        "msg_value", schema_of(payload=schema_of(before=row, after=row))
    ).payload
    raw_key = F.when(is_delete, images["before"]).otherwise(images["after"])[key]
    return F.schema_of_variant(raw_key).eqNullSafe("STRING")
