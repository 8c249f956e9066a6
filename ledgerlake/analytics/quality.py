"""Data quality checks for the constraints that the bank's source system should enforce."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.measures import sum_or_zero
from ledgerlake.operators.cleansing import (
    get_cleaning_rules,
    decode_column,
    has_key_and_timestamp,
)
from ledgerlake.operators.frames import (
    filter_not_null,
    union_with_label,
    fill_missing_counts,
)
from ledgerlake.operators.profiling import duplicate_profile, find_rule_violations
from ledgerlake.operators.sequences import SlicedWindow, running_max, running_sum
from ledgerlake.tables import (
    CURRENCY_COLUMNS,
    FIRST_HASHED_OFFSET,
    FOREIGN_KEYS,
    OFFSET_BITS,
    TABLES,
    SourceTable,
)

LOAN_RULES = {
    "remaining_over_amount": "remaining_balance > amount",
    "closed_with_balance": "status = 'CLOSED' AND remaining_balance > 0",
    "start_after_end": "start_date > end_date",
}
TRANSFER_RULES = {
    "no_payee": "to_account_id IS NULL AND merchant_id IS NULL",
    "two_payees": "to_account_id IS NOT NULL AND merchant_id IS NOT NULL",
    "pays_itself": "from_account_id = to_account_id",
    "no_amount": "amount IS NULL OR amount = 0",
    "booked_beforehand": "create_time < txn_time",
}

_OFFSETS_PER_SLICE = 100_000


def count_log_duplicates(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with duplicate content per bronze log, and those that also share an offset."""
    content_duplicates = union_with_label(
        {name: duplicate_profile(log.drop("cdc_offset")) for name, log in logs.items()}
    )
    # Offsets are nearly consecutive, so pack them into 64-bit bitmaps to reduce shuffle size.
    offset_duplicates = (
        union_with_label({name: log.select("cdc_offset") for name, log in logs.items()})
        .groupBy("table_name", F.shiftright("cdc_offset", 6))
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("bit_or(1L << int(cdc_offset & 63)) AS offsets"),
        )
        .groupBy("table_name")
        .agg(F.expr("sum(rows - bit_count(offsets)) AS relanded_rows"))
    )
    return content_duplicates.join(offset_duplicates, "table_name", "left").fillna(
        0, ["relanded_rows"]
    )


def check_log_health(
    logs: Mapping[str, DataFrame], partitioned: bool = False
) -> DataFrame:
    """Count offset gaps, invalid and out-of-order rows, and ids with no create event per log.

    For bronze logs ingested from `partitioned` topics, offsets are checked per partition. Gaps
    cannot be detected among rows with hashed offsets.
    """
    columns = (
        "cdc_offset",
        "id",
        "cdc_timestamp",
        "int(cdc_operation IN ('r', 'c')) AS creates",
    )
    messages = union_with_label(
        {name: log.selectExpr(*columns) for name, log in logs.items()}
    ).distinct()
    # Group invalid rows under a null id so that the logs are scanned only once.
    messages = messages.withColumn(
        "id", F.when(has_key_and_timestamp("id"), F.col("id"))
    )
    arrival_window = SlicedWindow(
        ["id", "table_name"],
        ["cdc_offset"],
        F.floor(F.col("cdc_offset") / _OFFSETS_PER_SLICE),
    )
    running_stats = arrival_window.running(
        messages,
        newest=running_max("cdc_timestamp"),
        seen=running_sum(F.lit(1)),
        creations=running_sum("creates"),
    )

    def count_valid_rows(condition: str) -> Column:
        return F.count_if(F.col("id").isNotNull() & F.expr(condition))

    id_count = count_valid_rows("seen = 1")
    created_id_count = count_valid_rows("creates = 1 AND creations = 1")
    offset = F.col("cdc_offset")
    partition = F.lit("all")
    if partitioned:
        offset = F.when(offset < FIRST_HASHED_OFFSET, offset)
        partition = F.shiftright(offset, OFFSET_BITS)
    health = running_stats.groupBy("table_name", partition.alias("partition")).agg(
        F.count("*").alias("message_count"),
        (F.max(offset) - F.min(offset) + 1 - F.count("*")).alias("missing_offsets"),
        F.count_if(F.col("id").isNull()).alias("unusable_rows"),
        count_valid_rows("cdc_timestamp < newest").alias("out_of_order_rows"),
        (id_count - created_id_count).alias("headless_ids"),
    )
    return fill_missing_counts(
        health.drop("partition"), ["table_name"], [(name,) for name in logs]
    )


def measure_cleaning_impact(
    log: DataFrame, table: SourceTable, run_date: date
) -> DataFrame:
    """Count the values that each column's cleaning rule would keep, change, null out and fill."""
    rules = get_cleaning_rules(table, run_date)
    comparison_df = log.select(
        *[
            F.struct(raw.alias("raw"), rules[name](raw).alias("clean")).alias(name)
            for name, raw in ((name, decode_column(table, name)) for name in rules)
        ]
    )
    count_exprs = [
        f"""named_struct(
            'column_name', '{name}',
            'kept_rows', count_if({name}.raw <=> {name}.clean),
            'changed_rows', count_if({name}.raw != {name}.clean),
            'nulled_rows', count_if({name}.raw IS NOT NULL AND {name}.clean IS NULL),
            'filled_rows', count_if({name}.raw IS NULL AND {name}.clean IS NOT NULL))"""
        for name in rules
    ]
    return comparison_df.selectExpr(f"inline(array({', '.join(count_exprs)}))")


def find_loan_rule_violations(loan_log: DataFrame) -> DataFrame:
    """Check raw bronze loan values against `LOAN_RULES` and return one row per violation."""
    dates = {
        name: decode_column(TABLES["loan_account"], name)
        for name in ("start_date", "end_date")
    }
    output_columns = ("loan_id", "status", "amount", "remaining_balance", *dates)
    return (
        find_rule_violations(loan_log.withColumnRenamed("id", "loan_id"), LOAN_RULES)
        .withColumns(dates)
        .select("cdc_offset", "rule_name", *output_columns)
        .distinct()
    )


def find_transfer_rule_violations(transfers: DataFrame) -> DataFrame:
    """Check transfers against `TRANSFER_RULES` and return one row per violation."""
    return find_rule_violations(transfers, TRANSFER_RULES).selectExpr(
        "id AS transfer_id",
        "rule_name",
        "status",
        "txn_time",
        "from_account_id",
        "amount",
    )


def count_orphaned_rows(read_current: Callable[[str], DataFrame]) -> DataFrame:
    """Count the current rows that have no matching current parent row, per foreign key.

    Each table is scanned once for all of its keys, and values are aggregated before the join.
    """

    def unpivot_foreign_keys(child: str) -> DataFrame:
        keys = FOREIGN_KEYS[child]
        stack_args = ", ".join(
            f"'{column}', '{parent}', {column}" for column, parent in keys.items()
        )
        stack_expr = f"stack({len(keys)}, {stack_args}) AS (child_column, parent, id)"
        return filter_not_null(read_current(child).selectExpr(stack_expr), "id")

    parents = sorted(
        {parent for keys in FOREIGN_KEYS.values() for parent in keys.values()}
    )
    parent_ids = union_with_label(
        {parent: read_current(parent).select("id") for parent in parents}, "parent"
    ).distinct()
    is_orphan = F.col("is_known").isNull()
    orphan_counts = (
        union_with_label(
            {child: unpivot_foreign_keys(child) for child in FOREIGN_KEYS},
            "child_table",
        )
        .groupBy("child_table", "child_column", "parent", "id")
        .count()
        .join(parent_ids.withColumn("is_known", F.lit(True)), ["id", "parent"], "left")
        .groupBy("child_table", "child_column")
        .agg(
            F.sum("count").alias("checked_rows"),
            sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    checked_keys = [
        (child, column) for child, keys in FOREIGN_KEYS.items() for column in keys
    ]
    return fill_missing_counts(
        orphan_counts, ["child_table", "child_column"], checked_keys
    )


def find_unknown_currencies(read_current: Callable[[str], DataFrame]) -> DataFrame:
    """Return the codes missing from the current currency table, with row counts per column."""
    codes_by_table = {
        name: read_current(name).unpivot([], list(columns), "column_name", "code")
        for name, columns in CURRENCY_COLUMNS.items()
    }
    return (
        filter_not_null(union_with_label(codes_by_table), "code")
        .groupBy("table_name", "column_name", "code")
        .agg(F.count("*").alias("row_count"))
        .join(read_current("currency"), "code", "left_anti")
        .select("table_name", "column_name", "code", "row_count")
    )


def find_duplicate_keys(
    raw_df: DataFrame, table: SourceTable, key: Sequence[str]
) -> DataFrame:
    """Return the values of a natural `key` that occur more than once in a table's raw rows."""
    key_string = F.concat_ws("|", *[decode_column(table, name) for name in key])
    return (
        filter_not_null(raw_df, *key)
        .groupBy(*key)
        .agg(F.count("*"), F.min("id"), F.max("id"))
        .toDF(*key, "id_count", "min_id", "max_id")
        .filter("id_count > 1")
        .select(key_string.alias("key_value"), "id_count", "min_id", "max_id")
    )


def summarize_silver_table(
    df: DataFrame, table: SourceTable, preview_size: int = 5
) -> DataFrame:
    """Return one row with a silver table's row, key and current-row counts and smallest keys."""
    is_current = F.col("is_current") if table.keeps_history else ~F.col("is_deleted")
    per_key = df.groupBy(F.col(table.silver_key).alias("key")).agg(
        F.count("*").alias("rows"), F.count_if(is_current).alias("live")
    )
    smallest_keys = per_key.select("key").orderBy("key").limit(preview_size)
    sorted_keys = F.sort_array(F.collect_list("key")).cast("array<string>")
    return (
        per_key.drop("key")
        .unionByName(smallest_keys, allowMissingColumns=True)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.count("rows").alias("key_count"),
            sum_or_zero("live").alias("current_rows"),
            F.array_join(sorted_keys, ",").alias("first_keys"),
        )
    )


def count_history_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return one row counting an SCD Type 2 table's versions and validity period violations.

    A version must end after it starts, end no later than the next one starts, and be current if
    and only if it has no end time. Two current rows for the same key count as an overlap.
    """
    window = SlicedWindow.over_time([key], ["effective_time"])
    overlaps_next = "coalesce(end_time > next.effective_time, next IS NOT NULL)"
    return window.lead(versions, "next", ["effective_time"]).selectExpr(
        "count(*) AS version_count",
        "count_if(end_time <= effective_time) AS empty_periods",
        f"count_if({overlaps_next}) AS overlapping_periods",
        "count_if(is_current IS DISTINCT FROM (end_time IS NULL)) AS wrong_flags",
    )
