"""Erasing the personal data of deleted customers from all the history in the bronze logs."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.cleansing import is_delete, has_key_and_timestamp
from ledgerlake.operators.frames import union_with_label
from ledgerlake.operators.joins import lookup
from ledgerlake.operators.ranking import latest_per_key
from ledgerlake.steps import run_steps
from ledgerlake.tables import CHANGE_ORDER


@dataclass(frozen=True)
class PersonalData:
    """A table's personal `columns`, and those whose ids tell which `subject`s they are about."""

    columns: tuple[str, ...]
    subject: str
    references: tuple[str, ...] = ("id",)


PERSONAL_DATA = {
    "person": PersonalData(("name", "gender", "birthday", "country", "city"), "person"),
    "account": PersonalData(("nickname", "phone_number", "email"), "account"),
    "sign_in": PersonalData(
        ("ip_address", "location_city"), "account", ("account_id",)
    ),
    "transfer": PersonalData(
        ("comment",), "account", ("from_account_id", "to_account_id")
    ),
}


class ErasureFailed(RuntimeError):
    """An erased table has lost rows or still holds personal data."""


def erase_deleted_customers(logs: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the `logs` of `PERSONAL_DATA` anew in `folder`, and count each column's erased values.

    The ids of the erased persons and accounts go to the table `erased_ids` beside them. The logs
    are only read, so a stopped run is simply run again.
    """
    spark = logs["person"].sparkSession
    erased = erased_ids(logs["person"], logs["account"])
    erased.write.mode("overwrite").parquet(f"{folder}/erased_ids")
    erased = spark.read.schema(erased.schema).parquet(f"{folder}/erased_ids")
    stored = {name: logs[name].drop("cdc_priority") for name in PERSONAL_DATA}

    def written(name: str) -> DataFrame:
        return spark.read.schema(stored[name].schema).parquet(f"{folder}/{name}")

    def rewrite(name: str) -> None:
        log, data = stored[name], PERSONAL_DATA[name]
        blanked = {
            column: F.when(~F.col("_is_erased"), F.col(column))
            for column in data.columns
        }
        rows = (
            _with_erasure_flag(log, data, erased)
            .withColumns(blanked)
            .select(*log.columns)
        )
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        _check(name, _with_erasure_flag(written(name), data, erased), log.count())

    run_steps(spark, {name: partial(rewrite, name) for name in PERSONAL_DATA})
    return union_with_label(
        {
            name: _build_erasure_report(name, stored[name], written(name))
            for name in PERSONAL_DATA
        }
    )


def erased_ids(person_log: DataFrame, account_log: DataFrame) -> DataFrame:
    """The `subject` and `id` of deleted persons, and of the accounts that they were last to own."""
    order = [column for column in CHANGE_ORDER if column in person_log.columns]
    latest = latest_per_key(
        person_log.filter(has_key_and_timestamp("id")), ["id"], order
    )
    persons = latest.filter(is_delete()).select("id")
    changes = latest_per_key(
        account_log.filter(has_key_and_timestamp("id")), ["id", order[0]], order[1:]
    )
    owned = latest_per_key(changes.filter("owner_id IS NOT NULL"), ["id"], order)
    accounts = lookup(owned, persons.toDF("owner_id"), "owner_id", "left_semi").select(
        "id"
    )
    return union_with_label({"person": persons, "account": accounts}, "subject")


def _with_erasure_flag(
    rows: DataFrame, data: PersonalData, erased: DataFrame
) -> DataFrame:
    """`rows` with whether each `_is_erased`."""
    ids = erased.filter(F.col("subject") == data.subject).select("id", F.lit(True))
    flags = [f"_erased_{reference}" for reference in data.references]
    for reference, flag in zip(data.references, flags):
        rows = lookup(rows, ids.toDF(reference, flag), reference)
    return rows.withColumn("_is_erased", F.coalesce(*flags, F.lit(False)))


def _check(name: str, marked: DataFrame, expected_rows: int) -> None:
    has_value = " OR ".join(
        f"{column} IS NOT NULL" for column in PERSONAL_DATA[name].columns
    )
    rows, exposed = marked.selectExpr(
        "count(*)", f"count_if(_is_erased AND ({has_value}))"
    ).first()
    if exposed or rows != expected_rows:
        raise ErasureFailed(
            f"{name}: {rows} of {expected_rows} rows, {exposed} not erased"
        )


def _build_erasure_report(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    columns = PERSONAL_DATA[name].columns
    both = before.selectExpr(*columns, "false AS is_new").union(
        after.selectExpr(*columns, "true")
    )
    counts = [
        f"""named_struct(
            'column_name', '{column}',
            'row_count', count_if(is_new),
            'erased_values', count({column}) - 2 * count_if(is_new AND {column} IS NOT NULL),
            'remaining_values', count_if(is_new AND {column} IS NOT NULL))"""
        for column in columns
    ]
    return both.selectExpr(f"inline(array({', '.join(counts)}))")
