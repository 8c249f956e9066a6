"""Reference queries in plain DuckDB SQL that define the expected output of jobs and reports.

The queries read the tables of an export as views. They are written for clarity rather than
scale, and share no logic with the Spark code they test. Each may select from other queries, from
those in `sql/views`, and from these views of every source table:

    landed_<table>    the backlog messages that pass ingestion validation
    cleaned_<table>   every row of the log after cleaning, with the original row in `raw`
    changes_<table>   one cleaned change per key and timestamp, with effective_time and end_time
    versions_<table>  the changes that are not deletes
    latest_<table>    the latest change per key
    current_<table>   the latest changes that are not deletes
"""

import re
from datetime import date
from importlib.resources import files
from importlib.resources.abc import Traversable

from ledgerlake.defaults import DAILY_RUN_DATE, REPORTING_DATE
from ledgerlake.sources.export import EXPORTED_TABLES
from ledgerlake.tables import DATE, TABLES, TIMESTAMP, SourceTable

_SQL_DIR = files("ledgerlake.plans") / "sql"

# These jobs ingest the message backlog in addition to the exported logs.
_PLANS_WITH_BACKLOG = ("daily_etl_run", "merge_scd1_backlog", "merge_scd2_backlog")

TITLE_CASE_SQL = (
    r"array_to_string(list_transform(string_split(lower(trim(\1, ' ')), ' '),"
    r" lambda word: upper(word[1:1]) || word[2:]), ' ')"
)

JSON_TYPES_SQL = {
    "int": "'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
    "string": "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY'",
}

CLEANING_SQL = {
    "person": """
        title_case(name) AS name,
        CASE WHEN upper(trim(gender, ' ')) IN ('M', 'MALE') THEN 'Male'
             WHEN upper(trim(gender, ' ')) IN ('F', 'FEMALE') THEN 'Female'
             ELSE 'Unknown' END AS gender,
        CASE WHEN year(birthday) BETWEEN 1920 AND year(:run_date) THEN birthday END AS birthday,
        coalesce(title_case(country), 'Unknown') AS country,
        coalesce(title_case(city), 'Unknown') AS city""",
    "account": """
        CASE WHEN account_type ILIKE '%check%' OR account_type ILIKE '%chk%' THEN 'CHECKING'
             WHEN account_type ILIKE '%sav%' THEN 'SAVING'
             WHEN account_type ILIKE '%vip%' OR account_type ILIKE '%v.i.p%' THEN 'VIP'
             WHEN account_type ILIKE '%business%' OR account_type ILIKE '%bussiness%'
             THEN 'BUSINESS' ELSE 'UNKNOWN' END AS account_type,
        abs(balance) AS balance,
        nullif(regexp_extract(regexp_replace(phone_number, '[^0-9]', '', 'g'), '^.{9,12}$'), '')
            AS phone_number,
        coalesce(lower(trim(email, ' ')), 'no-email@bank.example') AS email""",
    "loan_account": "abs(amount) AS amount, abs(remaining_balance) AS remaining_balance",
    "device": """
        title_case(device_model) AS device_model,
        regexp_replace(os_version, '["{}]', '', 'g') AS os_version""",
    "branch": """
        title_case(branch_name) AS branch_name,
        title_case(city) AS city,
        CASE WHEN year(open_date) BETWEEN 1920 AND year(:run_date) THEN open_date END
            AS open_date""",
    "currency": "trim(code, ' ') AS code, title_case(name) AS name",
    "channel": "trim(channel_code, ' ') AS channel_code, trim(description, ' ') AS description",
    "merchant": "title_case(name) AS name, trim(category, ' ') AS category",
    "transfer": "abs(amount) AS amount",
    "loan_payment": "abs(amount) AS amount",
    "exchange_rate": "abs(rate) AS rate",
    "sign_in": "status AS status",
}

CHANGES_SQL = """
    SELECT *, lead(effective_time) OVER (PARTITION BY {key} ORDER BY effective_time) AS end_time
    FROM (
        SELECT * EXCLUDE (raw), epoch_ms(cdc_timestamp) AS effective_time,
               cdc_operation IS NOT DISTINCT FROM 'd' AS is_deleted
        FROM cleaned_{name}
        WHERE {key} IS NOT NULL AND try(epoch_ms(cdc_timestamp)) IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}, cdc_timestamp ORDER BY cdc_offset DESC, is_message DESC) = 1
    )"""


def names() -> list[str]:
    """Return the names of the jobs and reports that have a reference query."""
    return sorted(_read_sql_files(_SQL_DIR))


def get_statement(name: str) -> str:
    """Return the complete reference query for a job or report."""
    run_date = DAILY_RUN_DATE if name == "daily_etl_run" else REPORTING_DATE
    return prepend_views(
        _read_sql_files(_SQL_DIR)[name],
        run_date,
        with_backlog=name in _PLANS_WITH_BACKLOG,
    )


def prepend_views(
    query: str, run_date: date = REPORTING_DATE, with_backlog: bool = False
) -> str:
    """Return `query` with the views it depends on prepended as CTEs."""
    views = _read_sql_files(_SQL_DIR) | _read_sql_files(_SQL_DIR / "views")
    for table in TABLES.values():
        views |= _build_table_views(table, with_backlog)
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                add_dependencies(views[name])
                ctes[name] = f"{name} AS ({views[name]})"

    add_dependencies(query)
    sql = f"WITH {', '.join(ctes.values())}\nSELECT * FROM ({query})" if ctes else query
    sql = re.sub(r"title_case\(([\w.]+)\)", TITLE_CASE_SQL, sql)
    return sql.replace(":run_date", f"DATE '{run_date}'")


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {entry.name.removesuffix(".sql"): entry.read_text() for entry in sql_files}


def _build_table_views(table: SourceTable, with_backlog: bool) -> dict[str, str]:
    name = table.name

    def extract_column(column: str) -> str:
        sql_type = table.wire_columns[column].simpleString()
        condition = (
            "true" if column in (table.source_key, table.silver_key) else "op != 'd'"
        )
        return (
            f"CASE WHEN {condition} AND json_type(image, '$.{column}') IN ({JSON_TYPES_SQL[sql_type]})"
            f" THEN try_cast(image ->> '$.{column}' AS {sql_type}) END AS \"{column}\""
        )

    def decode_column(column: str) -> str:
        templates = {DATE: "DATE '1970-01-01' + {}", TIMESTAMP: "make_timestamp({})"}
        return (
            templates.get(table.columns[column], "{}").format(f'"{column}"')
            + f' AS "{column}"'
        )

    logs = (
        [f"SELECT *, false AS is_message FROM bronze_{name}"]
        if name in EXPORTED_TABLES
        else []
    )
    if with_backlog or not logs:
        logs.append(f"SELECT *, true AS is_message FROM landed_{name}")
    return {
        f"landed_{name}": (
            f"SELECT {', '.join(map(extract_column, table.columns))}, op AS cdc_operation,"
            " ts_ms AS cdc_timestamp, msg_offset AS cdc_offset"
            f" FROM screened_messages WHERE reason IS NULL AND table_name = '{name}'"
        ),
        f"cleaned_{name}": (
            f"SELECT * REPLACE ({CLEANING_SQL[name]}), raw FROM ("
            f"SELECT {', '.join(map(decode_column, table.columns))}, COLUMNS('^cdc_|is_message')"
            f" FROM ({' UNION ALL '.join(logs)})) raw"
        ),
        f"changes_{name}": CHANGES_SQL.format(name=name, key=table.silver_key),
        f"versions_{name}": (
            f"SELECT *, end_time IS NULL AS is_current FROM changes_{name} WHERE NOT is_deleted"
        ),
        f"latest_{name}": f"SELECT * FROM changes_{name} WHERE end_time IS NULL",
        f"current_{name}": f"SELECT * FROM latest_{name} WHERE NOT is_deleted",
    }
