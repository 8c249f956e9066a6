"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.sources.export import EXPORTED_TABLES


def connect_duckdb(export_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the exported tables registered as views."""
    connection = duckdb.connect()
    for name in ["cdc_messages", *(f"bronze_{table}" for table in EXPORTED_TABLES)]:
        path = Path(export_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
    return connection


def sorted_rows(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timezone-naive UTC timestamps."""
    columns = (column.to_pylist() for column in _to_arrow(result).columns)
    rows = [tuple(_strip_timezone(value) for value in row) for row in zip(*columns)]
    return sorted(rows, key=_sort_key)


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> pa.Table:
    if isinstance(result, pa.Table):
        return result
    return (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
