"""Helpers for comparing DataFrames with DuckDB query results."""

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_orders",
    "booked_orders",
    "export_files",
    "return_notices",
    "product_catalog",
    "customer_master",
    "audit_reports",
    "saved_filters",
    "reason_actions",
)


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(sql: str, data_dir: str) -> list[dict]:
    result = connect(data_dir).execute(sql)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match in any order. Doubles may differ by summation error, far less than a cent."""
    actual, expected = (
        as_dicts(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col])
        }
        assert not diffs, f"{diffs} in {row}"


def _sort_key(row: dict) -> tuple:
    values = [row[col] for col in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [value for value in values if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
