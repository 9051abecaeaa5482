"""Helpers for comparing a DataFrame with a DuckDB query result or with expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def collect_rows(frame: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert frame.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(frame, expected.fetchall())


def assert_rows_equal(frame: DataFrame, expected) -> None:
    """Assert that `frame` has exactly the expected rows, ignoring order and floating-point rounding."""
    actual = sorted(collect_rows(frame), key=_non_float_sort_key)
    expected = sorted(map(tuple, expected), key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _non_float_sort_key(row: tuple) -> str:
    float_mask = [
        isinstance(value[0] if isinstance(value, list) and value else value, float)
        for value in row
    ]
    return repr([value for value, is_float in zip(row, float_mask) if not is_float])


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return a == b or (len(a) == len(b) and all(map(_is_close, a, b)))
    return a == b
