"""Compare results as bags of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process database with a view of each table in ``data_dir``."""
    database = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        database.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return database


def rows_of(result: DataFrame | Iterable) -> list[tuple]:
    """The rows in an order that depends only on their values, with fractions compared last."""
    rows = result.collect() if isinstance(result, DataFrame) else result

    def order(row: tuple) -> tuple:
        fractions = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), fractions

    return sorted(map(tuple, rows), key=order)


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = rows_of(actual)
    expected = rows_of(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Compare columns, types and rows, and return the number of rows."""
    expected = duckdb_over(data_dir).sql(sql)
    columns = [(name, _DUCKDB_TYPES[kind]) for name, kind in result.dtypes]
    expected_columns = list(zip(expected.columns, map(str, expected.types)))
    assert columns == expected_columns, f"got {columns}, expected {expected_columns}"
    rows = expected.fetchall()
    assert_same_rows(result, rows)
    return len(rows)
