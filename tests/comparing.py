"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from crewledger.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every source table registered as a view."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return conn


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` matches the query's columns, types and rows, ignoring row order. Return the row count."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql)
        expected_types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        expected_rows = expected.fetchall()
    assert_same_rows(collect_rows(df), expected_rows)
    return len(expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal. Floats are compared with a tolerance, other values exactly."""
    extra = sorted(
        (Counter(actual) - Counter(expected)).elements(), key=_non_float_sort_key
    )
    missing = sorted(
        (Counter(expected) - Counter(actual)).elements(), key=_non_float_sort_key
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra rows {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert all(map(_is_close, left, right)), f"found {left}, expected {right}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
