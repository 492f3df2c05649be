"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str | Path):
    """Open an in-memory DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match, in any row order and with float tolerance."""
    expected = connect(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(dtype, dtype.lower()) for dtype in map(str, expected.types)
    ]
    expected_dtypes = list(zip(expected.columns, types))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(map(_values_match, got, wanted)), f"{tuple(got)} != {tuple(wanted)}"


def _row_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
