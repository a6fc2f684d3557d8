"""Compare Spark results with DuckDB results or expected rows, ignoring row order."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daybook.sources.tables import TABLE_SCHEMAS, table_path

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "array<string>": "VARCHAR[]",
    "array<struct<open:double,high:double,low:double,close:double,volume:bigint>>": (
        'STRUCT(open DOUBLE, high DOUBLE, low DOUBLE, "close" DOUBLE, volume BIGINT)[]'
    ),
}


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return _normalize_and_sort((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the query's column names, types and rows. Return the row count."""
    expected = connect_duckdb(data_dir).sql(sql)
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _normalize_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    def normalize(value):
        if isinstance(value, list):
            return list(map(normalize, value))
        if isinstance(value, dict | tuple):
            return tuple(value.values() if isinstance(value, dict) else value)
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize, row)) for row in rows), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
