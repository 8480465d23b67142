"""Helpers for order-insensitive result comparison and running the plain SQL queries in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from taskloom.plain_sql import load_plain_sql
from taskloom.sources.inputs import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = [
            str(file) for file in (path, *path.glob("*.parquet")) if file.is_file()
        ]
        if files:
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet({files})")
    return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    tuples = sorted(
        (tuple(row.values()) for row in rows(df.select(*columns))), key=_sort_key
    )
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _count_rows(table: pa.Table) -> Counter:
    columns = (column.to_pylist() for column in table.columns)
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns, strict=True)
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    message = f"{len(extra)} extra, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that `actual` matches the result of the named plain SQL query."""
    assert_same_rows(actual, run_sql(load_plain_sql(query_name), data_dir))
