"""Assertion helpers that compare Spark results with expected rows or DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cohortrank.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, in any order and within a float tolerance."""
    rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, expected_row in zip(rows, expected_rows):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"found {len(rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DuckDB result is non-empty and has the same columns and rows as ``df``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = expected.columns
        rows = expected.fetchall()
    assert rows, "the data gives the statement nothing to return"
    assert df.columns == columns
    assert_rows_equal(df, rows)


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sorted_rows(rows: DataFrame | Iterable) -> list:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((_normalize_value(row) for row in rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted
