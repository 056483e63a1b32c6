"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.expected_sql import load_expected_sql


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return the rows."""
    return _query_duckdb_arrow(data_dir, sql).to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Timestamps are in UTC regardless of the system time zone."""
    return _to_sorted_tuples(df.toArrow().to_pylist(), columns or df.columns)


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that columns and rows match the named SQL query, within floating-point tolerance."""
    expected = _query_duckdb_arrow(data_dir, load_expected_sql(query_name))
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_rows(df), _to_sorted_tuples(expected.to_pylist(), df.columns)
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)), f"got {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def _query_duckdb_arrow(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_sorted_tuples(rows: list[dict], columns) -> list[tuple]:
    def row_sort_key(row: tuple) -> list:
        return [_value_sort_key(value) for value in row]

    return sorted(
        (tuple(row[column] for column in columns) for row in rows), key=row_sort_key
    )


def _value_sort_key(value) -> tuple:
    if value is None or value != value:
        return (1, value is None)
    return (0, float(f"{value:.10g}") if isinstance(value, float) else value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
