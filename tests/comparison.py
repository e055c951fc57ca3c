"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lanecast.plans.dataset import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Register the input tables in ``data_dir`` as DuckDB views and run the query."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_equal(*pair) for pair in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))
