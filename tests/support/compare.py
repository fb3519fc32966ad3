"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hoopstar.queries import sql

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as tuples, sorted in an order that is robust to floating-point noise."""
    collected = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, collected), key=_sort_key)


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, tolerance=1e-9
):
    """Assert that two results have the same rows, including duplicates, in any order."""
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        pairs = zip(left, right, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str, name: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a named SQL library statement against ``data_dir`` and return its schema and rows."""
    return run_statement(data_dir, sql.statement(name))


def run_statement(
    data_dir: str, statement: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB on the Parquet tables in ``data_dir`` and return the schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM '{source}'")
        result = connection.sql(statement)
        types = [str(column_type).lower() for column_type in result.types]
        schema = [(c, _SPARK_TYPES.get(t, t)) for c, t in zip(result.columns, types)]
        return schema, result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that a result has the columns, types and rows of a statement."""
    schema, expected = run_sql(data_dir, name)
    assert actual.dtypes == schema, f"found {actual.dtypes}, expected {schema}"
    assert_rows(actual, expected)
