"""Helpers for comparing DataFrames regardless of row order, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first so that rounding errors do not reorder them."""

    def row_key(row: tuple) -> tuple:
        leaves = list(_leaves(row))
        non_float_keys = [
            _sort_key(leaf) for leaf in leaves if not isinstance(leaf, float)
        ]
        return non_float_keys, [_sort_key(leaf) for leaf in leaves]

    return sorted(map(tuple, rows), key=row_key)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(
            left, right, tolerance
        ), f"{str(left)[:500]} != {str(right)[:500]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the query result."""
    expected = run_sql(query, data_dir)
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def _leaves(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        yield len(value)
        for element in value:
            yield from _leaves(element)
    else:
        yield value


def _sort_key(leaf) -> tuple:
    if isinstance(leaf, float):
        return ("nan", 0) if math.isnan(leaf) else ("float", leaf)
    return (type(leaf).__name__, 0 if leaf is None else leaf)


def _is_close(left: tuple, right: tuple, tolerance: float) -> bool:
    if left == right:
        return True
    for a, b in zip(_leaves(left), _leaves(right)):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            if not (
                both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            ):
                return False
        elif a != b:
            return False
    return True
