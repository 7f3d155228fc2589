"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from floatframe.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return pa.table(connection.sql(sql))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        return 1, tuple(map(_sort_key, value.values()))
    if isinstance(value, list):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        # Multiply by pi so that round numbers do not land on a rounding boundary.
        return (2, 0) if math.isnan(value) else (1, round(value * math.pi, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_is_close, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _tables_identical(left: pa.Table, right: pa.Table) -> bool:
    """Check for exact equality, ignoring row order, as a fast path for large tables without nested columns."""
    if left.schema.types != right.schema.types or any(
        map(pa.types.is_nested, left.schema.types)
    ):
        return False
    sort_keys = [(name, "ascending") for name in left.column_names]
    return left.sort_by(sort_keys).columns == right.sort_by(sort_keys).columns


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the rows match on the expected columns, in any order, with a 1e-9 tolerance for doubles."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = expected.column_names
    assert [name for name in actual_table.column_names if name in columns] == columns
    if _tables_identical(actual_table.select(columns), expected):
        return
    rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key)
        for table in (actual_table.select(columns), expected)
    )
    for row, expected_row in zip(rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"{len(rows)} rows for {len(expected_rows)}:\n{row}\nshould be\n{expected_row}"
    assert len(rows) == len(expected_rows), f"{len(rows)} rows for {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))
