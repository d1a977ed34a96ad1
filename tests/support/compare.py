"""Compare results as multisets of rows, with a tolerance for floating-point error only."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [v.astimezone(UTC) if isinstance(v, datetime) else v for v in c.to_pylist()]
        for c in table.columns
    )
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        float_values = [value for value, is_float in zip(row, float_mask) if is_float]
        return exact_keys, [
            "" if value is None else f"{value + 0.0:.6e}" for value in float_values
        ]

    return sorted(zip(*columns), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same column names, column types and rows, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_fields, expected_fields = (
        [(field.name, field.type.id) for field in result.schema]
        for result in (actual, expected)
    )
    assert (
        actual_fields == expected_fields
    ), f"got columns {actual.schema}, expected {expected.schema}"
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))
