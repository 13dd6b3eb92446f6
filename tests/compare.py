"""Helpers for comparing query results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.plans.plain_sql import with_shared_ctes


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a query that may use the shared CTEs. Return rows in query order, with timestamps as epoch microseconds."""
    return _to_tuples(
        connect_duckdb(data_dir).sql(with_shared_ctes(sql)).to_arrow_table()
    )


def to_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Convert a result to sorted tuples, with timestamps as epoch microseconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return sorted(
        _to_tuples(result) if isinstance(result, pa.Table) else map(tuple, result),
        key=_sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert rows match in any order. NaNs compare equal; ``tolerance`` bounds relative or absolute float error."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row == expected_row or all(
            _values_equal(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, tolerance: float = 0.0
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected, tolerance)


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _column_types(table: pa.Table) -> list[tuple]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        return (
            "instant"
            if getattr(arrow_type, "tz", None)
            else str(arrow_type).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
