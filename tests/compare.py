"""Compare Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def normalize_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as epoch microseconds."""
    values = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.select(columns).columns
    ]

    def sort_key(row: tuple) -> tuple[str, str]:
        non_floats = [value for value in row if not isinstance(value, float)]
        rounded_floats = [
            f"{value:.6g}" if isinstance(value, float) else "" for value in row
        ]
        return repr(non_floats), repr(rounded_floats)

    return sorted(zip(*(column.to_pylist() for column in values)), key=sort_key)


def same_value(left, right) -> bool:
    """Compare two values, tolerating floating-point error from summation order."""
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that rows and column order match the SQL result, excluding ``ignored_columns``."""
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    columns = [name for name in result_df.columns if name not in ignored_columns]
    assert columns == [
        name for name in expected_table.column_names if name not in ignored_columns
    ]
    actual_rows = normalize_rows(result_df.toArrow(), columns)
    expected_rows = normalize_rows(expected_table, columns)
    for actual, expected in zip(actual_rows, expected_rows):
        assert all(
            map(same_value, actual, expected)
        ), f"{columns}: {actual} is not {expected}"
    assert len(actual_rows) == len(expected_rows)
