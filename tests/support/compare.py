"""Helpers for comparing DataFrames with each other and with DuckDB results."""

from collections import Counter
from datetime import datetime
from os.path import commonprefix
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return f"{value:.10g}"
    return value.timestamp() if isinstance(value, datetime) else value


def to_row_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return a multiset of normalized row tuples, ignoring order but counting duplicates."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB statement against a directory's Parquet tables and any extra Arrow tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(statement).to_arrow_table()


def assert_frame_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that a DataFrame has exactly the expected columns and rows, ignoring row order."""
    assert df.columns == expected.column_names
    actual_rows = to_row_multiset(df)
    expected_rows = to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {list(actual_rows - expected_rows)[:2]}, missing {list(expected_rows - actual_rows)[:2]}"


def edit_distance(one: str, other: str) -> int:
    """Return the Levenshtein distance in code points, capped at 2."""
    if one == other:
        return 0
    if abs(len(one) - len(other)) > 1:
        return 2
    prefix_length = len(commonprefix([one, other]))
    one = one[prefix_length:]
    other = other[prefix_length:]
    return 1 if one[1:] in (other, other[1:]) or one == other[1:] else 2
