"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from seatkeeper.sources.schemas import INPUTS


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as conn:
        for table in INPUTS:
            path = data_dir / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding floats for comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows in any order, reporting sample mismatches."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    return tuple(value) if isinstance(value, list) else value
