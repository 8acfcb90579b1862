"""Helpers for comparing a DataFrame with a DuckDB reference query over the same data directory."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query with each Parquet table registered as a view, and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def read_report_rows(report_dir: Path) -> list[dict]:
    """Read a report's part files with the standard library CSV reader."""
    rows = []
    for part in sorted(report_dir.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats so that summation order does not affect equality."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_comparable, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, reporting sample unexpected and missing rows on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, like {unexpected[:2]}; {len(missing)} missing, like {missing[:2]}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference query's non-empty result."""
    dtypes, rows = run_sql(sql, data_dir)
    assert actual_df.dtypes == dtypes, f"{actual_df.dtypes} are not {dtypes}"
    assert rows, "the data gives this statement nothing to return"
    assert_same_rows(actual_df, rows)


def _comparable(value):
    if isinstance(value, float):
        return round(value, 9) if value == value else "NaN"
    if isinstance(value, (list, tuple)):
        return tuple(map(_comparable, value))
    return value
