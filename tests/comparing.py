"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rows_as_strings(df: DataFrame, *columns: str) -> list[str]:
    """Return the result of `rows` with each row formatted as a comma-separated string."""
    return [", ".join(map(str, row)) for row in rows(df, *columns)]


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: Path | str, query: str) -> None:
    """Assert that `df` matches the DuckDB query's column names, types and rows, including duplicate counts."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        expected_counts = Counter(expected.fetchall())
        actual_counts = Counter(map(tuple, df.collect()))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, unexpected {unexpected[:3]}"
