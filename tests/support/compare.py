"""Order-insensitive assertions that compare a DataFrame with expected rows or a SQL query result."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert that `df` contains exactly the expected rows. Dict keys that are not columns of `df` are ignored."""
    columns = df.columns
    sort_columns = [name for name, dtype in df.dtypes if "double" not in dtype]

    def sort_rows(rows: Iterable[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: repr([row[name] for name in sort_columns]))

    actual_rows = sort_rows(collect_rows(df))
    expected_rows = sort_rows(
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in expected
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"in the row {[actual_row[name] for name in columns[:3]]}"


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return _SPARK_TYPES.get(sql_type, sql_type)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` is non-empty and has the same schema and rows as the DuckDB query result."""
    result = create_duckdb_connection(data_dir).sql(sql)
    assert df.dtypes == [
        (name, _to_spark_type(str(dtype).lower()))
        for name, dtype in zip(result.columns, result.types)
    ]
    expected = result.fetchall()
    assert expected
    assert_rows(df, expected)
