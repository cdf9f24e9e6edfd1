"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and float rounding errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    extra, missing = Counter(actual) - Counter(expected), Counter(expected) - Counter(
        actual
    )

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    def approx_row(row: tuple) -> tuple:
        return tuple(
            (
                pytest.approx(v, rel=1e-9, abs=1e-12, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in row
        )

    extra, missing = sort_rows(extra), sort_rows(missing)
    assert extra == [approx_row(row) for row in missing], (
        f"{len(extra)} unexpected, such as {repr(extra[:3])[:900]}; "
        f"{len(missing)} missing, such as {repr(missing[:3])[:900]}"
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the output of ``sql`` on the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"{result.dtypes} against {types}"
        assert_same_rows(result, expected.fetchall())
