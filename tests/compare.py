"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.fleets import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(table)
    return conn


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [(v is not None, v) for v in row if not isinstance(v, float)]
        floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
        return repr(non_floats), floats

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
