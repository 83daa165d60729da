"""Helpers for comparing Spark results with expected rows or DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from mobility_mart.model.dataset import Dataset
from tests.tables import SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def load_trips_as_pandas(spark: SparkSession, data_dir: str) -> pd.DataFrame:
    """Load typed trips into pandas with a ``seconds`` duration, for computing exact results."""
    trips = Dataset(spark, data_dir).trips.toPandas()
    duration = trips.ended_at.dt.floor("s") - trips.started_at.dt.floor("s")
    return trips.assign(seconds=duration.dt.total_seconds())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def data_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return each part file's modification time, for checking that it was not rewritten."""
    mtimes = {file: file.stat().st_mtime_ns for file in Path(directory).rglob("part-*")}
    assert mtimes
    return mtimes


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each raw table registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        duckdb_types = [str(data_type).lower() for data_type in expected.types]
        spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(collect_rows(df), expected.fetchall())


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
