"""Helpers for building small DataFrames and inspecting results and query plans."""

from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import SCHEMAS, inline_table, table_uri

# 30 minutes before the DST transition in New York, when clocks skip from 02:00 to 03:00.
BASE_TIME = datetime(2025, 3, 9, 1, 30)


def time_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def get_column_types(table_name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table_name].split(", "))


def create_table_df(
    spark: SparkSession, table_name: str, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling the space-separated ``columns`` and leaving the rest null."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return inline_table(
        spark,
        [list(map(record.get, get_column_types(table_name))) for record in records],
        SCHEMAS[table_name],
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats approximately."""

    def sort_key(row: Sequence) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(value, 1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row, f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the row count of its largest shuffle. Requires AQE to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = [0]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(row_counts)


def list_parquet_files(directory: str) -> list[Path]:
    """Recursively list Parquet files sorted by path, including those in hidden subdirectories."""
    return sorted(path for path in Path(directory).rglob("*.parquet") if path.is_file())


def read_parquet_rows(paths: Iterable[Path]) -> list[tuple]:
    """Read rows from Parquet files in stored order using PyArrow, bypassing Spark."""
    return [
        tuple(row.values())
        for path in paths
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in SCHEMAS:
        path = Path(table_uri(data_dir, table_name))
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()
