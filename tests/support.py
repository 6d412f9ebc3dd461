"""Helpers to create a local SparkSession and compare results with DuckDB or plain Python rows."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.dataset import TABLE_SCHEMAS


def local_session(base_dir: str) -> SparkSession:
    """Return a local session with the UI off and its warehouse and checkpoints in ``base_dir``."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{base_dir}/warehouse")
        .config("spark.checkpoint.dir", f"{base_dir}/shared")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    if isinstance(expected, DataFrame | pa.Table):
        expected = to_tuples(expected)
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = actual_df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(_with_numeric_times(actual), _with_numeric_times(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _with_numeric_times(table: pa.Table) -> pa.Table:
    """Cast temporal columns to integers, since extreme delays overflow Python's datetime range."""
    for index, field in enumerate(table.schema):
        if pa.types.is_temporal(field.type):
            int_type = pa.int32() if pa.types.is_date(field.type) else pa.int64()
            table = table.set_column(index, field.name, table[index].cast(int_type))
    return table


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _rows_close(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )


def derby_url() -> str:
    """Return the JDBC URL for a new in-memory Derby database embedded in the driver JVM."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a naive UTC timestamp."""
    return datetime.fromisoformat(text)
