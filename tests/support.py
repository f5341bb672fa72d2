"""Helpers for building small tables and for comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shrinkfit.sources.tables import SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def arrow_table(rows, schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in (column.split() for column in schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables) -> str:
    """Write every table to the data directory as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows) -> Path:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(rows, SCHEMAS[name]), path)
    return path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(
        config={"threads": 2, "memory_limit": "3GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as epoch microseconds to avoid time zone effects."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def assert_rows(
    result: DataFrame | pa.Table, expected, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match as multisets (ignoring order), comparing floats within a tolerance."""
    actual = to_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(actual, to_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def stop(*_):
    """Raise InterruptedError to simulate a job being killed at the step this stub replaces."""
    raise InterruptedError


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_sort_key(row: tuple):
    """Sort by non-float values first, so floating-point error is unlikely to change the row order."""
    exact_key = [
        (value is None, value) if not isinstance(value, float) else (False, 0)
        for value in row
    ]
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b
