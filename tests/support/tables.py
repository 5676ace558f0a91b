"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickwarden.sources.captures import SCHEMAS

NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)
NOON_S = int(NOON.timestamp())

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(seconds=seconds, microseconds=micros)


def message(
    ip: str, second: int = 0, event_type: str = "click", url: str = "a.example"
) -> str:
    """Build a valid JSON message for an event ``second`` seconds after ``NOON``."""
    fields = {
        "type": event_type,
        "ip": ip,
        "unix_time": str(NOON_S + second),
        "url": url,
    }
    return json.dumps(fields, separators=(",", ":"))


def create_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet; unspecified tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def copy_tables_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str
) -> str:
    """Copy a data directory, replacing selected tables with SQL query results over the source."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = run_sql(data_dir, overrides.get(name, f"FROM {name}"))
        pq.write_table(
            table.cast(create_arrow_table(name, []).schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def create_input_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples with timezone-aware timestamps."""
    return [tuple(row.values()) for row in _sort_table(df.toArrow()).to_pylist()]


def index_rows_by_key(table: pa.Table, num_key_cols: int) -> dict[tuple, tuple]:
    """Index rows by their leading key columns, which must be unique. Timestamps are naive UTC."""
    rows = list(zip(*(_drop_timezone(column).to_pylist() for column in table.columns)))
    by_key = {row[:num_key_cols]: row[num_key_cols:] for row in rows}
    assert len(by_key) == len(rows), "a key comes twice"
    return by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _drop_timezone(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order; floats use a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = _drop_timezone(actual[name]), _drop_timezone(expected[name])
        assert left.type == right.type, (name, left.type, right.type)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not left.equals(right):
            row_idx = next(i for i, (a, b) in enumerate(zip(left, right)) if a != b)
            actual_row, expected_row = (
                table.slice(row_idx, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"{actual_row} != {expected_row}")
