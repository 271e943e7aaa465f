"""Helpers for comparing the rows and schemas of Spark and DuckDB results."""

import math

import duckdb
import pyarrow as pa

from streamwatch.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each Parquet table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _sort_rows(table: pa.Table):
    """Sort rows, comparing float columns last so that rounding errors do not affect the order."""
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [table[field.name] for field in floats_last]
    normalized = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c for c in columns
    ]
    rows = zip(*(column.to_pylist() for column in normalized))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, column types and rows match, ignoring row order."""
    schemas = [
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
