"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from layerwatch.sources.tables import SCHEMAS, table_path


def rows_of(frame):
    """Collect a DataFrame's rows as dicts."""
    return frame.toArrow().to_pylist()


def read_stored_rows(data_dir, table):
    """Read a Parquet table's rows as dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            if table in sql:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{table_path(data_dir, table)}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(frame, sql, data_dir):
    """Assert that the DataFrame has the same columns and rows as the SQL result, and return the row count."""
    actual, expected = frame.toArrow(), run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    inexact_type_checks = (pa.types.is_nested, pa.types.is_floating)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, (got, wanted) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert is_close(got, wanted), (
                    name,
                    got,
                    wanted,
                    actual.slice(row_index, 1).to_pylist(),
                )
    return actual.num_rows


def assert_same_rows(actual, expected, *key_columns):
    """Assert that two lists of dicts contain the same rows. The key columns must uniquely identify a row."""
    actual, expected = (
        sorted(rows, key=lambda row: [row[name] for name in key_columns])
        for rows in (actual, expected)
    )
    assert [[row[name] for name in key_columns] for row in actual] == [
        [row[name] for name in key_columns] for row in expected
    ]
    for got, wanted in zip(actual, expected):
        assert is_close(got, wanted), (got, wanted)


def is_close(got, wanted):
    """Return whether two values are equal, recursing into dicts and lists and comparing floats within 1e-9."""
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            is_close(got[name], wanted[name]) for name in got
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return got == wanted or (
            len(got) == len(wanted) and all(map(is_close, got, wanted))
        )
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def select_fields(row, *names):
    """Return the named fields of a dict, using None for missing ones."""
    return {name: row.get(name) for name in names}
