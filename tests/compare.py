"""Helpers for comparing job results with each other and with DuckDB."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def run_duckdb(query, data_dir):
    """Run a DuckDB query against the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def records(df):
    return [row.asDict() for row in df.collect()]


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_writer_task_ids(output_dir):
    """Return the sorted IDs of the writer tasks, one per Parquet file in the directory."""
    return sorted(
        int(path.name.split("-")[1]) for path in Path(output_dir).glob("part-*.parquet")
    )


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def _sort_rows(rows):
    def sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _rows(table, column_names):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return _sort_rows(
        zip(
            *(
                [strip_timezone(value) for value in table[name].to_pylist()]
                for name in column_names
            )
        )
    )


def _column_types(table):
    return {
        field.name: "timestamp" if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    }


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result, ignoring order."""
    actual = df.toArrow()
    expected = run_duckdb(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _rows(actual, actual.column_names), _rows(expected, actual.column_names)
    ):
        if row != expected_row:
            assert row == tuple(
                pytest.approx(x, rel=1e-11) if isinstance(x, float) else x
                for x in expected_row
            )
