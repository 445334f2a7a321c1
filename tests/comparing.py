"""Helpers for comparing Spark results with DuckDB query results or expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def parametrize_jobs(jobs, *datasets: str):
    """Parametrize a test's `outcome` fixture over every combination of job and named dataset."""
    cases = [
        pytest.param((job, name), id=f"{job.__name__}-{name}")
        for name in datasets
        for job in jobs
    ]
    return pytest.mark.parametrize("outcome", cases, indirect=True)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
        )
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Sort rows deterministically and convert columns to DuckDB types, with timestamps in UTC."""
    select_exprs = []
    exact_columns = []
    float_columns = []
    for field in table.schema:
        name = f'"{field.name}"'
        select_exprs.append(
            f"{name}::TIMESTAMP AS {name}"
            if pa.types.is_timestamp(field.type)
            else name
        )
        if pa.types.is_floating(field.type):
            float_columns.append(name)
        else:
            exact_columns.append(name)
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.register("result", table)
        query = f"SELECT {', '.join(select_exprs)} FROM result ORDER BY {', '.join(exact_columns + float_columns)}"
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.equals(
        expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} is not {expected.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(actual: pa.Table, query: str, data_dir: str) -> None:
    """Assert that `actual` matches the result of a DuckDB query on the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        assert_same_table(actual, connection.sql(query).to_arrow_table())


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(query).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
