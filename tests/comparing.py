"""Helpers for comparing Spark results with DuckDB results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from sheetlake.queries import sql
from sheetlake.queries.inputs import TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and copy the folder's Parquet tables into it."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def connect_with_results(folder: str, *names: str) -> duckdb.DuckDBPyConnection:
    """Call `connect` and materialize the results of the named SQL statements as tables."""
    connection = connect(folder)
    store_results(connection, *names)
    return connection


def store_results(connection: duckdb.DuckDBPyConnection, *names: str) -> None:
    for name in names:
        connection.execute(
            f"CREATE OR REPLACE TABLE {name} AS {sql.build_statement(name)}"
        )


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def assert_equals_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, statement: str
) -> None:
    """Assert that the DataFrame and the SQL result have the same columns and row multiset, with tolerance for doubles."""
    relation = connection.sql(statement)
    assert result_df.columns == list(
        relation.columns
    ), f"{result_df.columns} are not {relation.columns}"
    actual = sorted_tuples(result_df)
    expected = _sort_rows(relation.fetchall())
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert all(map(_same_value, got, wanted)), f"{got} is not {wanted}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        return [
            (
                value is not None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
