"""Helpers for comparing a Spark result with a SQL definition or with another result."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from claimflow.definitions import expand_definitions
from claimflow.sources.inputs import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in a data directory and return the cursor."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
    return connection.execute(expand_definitions(sql))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type, *_ in expected.description
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        (i, round(value, 5)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, rounded_floats
