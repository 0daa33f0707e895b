"""Helpers for comparing Spark results against DuckDB or plain Python reference results."""

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from listing_lake.queries import all_queries

TABLES = (
    "raw_listings",
    "feed_lines",
    "staged_listings",
    "stored_listings",
    "filter_settings",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def sql_statements() -> dict[str, str]:
    """Return each query's SQL, if defined under its uppercase name in a sibling ``_sql`` module."""
    statements = {}
    for name, query in all_queries().items():
        if find_spec(module := f"{query.__module__}_sql"):
            statements[name] = getattr(import_module(module), name.upper(), None)
    return {name: statement for name, statement in statements.items() if statement}


def run_sql(statement: str, data_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(statement)


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: Path | str
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the statement's result."""
    expected = run_sql(statement, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.9e}" for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-10)
    return a == b
