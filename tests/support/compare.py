"""Helpers for comparing results regardless of row order."""

import importlib
import inspect
from collections import Counter
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.definitions import build_definition_sql
from blotter.schemas import SOURCE_TABLES
from blotter.sources.tables import source_path

WAREHOUSE_PACKAGES = (
    "analysis",
    "ingest",
    "learning",
    "models",
    "plans",
    "profiling",
    "quality",
    "streaming",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every warehouse package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"blotter.{package}.queries")
        for package in WAREHOUSE_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_sql(data_dir: str, sql: str, *definitions: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``data_dir`` and the named SQL definitions."""
    with duckdb.connect() as connection:
        for name in SOURCE_TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{source_path(data_dir, name)}'"
            )
        for name in definitions:
            connection.sql(f"CREATE TABLE {name} AS {build_definition_sql(name)}")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect all values of one column, sorted with nulls last."""
    return [value for (value,) in to_sorted_tuples(df.select(column))]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names and equal multisets of rows, comparing doubles to 12 significant digits."""

    def to_multiset(table: DataFrame | pa.Table) -> Counter:
        return Counter(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
            for row in to_sorted_tuples(table)
        )

    assert actual.columns == expected.schema.names
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra_rows = list(actual_counts - expected_counts)
    missing_rows = list(expected_counts - actual_counts)
    assert (
        not extra_rows and not missing_rows
    ), f"surplus rows: {extra_rows[:3]}, lacking rows: {missing_rows[:3]}"


def assert_matches_reference(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``actual`` matches the result of running the reference SQL definition ``name`` on ``data_dir``."""
    assert_same_rows(actual, run_sql(data_dir, build_definition_sql(name)))
