"""Helpers for unioning, joining and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of any number of DataFrames in a single shuffle.

    Each input must have at most one row per key, and the inputs must not share non-key columns.
    """
    combined_df = union_all(dfs)
    return combined_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in combined_df.columns if name not in keys]
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_exprs: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot each row into one row per expression, with its name in ``name_col`` and its value in ``value_col``."""
    aliased_exprs = [
        expression.alias(label) for label, expression in value_exprs.items()
    ]
    return df.select(*id_cols, *aliased_exprs).unpivot(
        list(id_cols), list(value_exprs), name_col, value_col
    )


def distinct_grouping_sets(
    df: DataFrame, column_sets: Sequence[Sequence[str]], index_col: str
) -> DataFrame:
    """Return the distinct values of several different column sets in one scan and one shuffle.

    ``index_col`` holds the zero-based index of each row's set. Columns outside that set are null.
    """
    columns = list(
        dict.fromkeys(name for column_set in column_sets for name in column_set)
    )
    # A grouping id has one bit per column, which is set when the grouping set excludes that column.
    grouping_ids = [
        int("".join("0" if name in column_set else "1" for name in columns), 2)
        for column_set in column_sets
    ]
    set_index = F.array_position(F.lit(grouping_ids), F.grouping_id()) - 1
    return df.groupingSets(
        [list(column_set) for column_set in column_sets], *columns
    ).agg(set_index.alias(index_col))


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    if not tables:
        return {}
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(tagged_df.groupBy("name").count().collect())
