"""Data quality checks that return their violations. An empty result means the check passes."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import total
from blotter.models.facts import COUNT_COLUMNS, fact_month, incident_counts
from blotter.operators.combine import melt, full_outer_join_all, union_all

# Each share is rounded to six decimal places, so their sum may differ slightly from 1.
SHARE_TOLERANCE = Decimal("0.0001")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_col: str, *id_cols: str
) -> DataFrame:
    """Unpivot columns into ``column_name`` and string value rows, so one scan and one shuffle check them all."""
    return melt(
        df,
        id_cols,
        {name: F.col(name).cast("string") for name in columns},
        "column_name",
        value_col,
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicate non-null values within each column, with their row count ``n``."""
    values_df = unpivot_columns(df, columns, "repeated_value").dropna()
    return find_grain_duplicates(values_df, values_df.columns)


def find_grain_duplicates(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return the duplicate ``grain`` combinations with their row count ``n``. Nulls are treated as equal."""
    return df.groupBy(*grain).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def find_null_values(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Return one row per null value in ``columns``, with the column name and the record's ``id_col``."""
    null_col_names = [F.when(F.isnull(name), name) for name in columns]
    incomplete_df = df.where(F.coalesce(*null_col_names).isNotNull())
    return incomplete_df.select(
        F.explode(F.array_compact(F.array(*null_col_names))).alias("column_name"),
        id_col,
    )


def find_orphaned_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], id_col: str
) -> DataFrame:
    """Return the non-null foreign keys missing from their dimension, with their row count and lowest ``id_col``.

    ``dimensions`` maps each key column to its dimension. Keys are aggregated before the anti join.
    """
    fact_keys_df = (
        unpivot_columns(fact_df, list(dimensions), "key_value", id_col)
        .dropna(subset=["key_value"])
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("orphan_rows"), F.min(id_col).alias(f"first_{id_col}"))
    )
    dim_keys_df = union_all(
        unpivot_columns(dim_df, [key], "key_value")
        for key, dim_df in dimensions.items()
    )
    return fact_keys_df.join(dim_keys_df, dim_keys_df.columns, "left_anti")


def reconcile_totals(rollups: Mapping[str, DataFrame], fact_df: DataFrame) -> DataFrame:
    """Compare each rollup's total ``crime_count`` with the atomic fact's row count."""
    totals_df = union_all(
        rollup_df.agg(
            F.lit(name).alias("model"), total("crime_count").alias("rollup_crimes")
        )
        for name, rollup_df in rollups.items()
    )
    comparison_df = totals_df.withColumn(
        "atomic_crimes", fact_df.agg(_incident_count(fact_df)).scalar()
    )
    return comparison_df.withColumn(
        "reconciles", F.col("rollup_crimes") == F.col("atomic_crimes")
    )


def find_unreconciled_rollups(
    rollups: Mapping[str, DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Return the rollups that drop or double-count incidents."""
    return (
        reconcile_totals(rollups, fact_df)
        .where(~F.col("reconciles"))
        .drop("reconciles")
    )


def find_unreconciled_months(
    snapshots: Mapping[str, DataFrame], fact_df: DataFrame
) -> DataFrame:
    """Return the months in which any of a snapshot's three counts differs from the atomic fact.

    Unlike a comparison of totals, this detects incidents counted in the wrong month.
    """
    expected_df = fact_df.groupBy(fact_month().alias("month_key")).agg(
        *incident_counts()
    )
    expected_df = expected_df.withColumns(
        {column: -F.col(column) for column in COUNT_COLUMNS}
    )
    actual_dfs = [
        df.select(F.lit(name).alias("model"), "month_key", *COUNT_COLUMNS)
        for name, df in snapshots.items()
    ]
    diff_exprs = {
        column.replace("_count", "_surplus"): F.sum(column) for column in COUNT_COLUMNS
    }
    return (
        union_all(
            [
                *actual_dfs,
                expected_df.withColumn("model", F.explode(F.lit(list(snapshots)))),
            ]
        )
        .groupBy("model", "month_key")
        .agg(*[diff.alias(name) for name, diff in diff_exprs.items()])
        .where(F.greatest(*map(F.abs, diff_exprs)) > 0)
    )


def find_unbalanced_shares(profile_df: DataFrame) -> DataFrame:
    """Return the blocks whose location type shares do not sum to 1."""
    totals_df = profile_df.groupBy("block_key").agg(
        F.sum("share_of_block").alias("total_share")
    )
    return totals_df.where(F.abs(F.col("total_share") - 1) > F.lit(SHARE_TOLERANCE))


def find_cumulative_mismatches(
    cumulative_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return the offence codes whose running total in the latest month differs from their atomic fact count."""
    last_month_df = cumulative_df.where(
        F.col("month_key") == cumulative_df.agg(F.max("month_key")).scalar()
    )
    counts_df = fact_df.groupBy("crime_type_key").agg(
        _incident_count(fact_df).alias("crime_count")
    )
    joined_df = full_outer_join_all(
        [last_month_df.select("crime_type_key", "cumulative_crime_count"), counts_df],
        ["crime_type_key"],
    )
    return joined_df.where(
        F.zeroifnull("cumulative_crime_count") != F.zeroifnull("crime_count")
    )


def _incident_count(fact_df: DataFrame) -> Column:
    """Count the rows of the atomic fact, or sum ``crime_count`` if it is pre-aggregated."""
    return total("crime_count") if "crime_count" in fact_df.columns else F.count("*")
