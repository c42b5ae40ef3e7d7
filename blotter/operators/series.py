"""Operators for time series that are pre-aggregated to one row per dimension member and period.

Series length is bounded by the calendar, so each window partition fits in one task even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import total
from blotter.operators.combine import union_all


def collect_periods(df: DataFrame, period_col: str) -> Column:
    """Return a scalar subquery that yields the distinct periods as an array in ascending order."""
    return df.agg(F.sort_array(F.collect_set(period_col))).scalar()


def densify(
    sparse_df: DataFrame, members_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Return one row per member and period, filling measures missing from ``sparse_df`` with 0.

    ``periods_df`` has one column. The array of periods is exploded for each member within its partition, so
    the grid is built in parallel without a cross join. Rows of ``sparse_df`` outside the grid are dropped.
    """
    (period_col,) = periods_df.columns
    keys = [period_col, *members_df.columns]
    measures = [name for name in sparse_df.columns if name not in keys]
    grid_df = members_df.withColumn(period_col, collect_periods(periods_df, period_col))
    grid_df = grid_df.withColumn(period_col, F.explode(period_col)).withColumn(
        "_in_grid", F.lit(True)
    )
    grouped = (
        union_all([grid_df, sparse_df]).repartition(*members_df.columns).groupBy(*keys)
    )
    dense_df = grouped.agg(
        F.max("_in_grid").alias("_in_grid"),
        *[total(name).alias(name) for name in measures]
    )
    return dense_df.where("_in_grid").drop("_in_grid")


def running_total(
    measure: str, partition_cols: Sequence[Column | str], order_cols: Sequence[str]
) -> Column:
    """Return the cumulative sum of a measure up to and including the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(measure).over(window)


def trailing_total(
    measure: str,
    partition_cols: Sequence[str],
    period: Column,
    max_lag: int,
    min_lag: int,
) -> Column:
    """Sum a measure from ``max_lag`` to ``min_lag`` periods before the current one; null if the frame is empty.

    Uses a range frame over calendar periods, so gaps in the series never pull in older rows.
    """
    return F.sum(measure).over(
        Window.partitionBy(*partition_cols)
        .orderBy(period)
        .rangeBetween(-max_lag, -min_lag)
    )
