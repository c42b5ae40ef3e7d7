"""Exact counts with low shuffle volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import total
from blotter.sources.scratch import spill


def count_ids(df: DataFrame, id_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each group's row count, non-null and distinct id counts, and ``lowest`` and ``highest`` id.

    Each integer id sets one bit in a bitmap of 64 consecutive ids. Records are mostly ordered by id, so this
    shuffles up to 64 times fewer rows than a plain distinct count, and never more.
    """
    bitmaps_df = df.groupBy(*group_cols, F.shiftright(id_col, 6)).agg(
        F.count("*").alias("rows"),
        F.count(id_col).alias("ids"),
        F.bit_or(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.col(id_col).bitwiseAND(63)
            )
        ).alias("bits"),
        F.min(id_col).alias("lowest"),
        F.max(id_col).alias("highest"),
    )
    return bitmaps_df.groupBy(*group_cols).agg(
        total("rows").alias("rows"),
        total("ids").alias("ids"),
        total(F.bit_count("bits")).alias("distinct_ids"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def count_conditions(
    df: DataFrame, conditions: Mapping[str, Column], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per condition with its name, matching row count and ``share`` of all rows, in a single pass."""
    count_exprs = [
        F.count_if(condition).alias(label) for label, condition in conditions.items()
    ]
    counts_df = df.agg(F.count("*").alias("_rows"), *count_exprs).unpivot(
        "_rows", list(conditions), name_col, count_col
    )
    return counts_df.select(
        name_col, count_col, F.try_divide(count_col, "_rows").alias("share")
    )


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each amount within its group, for groups of any size.

    Rows are range-partitioned. One window runs within each partition and another over the partition totals, so
    no window has to hold an entire large group. ``group_cols`` must not contain nulls.
    """
    partitioned_df = spill(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    local_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *group_cols)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(offset_window)) for name in amounts}
        )
    )
    return partitioned_df.join(offsets_df, ["_range", *group_cols]).withColumns(
        {
            name: F.col(name) + F.zeroifnull(F.sum(amount).over(local_window))
            for name, amount in amounts.items()
        }
    )
