"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numeric import integer_divide
from blotter.operators.series import running_total
from blotter.sources.scratch import checkpoint

_BUCKET_BITS = 16


def lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and the lower ``median`` (rank ceil(n/2)) of a 32-bit integer column.

    Group columns and values must not be null. Values are first aggregated into counts. The high 16 bits
    then locate the bucket containing the median and the low 16 bits locate it within that bucket, so no
    window partition exceeds 65,536 rows.
    """
    counts_df = checkpoint(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n"))
    )
    counts_df = counts_df.withColumn("_bucket", F.shiftright(value_col, _BUCKET_BITS))
    buckets_df = counts_df.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_n"))
    group_size = F.sum("_n").over(Window.partitionBy(*group_cols))
    preceding_count = running_total("_n", group_cols, ["_bucket"]) - F.col("_n")
    median_buckets_df = (
        buckets_df.withColumns(
            {
                "size": group_size,
                "_position": integer_divide(group_size + 1, 2) - preceding_count,
            }
        )
        .where(F.col("_position").between(1, F.col("_n")))
        .drop("_n")
    )
    bucket_keys = [*group_cols, "_bucket"]
    return (
        counts_df.join(median_buckets_df, bucket_keys)
        .withColumn(
            "_beyond",
            running_total("_n", bucket_keys, [value_col]) - F.col("_position"),
        )
        .where(F.col("_beyond").between(0, F.col("_n") - 1))
        .select(*group_cols, "size", F.col(value_col).alias("median"))
    )
