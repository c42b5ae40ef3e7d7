"""Overlap between the four administrative geographies and their boundary drift over time."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.models.dimensions import ZONE_COLUMNS
from blotter.operators.combine import melt
from blotter.schemas import MAX_TEXT_LENGTHS


def geography_overlap(staged_df: DataFrame) -> DataFrame:
    """Return the distribution of each zone's incidents across the zones of every other geography."""
    zone_pairs = [
        F.struct(
            F.lit(source).alias("from_level"),
            F.lit(target).alias("to_level"),
            F.col(source).cast("string").alias("from_value"),
            F.col(target).cast("string").alias("to_value"),
        )
        for source, target in permutations(ZONE_COLUMNS, 2)
    ]
    partition_cols = ["from_level", "to_level", "from_value"]
    return (
        staged_df.groupBy(*ZONE_COLUMNS)
        .count()
        .select(F.inline(F.array(*zone_pairs)), "count")
        .dropna()
        .groupBy(*partition_cols, "to_value")
        .agg(F.sum("count").alias("crime_count"))
        .withColumn(
            "share",
            F.col("crime_count")
            / F.sum("crime_count").over(Window.partitionBy(*partition_cols)),
        )
    )


def boundary_drift(staged_df: DataFrame) -> DataFrame:
    """Count the blocks whose most frequent zone changed from the previous year, per geography and year."""
    zone_exprs = {
        zone: F.col(zone) if zone in MAX_TEXT_LENGTHS else _sortable_text(F.col(zone))
        for zone in ZONE_COLUMNS
    }
    counts_df = (
        staged_df.where(F.isnotnull("block"))
        .groupBy("block", F.year("crime_date").alias("year"), *ZONE_COLUMNS)
        .count()
    )
    year_window = Window.partitionBy("block", "geography").orderBy("year")
    return (
        melt(counts_df, ["block", "year", "count"], zone_exprs, "geography", "zone")
        .where(F.isnotnull("zone"))
        .repartition("block", "geography")
        .groupBy("block", "geography", "year", "zone")
        .agg(F.sum("count").alias("count"))
        .groupBy("block", "geography", "year")
        .agg(F.min(F.struct(-F.col("count"), "zone"))["zone"].alias("zone"))
        .withColumns(
            {
                "year_before": F.lag("year").over(year_window),
                "zone_before": F.lag("zone").over(year_window),
            }
        )
        .where(F.col("year_before") == F.col("year") - 1)
        .groupBy("geography", "year")
        .agg(
            F.count("*").alias("blocks_compared"),
            F.count_if(F.col("zone") != F.col("zone_before")).alias("blocks_changed"),
        )
        .withColumn("changed_share", F.col("blocks_changed") / F.col("blocks_compared"))
    )


def _sortable_text(smallint_col: Column) -> Column:
    """Encode a smallint as a string that sorts numerically, so numeric and string zones can share a column."""
    return F.lpad((smallint_col.cast("int") + 2**15).cast("string"), 5, "0")
