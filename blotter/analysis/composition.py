"""Compare locations by their crime mix, since raw counts only reflect incident volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.functions.numeric import exact_ratio, integer_divide
from blotter.models.graph import ATOMIC_FACT, BLOCK_PROFILE_FACT
from blotter.models.star import StarSchema
from blotter.operators.lookup import lookup
from blotter.sources.scratch import checkpoint, checkpoint_with_metrics

VIOLENT, PROPERTY = "violent", "property"
# Minimum sample size: shares for blocks with fewer incidents are mostly noise.
MIN_BLOCK_CRIMES = 100


def area_crime_mix(star: StarSchema, classes_df: DataFrame) -> DataFrame:
    """Return violent and property crimes as shares of each area's incidents."""
    counts_df = aggregate(
        star, ["crime_count"], ["community_area_key", "primary_type"], coded_only=True
    )
    classes = (VIOLENT, PROPERTY)

    def count_class(crime_class: str) -> Column:
        return F.sum(
            F.when(F.col("crime_class") == crime_class, F.col("crime_count")).otherwise(
                0
            )
        )

    return (
        counts_df.join(classes_df, "primary_type", "left")
        .groupBy("community_area_key")
        .agg(
            F.sum("crime_count").alias("crime_count"),
            *[count_class(name).alias(f"{name}_count") for name in classes],
        )
        .withColumns(
            {
                f"{name}_share": F.col(f"{name}_count") / F.col("crime_count")
                for name in classes
            }
        )
    )


def count_violent_crimes_by_block(star: StarSchema, classes_df: DataFrame) -> DataFrame:
    """Count total and violent incidents that have an offence code per ``block_key``, including the null key."""
    flags_df = classes_df.select(
        "primary_type", (F.col("crime_class") == VIOLENT).alias("is_violent")
    )
    codes_df = (
        star.table("dim_crime_type")
        .join(flags_df, "primary_type", "left")
        .select("crime_type_key", "is_violent")
    )
    return (
        lookup(star.table(ATOMIC_FACT), codes_df, ["crime_type_key"], "inner")
        .groupBy("block_key")
        .agg(
            F.count("*").alias("crime_count"),
            F.count_if("is_violent").alias("violent_count"),
        )
    )


def violent_mix_by_key(
    star: StarSchema, classes_df: DataFrame, min_crimes: int = MIN_BLOCK_CRIMES
) -> DataFrame:
    """Return the violent share of each ``block_key`` with at least ``min_crimes`` incidents.

    ``mix_ratio`` is the block's share divided by the citywide share.
    """
    counts_df, city_metrics = checkpoint_with_metrics(
        count_violent_crimes_by_block(star, classes_df),
        share=F.try_divide(F.sum("violent_count"), F.sum("crime_count")),
    )
    return (
        counts_df.where(F.isnotnull("block_key") & (F.col("crime_count") >= min_crimes))
        .withColumn("violent_share", F.col("violent_count") / F.col("crime_count"))
        .withColumn(
            "mix_ratio",
            F.try_divide("violent_share", F.lit(city_metrics["share"]).cast("double")),
        )
    )


def block_violent_mix(
    star: StarSchema, classes_df: DataFrame, min_crimes: int = MIN_BLOCK_CRIMES
) -> DataFrame:
    """Return ``violent_mix_by_key`` with each block's address in place of its key."""
    mix_df = star.label(violent_mix_by_key(star, classes_df, min_crimes), ["block"])
    return mix_df.select(
        "block", "crime_count", "violent_count", "violent_share", "mix_ratio"
    )


def modal_share_by_volume(
    star: StarSchema, thresholds: Sequence[int] = (1, MIN_BLOCK_CRIMES)
) -> DataFrame:
    """Return the mean share of a block's most common location type for each minimum incident threshold."""
    blocks_df = (
        star.table(BLOCK_PROFILE_FACT)
        .where(F.isnotnull("block_key"))
        .groupBy("block_key")
        .agg(
            F.max("share_of_block").cast("double").alias("modal"),
            F.max("block_crime_count").alias("crimes"),
        )
    )

    def build_summary(threshold: int) -> Column:
        share = F.when(F.col("crimes") >= threshold, F.col("modal"))
        return F.struct(
            F.lit(threshold).alias("min_crimes"),
            F.count(share).alias("blocks"),
            F.avg(share).alias("mean_modal_share"),
        )

    return blocks_df.agg(F.array(*map(build_summary, thresholds)).alias("rows")).select(
        F.inline("rows")
    )


def busiest_block_profile(
    star: StarSchema, max_blocks: int = 10, max_location_types: int = 5
) -> DataFrame:
    """Return the most common location types for the blocks with the most incidents."""
    counts_df = checkpoint(
        aggregate(
            star, ["crime_count"], ["block", "location_type"], {"block": F.isnotnull}
        )
    )
    totals_df = counts_df.groupBy("block").agg(
        F.sum("crime_count").alias("block_crime_count")
    )
    sort_key = F.struct(
        (-F.col("block_crime_count")).alias("order"), "block", "block_crime_count"
    )
    top_blocks_df = (
        totals_df.orderBy(F.desc("block_crime_count"), "block")
        .limit(max_blocks)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ranking"))
        .select(F.posexplode("ranking"))
        .select(
            (F.col("pos") + 1).alias("block_rank"), "col.block", "col.block_crime_count"
        )
    )
    block_window = Window.partitionBy("block").orderBy(
        F.desc("crime_count"), F.asc_nulls_last("location_type")
    )
    return (
        counts_df.join(F.broadcast(top_blocks_df), "block")
        .withColumn("place_rank", F.row_number().over(block_window))
        .where(F.col("place_rank") <= max_location_types)
        .select(
            "block_rank",
            "place_rank",
            "block",
            "location_type",
            "crime_count",
            "block_crime_count",
        )
        .withColumn(
            "share_of_block",
            exact_ratio(F.col("crime_count"), F.col("block_crime_count")),
        )
    )


def block_concentration(
    star: StarSchema, percents: Sequence[int] = (25, 50, 80)
) -> DataFrame:
    """Return the minimum number of blocks that account for each given percentage of a year's incidents.

    Blocks are grouped by incident count rather than ranked individually, because that count has low cardinality.
    """
    counts_df = aggregate(
        star, ["crime_count"], ["year", "block_key"], {"block_key": F.isnotnull}
    )
    crimes = F.col("crime_count")
    num_blocks = F.col("count")
    year_window = Window.partitionBy("year")
    preceding_total = (
        F.sum(crimes * num_blocks).over(year_window.orderBy(crimes.desc()))
        - crimes * num_blocks
    )
    remaining = integer_divide(
        F.col("crime_percent") * F.col("in_all_blocks") + 99, 100
    ) - F.col("in_busier_blocks")
    blocks_needed = F.least(
        num_blocks, integer_divide(F.greatest(remaining, F.lit(0)) + crimes - 1, crimes)
    )
    return (
        counts_df.groupBy("year", crimes)
        .count()
        .withColumns(
            {
                "in_busier_blocks": preceding_total,
                "in_all_blocks": F.sum(crimes * num_blocks).over(year_window),
            }
        )
        .withColumn("crime_percent", F.explode(F.lit(list(percents))))
        .groupBy("year", "crime_percent")
        .agg(
            F.sum(num_blocks).alias("blocks"),
            F.sum(blocks_needed).alias("blocks_needed"),
        )
        .withColumn("share_of_blocks", F.col("blocks_needed") / F.col("blocks"))
    )
