"""Exact data profiles that support modelling decisions: label drift, missing values and grain cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import time_key
from blotter.functions.keys import UNASSIGNED_AREA
from blotter.functions.numeric import total
from blotter.models.dimensions import (
    ZONE_COLUMNS,
    is_current_label,
    aggregate_label_usage,
)
from blotter.models.graph import ATOMIC_FACT
from blotter.models.star import StarSchema
from blotter.operators.counting import count_conditions

CANDIDATE_GRAINS = {
    "location": ZONE_COLUMNS,
    "location_place": (*ZONE_COLUMNS, "location_type"),
    "month_area_code": ("month_key", "community_area", "crime_type_key"),
    "month_area_category": ("month_key", "community_area", "primary_type"),
    "month_block": ("month_key", "block_key"),
    "block_place": ("block_key", "location_type"),
}


def label_drift(staged_df: DataFrame) -> DataFrame:
    """Return usage statistics per label set for codes that have had more than one, flagging the current set."""
    usage_df = aggregate_label_usage(staged_df).withColumns(
        {
            "is_current": is_current_label(),
            "sets": F.count("*").over(Window.partitionBy("iucr")),
        }
    )
    return usage_df.where(F.col("sets") > 1).drop("sets")


def count_missing_values(staged_df: DataFrame) -> DataFrame:
    """Count the incidents with a missing or placeholder area, location type or time."""
    conditions = {
        "null_area": F.isnull("community_area"),
        "zero_area": F.col("community_area") == UNASSIGNED_AREA,
        "null_place_type": F.isnull("location_description"),
        "other_place_type": F.col("location_description") == "OTHER",
        "midnight_minute": time_key("crime_date") == 0,
        "midnight_hour": F.hour("crime_date") == 0,
    }
    return count_conditions(staged_df, conditions, "measure_name", "crime_count")


def coordinate_redundancy(staged_df: DataFrame) -> DataFrame:
    """Check whether x/y and latitude/longitude are null together and map one-to-one, so one pair can be dropped."""
    xy_cols = ("x_coordinate", "y_coordinate")
    lat_lon_cols = ("latitude", "longitude")

    def has_null(pair: Sequence[str]) -> Column:
        return F.isnull(pair[0]) | F.isnull(pair[1])

    xy_missing = has_null(xy_cols)
    lat_lon_missing = has_null(lat_lon_cols)
    null_conditions = {
        "xy_missing": xy_missing,
        "degree_missing": lat_lon_missing,
        "both_missing": xy_missing & lat_lon_missing,
    }
    distinct_cols = {
        "xy_pairs": xy_cols,
        "degree_pairs": lat_lon_cols,
        "joint_pairs": xy_cols + lat_lon_cols,
    }
    counts_df = (
        staged_df.groupBy(*xy_cols, *lat_lon_cols)
        .count()
        .agg(
            total("count").alias("crime_count"),
            *[
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in null_conditions.items()
            ],
            *[
                F.count_distinct(*columns).alias(name)
                for name, columns in distinct_cols.items()
            ],
        )
    )
    is_redundant = (F.least(*null_conditions) == F.greatest(*null_conditions)) & (
        F.least(*distinct_cols) == F.greatest(*distinct_cols)
    )
    return counts_df.withColumn("is_redundant", is_redundant)


def profile_grain_sizes(
    star: StarSchema, grains: Mapping[str, Sequence[str]] = CANDIDATE_GRAINS
) -> DataFrame:
    """Return the row count at each grain and its reduction factor relative to the atomic fact."""
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )

    def grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grain
        )

    grouping_sets = {grouping_id(grain): list(grain) for grain in grains.values()}
    grouped_df = (
        star.labelled(ATOMIC_FACT, columns)
        .groupingSets(list(grouping_sets.values()), *columns)
        .agg(F.grouping_id().alias("grain_id"), F.count("*").alias("crimes"))
    )
    sizes_df = grouped_df.agg(
        (F.sum("crimes") / len(grouping_sets)).alias("incidents"),
        *[
            F.count_if(F.col("grain_id") == grouping_id(grain)).alias(name)
            for name, grain in grains.items()
        ],
    )
    unpivoted_df = sizes_df.unpivot("incidents", list(grains), "grain", "grain_rows")
    return unpivoted_df.withColumn(
        "reduction", F.try_divide("incidents", "grain_rows")
    ).drop("incidents")
