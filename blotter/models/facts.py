"""The atomic fact table and the five rollups derived from it.

Every rollup pre-aggregates before the shuffle and applies window functions only to aggregated rows, so a skewed
block or code contributes one row per task. Grouping by block barely reduces the row count, so those rollups pack
their keys to shrink the shuffle when given the fact table's key scheme (``keys``).
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.keys import (
    HEX_KEYS,
    PLAIN_KEYS,
    KeyScheme,
    area_key,
    convert_hash_keys,
)
from blotter.functions.numeric import exact_ratio
from blotter.models.dimensions import ZONE_COLUMNS
from blotter.operators.combine import union_all
from blotter.operators.lookup import lookup
from blotter.operators.series import densify, running_total

# Fully additive measures, which can be summed across any dimension.
COUNT_COLUMNS = ("crime_count", "arrest_count", "domestic_count")
_BLOCK_PROFILE_GRAIN = ("block_key", "location_type_key")
# Fact columns required to update the hourly and block profiles incrementally.
PROFILE_INPUT_COLUMNS = (
    "crime_date",
    "time_key",
    "crime_type_key",
    "arrest",
    "domestic",
    *_BLOCK_PROFILE_GRAIN,
)


def incident_counts() -> list[Column]:
    """Return the crime, arrest and domestic count aggregates for incident rows. Null flags are treated as false."""
    counts = [F.count("*"), F.count_if("arrest"), F.count_if("domestic")]
    return [count.alias(name) for name, count in zip(COUNT_COLUMNS, counts)]


def summed_counts() -> list[Column]:
    """Return aggregates that sum the count columns of pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def fact_month() -> Column:
    """Derive the month key from the atomic fact's ``date_key``."""
    return calendar.coarser_key("date_key")


def in_months(months: Collection[int]) -> Column:
    """Return a filter for atomic fact rows in the given months, with a ``date_key`` range for predicate pushdown."""
    min_month = min(months, default=0)
    max_month = max(months, default=0)
    return F.col("date_key").between(
        min_month * 100, max_month * 100 + 31
    ) & fact_month().isin(*months)


def fct_crimes(
    staged: DataFrame, *carried: Column | str, keys: KeyScheme = HEX_KEYS
) -> DataFrame:
    """One row per incident, with a key to each of the six base dimensions. Positions must not be summed.

    The keys are computed in place, so there is no shuffle.
    """
    return staged.select(*_atomic_fact_columns(keys), *carried)


@cache
def _atomic_fact_columns(keys: KeyScheme) -> tuple[Column | str, ...]:
    return (
        "crime_id",
        "case_number",
        "crime_date",
        "date_key",
        calendar.time_key("crime_date").alias("time_key"),
        keys.natural("iucr").alias("crime_type_key"),
        keys.composite(*ZONE_COLUMNS).alias("location_key"),
        keys.or_unknown("location_description").alias("location_type_key"),
        keys.natural("block").alias("block_key"),
        "arrest",
        "domestic",
        "latitude",
        "longitude",
        F.lit(1).alias("is_crime"),
    )


def fct_monthly_crime_types(fact: DataFrame, keys: KeyScheme = PLAIN_KEYS) -> DataFrame:
    """One row per month and code with incidents, with the three counts. ``distinct_blocks`` must never be summed."""
    grouped = convert_hash_keys(fact, keys.pack).groupBy(
        fact_month().alias("month_key"), "crime_type_key"
    )
    return convert_hash_keys(
        grouped.agg(
            *incident_counts(), F.count_distinct("block_key").alias("distinct_blocks")
        ),
        keys.unpack,
    )


def fct_crime_types_cumulative(
    monthly: DataFrame, months: DataFrame, crime_types: DataFrame
) -> DataFrame:
    """One row for every code in every observed month, with all-time and year-to-date totals. The ``cumulative_``
    and ``ytd_`` measures may be summed across codes within one month, and must never be summed across months.
    """
    type_col = "crime_type_key"
    month_col = "month_key"
    dense_df = densify(
        monthly.select(month_col, type_col, *COUNT_COLUMNS),
        crime_types.select(type_col),
        months.select(month_col),
    )
    partition_cols_by_prefix = {
        "cumulative": [type_col],
        "ytd": [type_col, calendar.coarser_key(month_col)],
    }
    return dense_df.withColumns(
        {
            f"{prefix}_{count_col}": running_total(
                count_col, partition_cols, [month_col]
            )
            for prefix, partition_cols in partition_cols_by_prefix.items()
            for count_col in COUNT_COLUMNS
        }
    )


def fct_monthly_area_crimes(
    fact: DataFrame,
    locations: DataFrame,
    crime_types: DataFrame,
    keys: KeyScheme = HEX_KEYS,
) -> DataFrame:
    """One row of counts per month, community area and current category. Incidents without a code are left out.

    Each location key maps to exactly one area, so the join cannot fan out and double-count incidents.
    """
    areas = locations.select("location_key", "community_area").distinct()
    return build_area_snapshot(
        lookup(fact, areas, ["location_key"], "inner"), crime_types, keys
    )


def build_area_snapshot(
    incidents: DataFrame, crime_types: DataFrame, keys: KeyScheme = HEX_KEYS
) -> DataFrame:
    """Build ``fct_monthly_area_crimes`` from fact rows that already have a ``community_area`` column."""
    categories = crime_types.select(
        "crime_type_key", keys.natural("primary_type").alias("crime_category_key")
    )
    community_area_key = area_key(F.col("community_area")).alias("community_area_key")
    return (
        lookup(incidents, categories, ["crime_type_key"], "inner")
        .groupBy(
            fact_month().alias("month_key"), community_area_key, "crime_category_key"
        )
        .agg(*incident_counts())
    )


def fct_hourly_crime_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row of counts per hour, code and weekday over all years: a shape, not a time series.

    The fact is aggregated first, then broadcast-joined to the seven weekday names from the date dimension.
    """
    hour_key = calendar.coarser_key("time_key").alias("hour_key")
    weekday = calendar.iso_weekday("crime_date").alias("day_of_week")
    weekday_names = dates.groupBy("day_of_week").agg(
        F.min("day_name").alias("day_name")
    )
    return (
        fact.groupBy(hour_key, "crime_type_key", weekday)
        .agg(*incident_counts())
        .join(F.broadcast(weekday_names), "day_of_week")
        .select("hour_key", "crime_type_key", "day_of_week", "day_name", *COUNT_COLUMNS)
    )


def apply_hourly_profile_delta(
    profile: DataFrame, deleted: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Incrementally update ``fct_hourly_crime_profile`` from deleted and inserted fact rows."""

    def to_signed_counts(incidents: DataFrame, sign: int) -> DataFrame:
        return incidents.select(
            calendar.coarser_key("time_key").alias("hour_key"),
            "crime_type_key",
            calendar.iso_weekday("crime_date").alias("day_of_week"),
            F.lit(sign).alias("crime_count"),
            F.when(F.col("arrest"), sign).otherwise(0).alias("arrest_count"),
            F.when(F.col("domestic"), sign).otherwise(0).alias("domestic_count"),
        )

    grain = ["hour_key", "crime_type_key", "day_of_week"]
    return (
        union_all(
            [
                profile.select(*grain, *COUNT_COLUMNS),
                to_signed_counts(deleted, -1),
                to_signed_counts(inserted, 1),
            ]
        )
        .groupBy(*grain)
        .agg(*summed_counts())
        .where(F.col("crime_count") != 0)
        .select(
            *grain,
            calendar.day_name(F.col("day_of_week")).alias("day_name"),
            *COUNT_COLUMNS,
        )
    )


def fct_block_location_profile(
    fact: DataFrame, keys: KeyScheme = PLAIN_KEYS
) -> DataFrame:
    """One row per block and place type, with its incidents. ``block_crime_count`` repeats on each row of a block and
    must not be summed; ``share_of_block`` must not be summed across blocks.
    """
    counts_df = (
        convert_hash_keys(fact, keys.pack)
        .groupBy(*_BLOCK_PROFILE_GRAIN)
        .agg(F.count("*").alias("crime_count"))
    )
    return convert_hash_keys(_with_block_shares(counts_df), keys.unpack)


def apply_block_profile_delta(
    profile: DataFrame, deleted: DataFrame, inserted: DataFrame, keys: KeyScheme
) -> DataFrame:
    """``fct_block_location_profile`` once its fact has lost some rows and gained others.

    Their balance is taken first. A block then has at most two rows per place type, so one shuffle by block is safe,
    and serves both the counts and the shares.
    """
    count_sum = F.sum("crime_count").alias("crime_count")
    deltas = [
        df.select(*_BLOCK_PROFILE_GRAIN, F.lit(sign).alias("crime_count"))
        for df, sign in ((deleted, -1), (inserted, 1))
    ]
    net_delta = (
        convert_hash_keys(union_all(deltas), keys.pack)
        .groupBy(*_BLOCK_PROFILE_GRAIN)
        .agg(count_sum)
    )
    combined_df = union_all(
        [convert_hash_keys(profile, keys.pack).select(*net_delta.columns), net_delta]
    ).repartition("block_key")
    counts_df = (
        combined_df.groupBy(*_BLOCK_PROFILE_GRAIN)
        .agg(count_sum)
        .where(F.col("crime_count") != 0)
    )
    return convert_hash_keys(_with_block_shares(counts_df), keys.unpack)


def _with_block_shares(counts_df: DataFrame) -> DataFrame:
    with_totals = counts_df.withColumn(
        "block_crime_count", F.sum("crime_count").over(Window.partitionBy("block_key"))
    )
    return with_totals.withColumn(
        "share_of_block", exact_ratio(F.col("crime_count"), F.col("block_crime_count"))
    )
