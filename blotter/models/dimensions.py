"""The ten dimension tables.

Members are deduplicated before their keys are hashed or their attributes derived. Rollup dimensions are built
from their base dimension rather than from the incidents, which keeps the two consistent.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from blotter.functions import calendar
from blotter.functions.keys import HEX_KEYS, UNASSIGNED_AREA, KeyScheme, area_key
from blotter.operators.combine import distinct_grouping_sets
from blotter.sources.scratch import spill

LABEL_COLUMNS = ("primary_type", "description", "fbi_code")
ZONE_COLUMNS = ("beat", "district", "ward", "community_area")
MINUTES_PER_DAY = 24 * 60

# These dimensions only need the distinct values of the listed staging columns.
_MEMBER_COLUMNS = {
    "dim_date": ("crime_date",),
    "dim_location": ZONE_COLUMNS,
    "dim_community_area": ZONE_COLUMNS,
    "dim_location_type": ("location_description",),
    "dim_block": ("block",),
}


def extract_dimension_members(
    staged: DataFrame, models: Collection[str]
) -> dict[str, DataFrame]:
    """For each model that can share a single scan of ``staged``, return the distinct rows it can read instead."""
    required_cols = {
        model: columns for model, columns in _MEMBER_COLUMNS.items() if model in models
    }
    if len(required_cols) < 2:
        return {}
    grouping_sets = list(dict.fromkeys(required_cols.values()))
    members = spill(
        distinct_grouping_sets(
            staged.withColumn("crime_date", F.col("crime_date").cast("date")),
            grouping_sets,
            "_set",
        )
    )
    return {
        model: members.where(F.col("_set") == grouping_sets.index(cols)).select(*cols)
        for model, cols in required_cols.items()
    }


def dim_date(staged: DataFrame) -> DataFrame:
    """One row for each day that has an incident."""
    day = F.col("day")
    days = staged.select(F.col("crime_date").cast("date").alias("day")).distinct()
    return days.select(
        calendar.date_key(day).alias("date_key"),
        *calendar.derive_attributes(day, calendar.DAY_ATTRIBUTES),
    )


def dim_month(dates: DataFrame) -> DataFrame:
    """One row for each month that has a day in the date dimension."""
    month_key = calendar.coarser_key("date_key")
    first_day = calendar.first_day(month_key).alias("first_day_of_month")
    return dates.select(
        month_key.alias("month_key"), first_day, *calendar.MONTH_ATTRIBUTES
    ).distinct()


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """One row for every minute of the day, whether or not anything happened in it."""
    minutes = spark.range(0, MINUTES_PER_DAY, numPartitions=1)
    time_keys = minutes.selectExpr("CAST(id DIV 60 * 100 + id % 60 AS INT) AS time_key")
    return time_keys.select(
        "time_key",
        *calendar.derive_attributes(F.col("time_key"), calendar.MINUTE_ATTRIBUTES),
    )


def dim_hour(minutes: DataFrame) -> DataFrame:
    """One row per hour, as its first minute describes it, so the midnight flag covers all of hour 0."""
    return minutes.where(F.col("minute") == 0).select(
        F.col("hour_24").alias("hour_key"),
        "hour_24",
        "day_part",
        "is_midnight_default",
        F.col("time_label").alias("hour_label"),
    )


def aggregate_label_usage(
    staged: DataFrame, per: Sequence[Column] = (), measures: Sequence[Column] = ()
) -> DataFrame:
    """Compute the incident count and first and last occurrence for each offence code and label combination.

    ``per`` adds grouping columns, such as the month, and ``measures`` adds aggregate expressions.
    """
    return (
        staged.where(F.col("iucr").isNotNull())
        .groupBy("iucr", *per, *LABEL_COLUMNS)
        .agg(
            F.count("*").alias("crime_count"),
            F.min("crime_date").alias("first_seen"),
            F.max("crime_date").alias("last_seen"),
            *measures,
        )
    )


def label_precedence_window(
    partition_cols: Sequence[str],
    last_seen_col: str = "last_seen",
    count_col: str = "crime_count",
) -> WindowSpec:
    """Return a window that orders labels by most recent use, then by highest count, then by label value.

    Recency comes first so that a new label outranks a retired one with a longer history.
    """
    return Window.partitionBy(*partition_cols).orderBy(
        F.desc(last_seen_col), F.desc(count_col), *map(F.asc_nulls_last, LABEL_COLUMNS)
    )


def is_current_label(partition_cols: Sequence[str] = ("iucr",)) -> Column:
    """Flag the top-ranked ``aggregate_label_usage`` row in each window partition."""
    return F.row_number().over(label_precedence_window(partition_cols)) == 1


def dim_crime_type(staged: DataFrame, keys: KeyScheme = HEX_KEYS) -> DataFrame:
    """One row per offence code, with its current labels, which also apply to its whole past."""
    return current_crime_types(aggregate_label_usage(staged), keys)


def current_crime_types(label_usage: DataFrame, keys: KeyScheme) -> DataFrame:
    """Build ``dim_crime_type`` (SCD Type 1) from the ``crime_count`` and ``last_seen`` of each code and label combination."""
    current_labels = label_usage.withColumn("is_current", is_current_label()).where(
        "is_current"
    )
    return current_labels.select(
        keys.natural("iucr").alias("crime_type_key"), "iucr", *LABEL_COLUMNS
    )


def dim_crime_category(crime_types: DataFrame, keys: KeyScheme = HEX_KEYS) -> DataFrame:
    """One row per category that is current for some code; retired names have no row."""
    categories = crime_types.select("primary_type").dropna().distinct()
    return categories.select(
        keys.natural("primary_type").alias("crime_category_key"), "primary_type"
    )


def dim_location(staged: DataFrame, keys: KeyScheme = HEX_KEYS) -> DataFrame:
    """One row per combination of the four zones, which overlap and so form no hierarchy. Null is a value."""
    return (
        staged.select(*ZONE_COLUMNS)
        .distinct()
        .select(keys.composite(*ZONE_COLUMNS).alias("location_key"), *ZONE_COLUMNS)
    )


def dim_location_type(staged: DataFrame, keys: KeyScheme = HEX_KEYS) -> DataFrame:
    """One row per kind of place, and an unknown member for the incidents that name none."""
    location_types = _distinct_with_null_row(
        staged.select(F.col("location_description").alias("location_type"))
    )
    return location_types.select(
        keys.or_unknown("location_type").alias("location_type_key"),
        "location_type",
        F.isnull("location_type").alias("is_unknown"),
    )


def dim_block(staged: DataFrame, keys: KeyScheme = HEX_KEYS) -> DataFrame:
    """One row per block address. This is the one dimension that keeps growing with the data."""
    blocks = staged.select("block").dropna().distinct()
    return blocks.select(keys.natural("block").alias("block_key"), "block")


def dim_community_area(staged: DataFrame) -> DataFrame:
    """One row per community area. Missing and "not assigned" are separate members, both flagged unknown."""
    area = F.col("community_area")
    return _distinct_with_null_row(staged.select(area.cast("int"))).select(
        area_key(area).alias("community_area_key"),
        area,
        lacks_area(area).alias("is_unknown"),
    )


def lacks_area(area: Column) -> Column:
    """Return whether the community area is null or "not assigned"."""
    return area.isNull() | (area == UNASSIGNED_AREA)


def _distinct_with_null_row(df: DataFrame) -> DataFrame:
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select(F.lit(None))
    return df.union(null_row).distinct()
