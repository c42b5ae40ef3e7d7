"""Standalone queries that compute each model directly from the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.calendar import coarser_key, time_key
from blotter.functions.keys import HEX_KEYS
from blotter.models import history, lifecycle, staging
from blotter.models.dimensions import ZONE_COLUMNS
from blotter.models.star import DerivedStar
from blotter.sources.tables import read_source


def stg_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records that have a crime date."""
    return staging.stg_crimes(read_source(spark, data_dir, "crimes"))


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's date, time, month and hour keys."""
    keys_df = stg_crimes(spark, data_dir).select(
        "crime_id", "date_key", time_key("crime_date").alias("time_key")
    )
    return keys_df.withColumns(
        {"month_key": coarser_key("date_key"), "hour_key": coarser_key("time_key")}
    )


def natural_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's offence code and block with their hash keys. Null values get null keys."""
    key_exprs = {
        "crime_type_key": HEX_KEYS.natural("iucr"),
        "block_key": HEX_KEYS.natural("block"),
    }
    return (
        stg_crimes(spark, data_dir)
        .select("crime_id", "iucr", "block")
        .withColumns(key_exprs)
    )


def composite_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's four zone columns with their composite hash key."""
    return stg_crimes(spark, data_dir).select(
        "crime_id",
        *ZONE_COLUMNS,
        HEX_KEYS.composite(*ZONE_COLUMNS).alias("location_key")
    )


def unknown_member_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's location type with its key, using the unknown member's key for nulls."""
    key = HEX_KEYS.or_unknown("location_description").alias("location_type_key")
    return stg_crimes(spark, data_dir).select("crime_id", "location_description", key)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with at least one incident."""
    return DerivedStar.of(spark, data_dir).mart("dim_date")


def dim_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with at least one incident."""
    return DerivedStar.of(spark, data_dir).mart("dim_month")


def dim_crime_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offence codes with their current labels."""
    return DerivedStar.of(spark, data_dir).mart("dim_crime_type")


def dim_crime_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each offence code's labels with its validity period in months."""
    return history.dim_crime_type_history(stg_crimes(spark, data_dir))


def dim_crime_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current offence categories."""
    return DerivedStar.of(spark, data_dir).mart("dim_crime_category")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combinations of beat, district, ward and community area."""
    return DerivedStar.of(spark, data_dir).mart("dim_location")


def dim_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location types, including the unknown member."""
    return DerivedStar.of(spark, data_dir).mart("dim_location_type")


def dim_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block addresses."""
    return DerivedStar.of(spark, data_dir).mart("dim_block")


def dim_community_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community areas, including the unknown member."""
    return DerivedStar.of(spark, data_dir).mart("dim_community_area")


def fct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident with its six foreign keys."""
    return DerivedStar.of(spark, data_dir).mart("fct_crimes")


def fct_monthly_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts and distinct block counts per month and offence code."""
    return DerivedStar.of(spark, data_dir).mart("fct_monthly_crime_types")


def fct_crime_types_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense monthly series with running totals for each offence code."""
    return DerivedStar.of(spark, data_dir).mart("fct_crime_types_cumulative")


def fct_monthly_area_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per month, community area and current category."""
    return DerivedStar.of(spark, data_dir).mart("fct_monthly_area_crimes")


def fct_hourly_crime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per hour, offence code and day of week."""
    return DerivedStar.of(spark, data_dir).mart("fct_hourly_crime_profile")


def fct_block_location_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's incident counts and shares by location type."""
    return DerivedStar.of(spark, data_dir).mart("fct_block_location_profile")


def fct_case_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case in the feed with its message statistics and the days until its arrest was recorded."""
    landing_df = read_source(spark, data_dir, "crimes")
    feed_df = read_source(spark, data_dir, "crime_updates")
    return lifecycle.fct_case_lifecycle(landing_df, feed_df)
