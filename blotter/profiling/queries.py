"""Profiling queries that run against the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.models.queries import stg_crimes
from blotter.models.star import DerivedStar
from blotter.profiling import design, duplicates, geography, reliability, sketches
from blotter.sources.scratch import create_scratch_dir
from blotter.sources.store import TableStore
from blotter.sources.tables import read_source


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offence codes that have had more than one set of labels."""
    return design.label_drift(stg_crimes(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing areas and location types, placeholder values and default times."""
    return design.count_missing_values(stg_crimes(spark, data_dir))


def coordinate_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the x/y coordinates and latitude/longitude carry the same information."""
    return design.coordinate_redundancy(stg_crimes(spark, data_dir))


def grain_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of six candidate dimensions and rollups."""
    return design.profile_grain_sizes(DerivedStar.of(spark, data_dir))


def geography_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk between beats, districts, wards and community areas."""
    return geography.geography_overlap(stg_crimes(spark, data_dir))


def boundary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks that change zone year over year."""
    return geography.boundary_drift(stg_crimes(spark, data_dir))


def record_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each consistency rule."""
    return reliability.count_inconsistent_records(
        read_source(spark, data_dir, "crimes")
    )


def midnight_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each category's incidents whose time was defaulted to midnight."""
    return reliability.midnight_excess(DerivedStar.of(spark, data_dir))


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the update feed's corrections per column, showing which published metrics are likely to change."""
    landing_df = read_source(spark, data_dir, "crimes")
    updates_df = read_source(spark, data_dir, "crime_updates")
    return reliability.count_column_corrections(landing_df, updates_df)


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of duplicate records that describe the same event."""
    return duplicates.find_duplicate_groups(stg_crimes(spark, data_dir))


def approx_distinct_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct blocks at four grains from one stored HLL sketch per month and offence code."""
    star = DerivedStar.of(spark, data_dir)
    store = TableStore(spark, create_scratch_dir(spark))
    sketches.write_block_sketches(star, store)
    return sketches.distinct_blocks(star, store)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null, null and approximate distinct counts of each landing column."""
    return sketches.profile_columns(read_source(spark, data_dir, "crimes"))


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate update lag quantiles, which indicate the lookback window a refresh needs."""
    return sketches.update_lag_quantiles(read_source(spark, data_dir, "crimes"))


def approx_heavy_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the blocks that account for at least 1% of a category's incidents."""
    return sketches.find_heavy_hitter_blocks(DerivedStar.of(spark, data_dir))
