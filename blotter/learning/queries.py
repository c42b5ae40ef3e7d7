"""Entry points that run the ML models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.learning import areas, arrests, blocks, forecast
from blotter.learning.holdout import first_held_out_month
from blotter.models.graph import STAGING_TABLE
from blotter.models.star import DerivedStar
from blotter.sources.tables import read_source


def block_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocks into six clusters by their distribution of location types."""
    return blocks.block_kinds(DerivedStar.of(spark, data_dir))


def block_violent_share_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each block's share of violent crime, smoothed to stay reliable for blocks with few incidents."""
    crime_classes = read_source(spark, data_dir, "crime_classes")
    return blocks.smoothed_violent_shares(
        DerivedStar.of(spark, data_dir), crime_classes
    )


def arrest_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrest probability of each incident in the latest twelve months."""
    star = DerivedStar.of(spark, data_dir)
    return arrests.arrest_likelihood(
        star.table(STAGING_TABLE), first_held_out_month(star.table("dim_month"))
    )


def monthly_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual count per category for the last twelve complete months."""
    return forecast.category_forecast(DerivedStar.of(spark, data_dir))


def community_area_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing community areas, and also predict them for the latest twelve months to measure accuracy."""
    star = DerivedStar.of(spark, data_dir)
    return areas.impute_areas(
        star.table(STAGING_TABLE), first_held_out_month(star.table("dim_month"))
    )
