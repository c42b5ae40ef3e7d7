"""Data quality queries that run against the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.keys import HASH_KEY_COLUMNS, HEX_KEYS, convert_hash_keys
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    HOURLY_FACT,
    LANDING_TABLE,
    MONTHLY_FACT,
)
from blotter.models.star import DerivedStar
from blotter.operators.combine import union_all
from blotter.plans.build import build_scratch_warehouse
from blotter.plans.merge import preview_merge
from blotter.quality import checks, suite
from blotter.sources.tables import read_source


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count the failures of each of its 74 checks."""
    return suite.quality_report(build_scratch_warehouse(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing records with a null date and the incidents with a null foreign key."""
    star = DerivedStar.of(spark, data_dir)
    null_dates_df = checks.find_null_values(
        star.table(LANDING_TABLE), ["crime_date"], "id"
    ).withColumnRenamed("id", "crime_id")
    null_keys_df = checks.find_null_values(
        star.table(ATOMIC_FACT), FOREIGN_KEYS[ATOMIC_FACT], "crime_id"
    )
    violations_by_model = {LANDING_TABLE: null_dates_df, ATOMIC_FACT: null_keys_df}
    return union_all(
        df.select(F.lit(model).alias("model"), "*")
        for model, df in violations_by_model.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the update feed that are missing from the dimensions built from ``crimes``."""
    star = DerivedStar.of(spark, data_dir)
    incoming_df = DerivedStar(read_source(spark, data_dir, "crime_updates")).table(
        ATOMIC_FACT
    )
    dimensions = {
        key: star.table(DIMENSION_BY_KEY[key]) for key in FOREIGN_KEYS[ATOMIC_FACT]
    }
    key = F.col("key_value")
    published_key = F.when(
        F.col("column_name").isin(*HASH_KEY_COLUMNS), HEX_KEYS.digest(key)
    ).otherwise(key)
    return checks.find_orphaned_keys(incoming_df, dimensions, "crime_id").withColumn(
        "key_value", published_key
    )


def check_cumulative_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offence codes whose running total from ``crimes`` is stale after merging the update feed."""
    landing_df = read_source(spark, data_dir, "crimes")
    fact_df = DerivedStar(
        preview_merge(landing_df, read_source(spark, data_dir, "crime_updates"))
    ).table(ATOMIC_FACT)
    return convert_hash_keys(
        checks.find_cumulative_mismatches(
            DerivedStar(landing_df).table(CUMULATIVE_FACT), fact_df
        ),
        HEX_KEYS.digest,
    )


def check_monthly_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly snapshot with the atomic fact."""
    return _reconcile_rollup(spark, data_dir, MONTHLY_FACT)


def check_area_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the area snapshot with the atomic fact. The snapshot drops incidents without an offence code."""
    return _reconcile_rollup(spark, data_dir, AREA_FACT)


def check_hourly_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly profile with the atomic fact."""
    return _reconcile_rollup(spark, data_dir, HOURLY_FACT)


def check_block_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the block profile with the atomic fact."""
    return _reconcile_rollup(spark, data_dir, BLOCK_PROFILE_FACT)


def check_months_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which any of the three monthly snapshots differs from the atomic fact."""
    star = DerivedStar.of(spark, data_dir)
    snapshots = {
        name: star.table(name) for name in (MONTHLY_FACT, CUMULATIVE_FACT, AREA_FACT)
    }
    return checks.find_unreconciled_months(snapshots, star.table(ATOMIC_FACT))


def _reconcile_rollup(
    spark: SparkSession, data_dir: str, rollup_name: str
) -> DataFrame:
    star = DerivedStar.of(spark, data_dir)
    return checks.reconcile_totals(
        {rollup_name: star.table(rollup_name)}, star.table(ATOMIC_FACT)
    )
