"""Approximate profiles that shuffle bounded-size sketches instead of raw values."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from blotter.functions.calendar import coarser_key, seconds_between
from blotter.models.graph import ATOMIC_FACT
from blotter.models.star import StarSchema
from blotter.operators.lookup import lookup
from blotter.sources.catalog import quote_identifier
from blotter.sources.store import TableStore

BLOCK_SKETCHES = "block_sketches"

# 2^13 HLL registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
LAG_PERCENTILES = (50, 90, 99)
# A KLL sketch of size k retains about 3k values; at this size the rank error is about 0.03%.
QUANTILE_SKETCH_SIZE = 8_192
# When all tasks sketch the same few groups, pre-merge their sketches in this many buckets before the final merge.
MERGE_BUCKETS = 512


def write_block_sketches(star: StarSchema, store: TableStore) -> None:
    """Write the incident count and an HLL sketch of blocks per month and offence code.

    Unlike distinct counts, sketches can be rolled up.
    """
    sketches_df = (
        star.labelled(ATOMIC_FACT, ["month_key"], coded_only=True)
        .groupBy("month_key", "crime_type_key")
        .agg(
            F.count("*").alias("crime_count"),
            F.hll_sketch_agg("block_key", SKETCH_BITS).alias("blocks"),
        )
    )
    # Store the natural key instead of the surrogate key so the table stays valid after a key migration.
    store.overwrite(
        BLOCK_SKETCHES, star.label(sketches_df, ["iucr"]).drop("crime_type_key")
    )


def distinct_blocks(star: StarSchema, store: TableStore) -> DataFrame:
    """Estimate distinct blocks from the stored sketches by year, by current category, by both and overall."""
    group_cols = ["year", "primary_type"]
    grains = F.lit(["year_category", "year", "category", "all"])
    agg_exprs = [
        F.sum("crime_count").alias("crime_count"),
        F.hll_union_agg("blocks").alias("blocks"),
    ]
    return (
        lookup(
            store.read(BLOCK_SKETCHES),
            star.table("dim_crime_type").select("iucr", "primary_type"),
            ["iucr"],
        )
        .withColumn("year", coarser_key("month_key"))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .cube(*group_cols)
        .agg(F.get(grains, F.grouping_id().cast("int")).alias("grain"), *agg_exprs)
        .select(
            "grain",
            *group_cols,
            "crime_count",
            F.hll_sketch_estimate("blocks").alias("distinct_blocks"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null and null counts and approximate distinct count in one pass."""
    partial_aggs = [F.count("*").alias("rows")]
    profile_exprs = []
    for index, name in enumerate(df.columns):
        column = quote_identifier(name)
        non_null_sql = f"coalesce(sum(filled_{index}), 0)"
        partial_aggs += [
            F.expr(f"count({column}) AS filled_{index}"),
            F.expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS + 1}) AS sketch_{index}"
            ),
        ]
        distinct_sql = (
            f"least(hll_sketch_estimate(hll_union_agg(sketch_{index})), {non_null_sql})"
        )
        profile_exprs += [
            F.lit(name),
            *map(
                F.expr,
                [
                    non_null_sql,
                    f"coalesce(sum(rows), 0) - {non_null_sql}",
                    distinct_sql,
                ],
            ),
        ]
    profile_df = (
        _group_by_merge_bucket(df)
        .agg(*partial_aggs)
        .agg(F.stack(F.lit(len(df.columns)), *profile_exprs))
    )
    return profile_df.toDF("column_name", "filled_rows", "null_rows", "distinct_values")


def update_lag_quantiles(landing_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds between an incident and its last update, per year."""
    lag = seconds_between(F.col("crime_date"), F.col("updated_on"))
    lags_df = landing_df.select(
        F.year("crime_date").alias("year"), lag.alias("lag")
    ).where(F.isnotnull("lag"))
    quantile_exprs = [
        f"kll_sketch_get_quantile_bigint(sketch, {p / 100}d) AS p{p}_seconds"
        for p in LAG_PERCENTILES
    ]
    return (
        _group_by_merge_bucket(lags_df, "year")
        .agg(
            F.count("*").alias("crimes"),
            F.expr(f"kll_sketch_agg_bigint(lag, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .groupBy("year")
        .agg(
            F.sum("crimes").alias("crimes"),
            F.expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
        .selectExpr("year", "crimes AS crime_count", *quantile_exprs)
    )


def find_heavy_hitter_blocks(star: StarSchema, min_share: float = 0.01) -> DataFrame:
    """Return every block with at least ``min_share`` of a category's incidents, and none with under half that.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. The sketch is sized
    for an error of a quarter of ``min_share``, and the threshold is set midway between the two bounds.
    """
    num_counters = round(4 * 3.5 / min_share)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {round(2 / min_share)})"
    )
    incidents_df = star.labelled(
        ATOMIC_FACT, ["primary_type", "block"], coded_only=True
    )
    return (
        _group_by_merge_bucket(
            incidents_df.select("primary_type", "block").dropna(), "primary_type"
        )
        .agg(
            F.count("*").alias("crimes"),
            F.expr(f"approx_top_k_accumulate(block, {num_counters})").alias("sketch"),
        )
        .groupBy("primary_type")
        .agg(F.sum("crimes").alias("category_crimes"), top_k.alias("top"))
        .select(
            "primary_type",
            "category_crimes",
            F.inline("top").alias("block", "estimated_crimes"),
        )
        .where(F.col("estimated_crimes") >= 0.75 * min_share * F.col("category_crimes"))
        .select("primary_type", "block", "category_crimes", "estimated_crimes")
    )


def _group_by_merge_bucket(df: DataFrame, *group_cols: str) -> GroupedData:
    return df.withColumn("_lot", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *group_cols, "_lot"
    )
