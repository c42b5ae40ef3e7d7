"""Block-level clustering and smoothed rates that account for the small sample size of most blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analysis.composition import count_violent_crimes_by_block
from blotter.analysis.measures import aggregate
from blotter.functions.numeric import log_gamma
from blotter.models.star import StarSchema
from blotter.operators.kmeans import refine_clusters
from blotter.sources.scratch import checkpoint, checkpoint_with_metrics

MAX_PRIOR_STRENGTH = 10_000
_STRENGTH_GRID_STEPS = 1000


def block_kinds(
    star: StarSchema, num_clusters: int = 6, min_crimes: int = 20
) -> DataFrame:
    """Cluster blocks by location type distribution, seeding k-means with each block's most frequent type."""
    counts_df = aggregate(
        star, ["crime_count"], ["block", "location_type"], {"block": F.isnotnull}
    )
    # Sorts by code point, with the unknown location type last.
    sort_key = F.struct(F.isnull("location_type").alias("is_unknown"), "location_type")
    vector_entry = F.struct(
        F.xxhash64("location_type").alias("feature"),
        F.col("crime_count").alias("value"),
    )
    profiles_df = checkpoint(
        counts_df.groupBy("block")
        .agg(
            F.sum("crime_count").alias("crime_count"),
            F.collect_list(vector_entry).alias("vector"),
            F.min_by(sort_key, F.struct(-F.col("crime_count"), sort_key)).alias(
                "commonest"
            ),
        )
        .where(F.col("crime_count") >= min_crimes)
        .withColumn(
            "vector",
            F.transform(
                "vector", lambda e: e.withField("value", e.value / F.col("crime_count"))
            ),
        )
    )
    top_types_df = (
        profiles_df.groupBy("commonest")
        .count()
        .orderBy(F.desc("count"), "commonest")
        .limit(num_clusters - 1)
    )
    seed_types = top_types_df.agg(F.sort_array(F.collect_list("commonest"))).scalar()
    initial_df = profiles_df.withColumn(
        "cluster", F.array_position(seed_types, F.col("commonest")).cast("int")
    )
    return refine_clusters(
        initial_df.drop("commonest"), num_clusters
    ).withColumnRenamed("cluster", "cluster_id")


def smoothed_violent_shares(star: StarSchema, classes_df: DataFrame) -> DataFrame:
    """Shrink each block's violent crime share toward the overall share, using ``prior_strength`` pseudo-counts."""
    blocks_df, metrics = checkpoint_with_metrics(
        count_violent_crimes_by_block(star, classes_df).where(F.isnotnull("block_key")),
        share=F.try_divide(F.sum("violent_count"), F.sum("crime_count")),
    )
    prior_mean = metrics["share"] or 0.0
    strength = (
        _estimate_prior_strength(blocks_df, prior_mean) if 0 < prior_mean < 1 else 1.0
    )
    smoothed_share = (F.col("violent_count") + strength * prior_mean) / (
        F.col("crime_count") + strength
    )
    return star.label(blocks_df, ["block"]).select(
        "block",
        "crime_count",
        "violent_count",
        F.lit(strength).alias("prior_strength"),
        smoothed_share.alias("smoothed_share"),
    )


def _estimate_prior_strength(blocks_df: DataFrame, prior_mean: float) -> float:
    """Find the prior strength that maximizes the beta-binomial likelihood by searching a fine logarithmic grid.

    The log-likelihood is a sum of three terms that each depend on one count, so it is evaluated on three
    small histograms instead of on every block.
    """
    crime_count = F.col("crime_count")
    violent_count = F.col("violent_count")
    terms = [
        (violent_count, prior_mean, 1),
        (crime_count - violent_count, 1 - prior_mean, 1),
        (crime_count, 1.0, -1),
    ]
    stacked = F.stack(
        F.lit(len(terms)), *[F.lit(part) for term in terms for part in term]
    )
    histograms_df = (
        blocks_df.select(stacked.alias("n", "weight", "sign"))
        .groupBy("n", "weight", "sign")
        .count()
    )

    strength = F.pow(F.lit(MAX_PRIOR_STRENGTH), F.col("step") / _STRENGTH_GRID_STEPS)
    pseudo_count = strength * F.col("weight")
    term = (
        F.col("sign")
        * F.col("count")
        * (log_gamma(pseudo_count + F.col("n")) - log_gamma(pseudo_count))
    )
    likelihoods_df = (
        histograms_df.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(_STRENGTH_GRID_STEPS)))
        )
        .groupBy("step")
        .agg(F.sum(term).alias("log_likelihood"))
    )
    return (
        likelihoods_df.orderBy(F.desc("log_likelihood"), "step")
        .select(strength)
        .first()[0]
    )
