"""Deterministic sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lookup import lookup


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum (all rows if it has fewer), adding ``stratum_size`` and ``weight``.

    The rows with the lowest hashes of the unique ``key`` are selected, regardless of input order. Only
    candidates below a hash threshold are shuffled and sorted (Meng, 2013). The threshold leaves enough
    margin that the probability of undersampling a stratum is below e^-100.
    """
    df = df.withColumn("_stratum", F.struct(*strata))
    sized_df = lookup(
        df,
        df.groupBy("_stratum").agg(F.count("*").alias("stratum_size")),
        ["_stratum"],
        "inner",
    )
    key_hash = F.xxhash64(F.lit(seed), key)
    expected_candidates = sample_size + 100 + math.sqrt(100 * (100 + 2 * sample_size))
    return (
        sized_df.where(
            key_hash / 2.0**64 + 0.5 <= expected_candidates / F.col("stratum_size")
        )
        .withColumn(
            "_draw",
            F.row_number().over(Window.partitionBy("_stratum").orderBy(key_hash, key)),
        )
        .where(F.col("_draw") <= sample_size)
        .withColumn(
            "weight",
            F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size)),
        )
        .drop("_stratum", "_draw")
    )
