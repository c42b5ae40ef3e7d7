"""K-means over sparse vectors, warm-started from an existing cluster assignment.

MLlib's k-means cannot start from an assignment and may leave clusters empty. A warm start guarantees
that the result is never worse than the initial assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import Lookup
from blotter.sources.scratch import checkpoint_with_metrics, spill_with_metrics

# Differences in squared distance below this threshold are treated as floating-point error.
_EPSILON = 1e-14


def refine_clusters(
    points_df: DataFrame, num_clusters: int, tolerance: float = 0.01
) -> DataFrame:
    """Reassign ``cluster`` until at most a ``tolerance`` fraction of points are closer to another centroid.

    ``vector`` is an array of (``feature`` bigint, ``value`` double), and the other columns identify the
    point. The result replaces the vector with the ``distance`` to the assigned centroid. An empty cluster
    is reseeded with the vector farthest from its centroid, so it stays empty only if there are too few vectors.
    """
    id_cols = [name for name in points_df.columns if name not in ("vector", "cluster")]
    points_df, metrics = checkpoint_with_metrics(
        points_df, sizes=_cluster_sizes("cluster", num_clusters)
    )
    while True:
        sizes = list(metrics["sizes"])
        points_df, metrics = spill_with_metrics(
            _with_nearest_centroid(points_df, id_cols, sizes),
            sizes=_cluster_sizes("nearest", num_clusters),
            moved=F.expr("count_if(nearest <> cluster)"),
            worst_vector=F.expr(
                "max_by(xxhash64(vector), (squared, xxhash64(vector)))"
            ),
            worst_fit=F.max("squared"),
        )
        if 0 in sizes and (metrics["worst_fit"] or 0) > _EPSILON:
            is_farthest = F.xxhash64("vector") == metrics["worst_vector"]
            points_df = points_df.withColumn(
                "cluster",
                F.when(is_farthest, sizes.index(0)).otherwise(F.col("cluster")),
            )
            points_df, metrics = checkpoint_with_metrics(
                points_df, sizes=_cluster_sizes("cluster", num_clusters)
            )
        elif metrics["moved"] > tolerance * sum(sizes):
            points_df = points_df.withColumn("cluster", F.col("nearest"))
        else:
            return points_df.selectExpr(
                *id_cols,
                "cluster",
                f"if(squared > {_EPSILON}, sqrt(squared), 0) AS distance",
            )


def _cluster_sizes(cluster_col: str, num_clusters: int) -> Column:
    return F.array(
        *[
            F.expr(f"count_if({cluster_col} = {cluster})")
            for cluster in range(num_clusters)
        ]
    )


def _with_nearest_centroid(
    points_df: DataFrame, id_cols: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Add each point's ``squared`` distance to its assigned centroid, and its ``nearest`` cluster.

    Since |x - m|^2 = |m|^2 + sum(x * (x - 2m)), only the features present in a point are joined to the centroids.
    """
    features_df = points_df.select(*id_cols, "cluster", F.inline("vector"))
    mean_cols = {
        f"mean_{cluster}": cluster for cluster, size in enumerate(sizes) if size
    }
    mean_exprs = [
        F.expr(f"sum(if(cluster = {c}, value, 0)) / {sizes[c]} AS {mean_col}")
        for mean_col, c in mean_cols.items()
    ]
    centroids_df, metrics = checkpoint_with_metrics(
        features_df.groupBy("feature").agg(F.count("*").alias("uses"), *mean_exprs),
        rows=F.count("*"),
        **{mean_col: F.expr(f"sum({mean_col} * {mean_col})") for mean_col in mean_cols},
    )
    squared_distances = [F.lit(float("inf"))] * len(sizes)
    for mean_col, cluster in mean_cols.items():
        squared_distances[cluster] = F.expr(
            f"{metrics[mean_col]!r}D + sum(value * (value - 2 * {mean_col}))"
        )
    has_closer_centroid = f"array_min(squares) < squares[cluster] - {_EPSILON}"
    nearest_expr = f"if({has_closer_centroid}, int(array_position(squares, array_min(squares))) - 1, cluster) AS nearest"
    return (
        Lookup(centroids_df, metrics["rows"])
        .join(features_df, ["feature"], "inner")
        .groupBy(*id_cols, "cluster")
        .agg(
            F.expr("sort_array(collect_list((feature, value))) AS vector"),
            F.array(*squared_distances).alias("squares"),
        )
        .selectExpr(
            *id_cols, "cluster", "vector", "squares[cluster] AS squared", nearest_expr
        )
    )
