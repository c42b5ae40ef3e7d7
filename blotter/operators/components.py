"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill_with_metrics


def find_connected_components(edges_df: DataFrame) -> Lookup:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes get no row of their own.

    ``edges_df`` has two bigint columns. In each iteration, every node takes its smallest lower-numbered
    neighbour as its parent. The edge to the parent is redirected to the grandparent, and every other edge
    moves to the parents of its endpoints (connect, shortcut and alter; Liu and Tarjan, 2019). Path lengths
    halve per iteration. Adjacency lists are never collected, so a high-degree node costs no more than its edges.
    """
    src_col, dst_col = edges_df.columns
    links_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    links_df = (
        links_df.where("node <> root").distinct().withColumn("moved", F.lit(True))
    )
    while True:
        links_df, metrics = spill_with_metrics(
            links_df, links=F.count("*"), moved=F.count_if("moved")
        )
        if not metrics["moved"]:
            return Lookup(links_df.drop("moved"), metrics["links"])
        links_df = _contract_edges(links_df.drop("moved"), metrics["links"])


def _contract_edges(links_df: DataFrame, link_count: int) -> DataFrame:
    parents_df = links_df.groupBy("node").agg(F.min("root").alias("parent"))
    joined_df = Lookup(parents_df, link_count).join(links_df, ["node"])
    joined_df = Lookup(parents_df.toDF("root", "root_parent"), link_count).join(
        joined_df, ["root"]
    )
    return (
        joined_df.selectExpr(
            "if(root = parent, node, parent) AS near",
            "coalesce(root_parent, root) AS far",
            "root <> parent OR root_parent IS NOT NULL AS moved",
        )
        .where("near <> far")
        .groupBy(
            F.greatest("near", "far").alias("node"),
            F.least("near", "far").alias("root"),
        )
        .agg(F.max("moved").alias("moved"))
    )
