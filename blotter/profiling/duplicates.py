"""Detect duplicate records that describe the same event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.combine import union_all
from blotter.operators.components import find_connected_components
from blotter.operators.lookup import lookup
from blotter.sources.scratch import checkpoint

# Two incidents match if they have equal, non-null values in every column of any one of these keys.
DUPLICATE_MATCH_KEYS = (("case_number",), ("crime_date", "block", "iucr"))


def find_duplicate_groups(staged_df: DataFrame) -> DataFrame:
    """Group transitively matching incidents, and return each duplicate with its group's minimum id and size.

    Avoids a pairwise self-join: each incident maps to the minimum id sharing its match key, and only
    incidents that map to two different ids become edges in the graph.
    """
    match_keys_df = union_all(
        staged_df.select("crime_id", *columns).dropna()
        for columns in DUPLICATE_MATCH_KEYS
    )
    # The other match key's columns are null after the union; struct equality treats null fields as equal.
    match_keys_df = match_keys_df.select(
        "crime_id", F.struct(*match_keys_df.columns[1:]).alias("clue")
    )
    duplicate_keys_df = (
        match_keys_df.groupBy("clue")
        .agg(F.min("crime_id").alias("first_id"), F.count("*").alias("reports"))
        .where(F.col("reports") > 1)
        .drop("reports")
    )
    edges_df = checkpoint(
        lookup(match_keys_df, duplicate_keys_df, ["clue"], "inner")
        .groupBy("crime_id")
        .agg(F.min("first_id").alias("node"), F.max("first_id").alias("other"))
    )
    components_df = find_connected_components(edges_df.select("node", "other")).join(
        edges_df, ["node"]
    )
    members_df = components_df.select(
        "crime_id", F.coalesce("root", "node").alias("group_id")
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return lookup(members_df, group_sizes_df, ["group_id"], "inner").select(
        "crime_id", "group_id", "group_size"
    )
