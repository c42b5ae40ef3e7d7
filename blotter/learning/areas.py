"""Impute missing community areas by plurality vote of the most similar labeled incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import month_key
from blotter.functions.keys import UNASSIGNED_AREA
from blotter.operators.lookup import lookup

CELL_FEET = 330

# Feature sets to match on, most predictive first. The first one with a match in the training data determines
# the prediction. The empty set is a fallback that matches every incident.
FEATURE_SETS = (
    ("block", "cell_x", "cell_y"),
    ("block",),
    ("cell_x", "cell_y"),
    ("beat", "ward"),
    ("beat",),
    ("ward",),
    ("district",),
    (),
)
# Minimum votes for a grid cell within a block to override the block-level prediction.
MIN_VOTES_WITHIN_BLOCK = 5


def impute_areas(staged_df: DataFrame, holdout_start_month: int) -> DataFrame:
    """Predict the community area for unlabeled incidents and for those held out from ``holdout_start_month`` on."""
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    has_coordinates = (x != 0) | (y != 0)
    is_labeled = F.coalesce(F.col("community_area") != UNASSIGNED_AREA, F.lit(False))
    incidents_df = staged_df.withColumns(
        {
            "cell_x": F.when(has_coordinates, F.floor(x / CELL_FEET)),
            "cell_y": F.when(has_coordinates, F.floor(y / CELL_FEET)),
            "is_holdout": is_labeled & (month_key("crime_date") >= holdout_start_month),
        }
    )
    is_training = is_labeled & ~F.col("is_holdout")
    incident_columns = ["crime_id", "is_holdout", "community_area"]
    feature_keys_df = _explode_feature_keys(
        incidents_df.where(~is_training), incident_columns
    ).drop("rank")
    return (
        lookup(
            feature_keys_df,
            _most_frequent_areas(incidents_df.where(is_training)),
            ["clue"],
        )
        .groupBy(*incident_columns)
        .agg(F.min_by("winner", "rank").alias("predicted_area"))
    )


def _most_frequent_areas(training_df: DataFrame) -> DataFrame:
    """Return the most frequent area for each feature key, breaking ties by lowest area number.

    Incidents with identical features are pre-aggregated before the keys are exploded.
    """
    feature_columns = sorted(
        {column for feature_set in FEATURE_SETS for column in feature_set}
    )
    votes = F.col("votes")
    counts_df = training_df.groupBy(*feature_columns, "community_area").count()
    return (
        _explode_feature_keys(counts_df, ["community_area", "count"])
        .groupBy("rank", "clue", "community_area")
        .agg(F.sum("count").alias("votes"))
        .where((F.col("rank") > 0) | (votes >= MIN_VOTES_WITHIN_BLOCK))
        .groupBy("rank", "clue")
        .agg(
            F.min_by("community_area", F.struct(-votes, "community_area")).alias(
                "winner"
            )
        )
    )


def _explode_feature_keys(
    df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per feature set that has no null values.

    ``clue`` holds the hashed feature key and ``rank`` holds the set's index in ``FEATURE_SETS``.
    """

    def hash_features(rank: int, columns: Sequence[str]) -> Column:
        is_complete = F.lit(True)
        for column in columns:
            is_complete &= F.isnotnull(column)
        return F.when(is_complete, F.xxhash64(F.lit(rank), *columns))

    feature_keys = F.array(
        *[hash_features(rank, columns) for rank, columns in enumerate(FEATURE_SETS)]
    )
    return df.select(
        *passthrough_columns, F.posexplode(feature_keys).alias("rank", "clue")
    ).where(F.isnotnull("clue"))
