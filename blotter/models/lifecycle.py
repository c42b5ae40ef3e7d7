"""Accumulating snapshot fact for the cases in the update feed.

Records have an arrest flag but no arrest date, so the milestone is derived from the version history:
it is the source update after which the flag stayed true.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.combine import union_all
from blotter.operators.lookup import Lookup
from blotter.schemas import VERSION_ORDER


def fct_case_lifecycle(landing_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return one row per feed id with its latest date and arrest flag, message statistics and arrest milestone.

    The milestone is set only if the case was first seen without an arrest and the flag never reverted.
    Versions are ordered as in a merge, so the later message breaks ties on ``updated_on``.
    """
    existing_df = Lookup(feed_df.select("id"), feed_df.count()).narrow(
        landing_df, ["id"]
    )
    is_arrested = F.col("arrest").eqNullSafe(True)
    version = F.struct(*VERSION_ORDER)
    has_arrest_milestone = F.col("last_open") < F.col("first_closed")
    cases_df = (
        union_all([feed_df, existing_df])
        .groupBy(F.col("id").alias("crime_id"))
        .agg(
            *[
                F.max_by(column, version).alias(column)
                for column in ("crime_date", "arrest")
            ],
            F.count_distinct("update_id").alias("messages"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.max(F.when(~is_arrested, version)).alias("last_open"),
            F.min(F.when(is_arrested, version)).alias("first_closed"),
        )
    )
    return (
        cases_df.where(F.col("messages") > 0)
        .withColumn(
            "arrest_recorded_on",
            F.when(has_arrest_milestone, F.col("first_closed.updated_on")),
        )
        .withColumn("days_to_arrest", F.datediff("arrest_recorded_on", "crime_date"))
        .drop("last_open", "first_closed")
    )
