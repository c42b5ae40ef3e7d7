"""Source reliability profiles: inconsistent records, defaulted values and late corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.functions.numeric import total
from blotter.models.star import StarSchema
from blotter.operators.combine import melt
from blotter.operators.counting import count_conditions
from blotter.operators.lookup import Lookup
from blotter.operators.versions import get_latest_records
from blotter.schemas import LANDING_SCHEMA, VERSION_ORDER

# Valid ward and community area numbers (inclusive); area 0 means "not assigned".
WARD_RANGE = (1, 50)
COMMUNITY_AREA_RANGE = (0, 77)


def count_inconsistent_records(landing_df: DataFrame) -> DataFrame:
    """Count the records that load successfully but have inconsistent or out-of-range values, per rule."""
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    rules = {
        "year_is_not_that_of_date": F.col("year") != F.year("crime_date"),
        "changed_before_it_happened": F.col("updated_on") < F.col("crime_date"),
        "failed_position_lookup": (x == 0) & (y == 0),
        "half_a_position": (x.isNull() != y.isNull())
        | (F.isnull("latitude") != F.isnull("longitude")),
        "no_such_ward": ~F.col("ward").between(*WARD_RANGE),
        "no_such_area": ~F.col("community_area").between(*COMMUNITY_AREA_RANGE),
    }
    return count_conditions(landing_df, rules, "contradiction", "records")


def midnight_excess(star: StarSchema) -> DataFrame:
    """Estimate the share of each category's incidents recorded at 00:00 because the time is unknown.

    Times are often rounded to the hour throughout the day, so the baseline for 00:00 is the mean of 23:00 and 01:00.
    """

    def count_at_time(time_key: int) -> Column:
        return total(F.when(F.col("time_key") == time_key, F.col("crime_count")))

    excess = F.greatest(F.col("at_midnight") - F.col("expected"), F.lit(0.0))
    return (
        aggregate(star, ["crime_count"], ["primary_type", "time_key"])
        .groupBy("primary_type")
        .agg(
            F.sum("crime_count").alias("crime_count"),
            count_at_time(0).alias("at_midnight"),
            ((count_at_time(2300) + count_at_time(100)) / 2).alias("expected"),
        )
        .withColumn("unknown_time_share", excess / F.col("crime_count"))
    )


def count_column_corrections(landing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count the stored values that merging the updates would fill, clear or change, per column."""
    columns = [
        name for name in LANDING_SCHEMA.names if name not in ("id", *VERSION_ORDER)
    ]
    latest_df = get_latest_records(updates_df, ["id"], VERSION_ORDER).select(
        "id", F.struct(*LANDING_SCHEMA.names).alias("new")
    )
    candidates_df = Lookup(updates_df.select("id"), updates_df.count()).narrow(
        landing_df, ["id"]
    )
    # Compare as structs so that a null timestamp sorts before any other.
    is_newer_or_equal = F.struct("new.updated_on") >= F.struct("updated_on")
    replaced_df = candidates_df.join(latest_df.hint("merge"), "id").where(
        is_newer_or_equal
    )

    def classify_change(column: str) -> Column:
        old, new = F.col(column), F.col("new")[column]
        change_type = (
            F.when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("changed")
        )
        return F.when(~old.eqNullSafe(new), change_type)

    return (
        melt(
            replaced_df,
            [],
            {column: classify_change(column) for column in columns},
            "column_name",
            "kind",
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("replaced_records"),
            *[
                F.count_if(F.col("kind") == change_type).alias(change_type)
                for change_type in ("filled", "cleared", "changed")
            ],
        )
    )
