"""Point-in-time counts, historical category labels, and counts restated on current ward boundaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import month_key
from blotter.functions.numeric import total
from blotter.models.dimensions import (
    LABEL_COLUMNS,
    label_precedence_window,
    aggregate_label_usage,
)
from blotter.models.facts import incident_counts, summed_counts
from blotter.operators.combine import union_all
from blotter.operators.lookup import Lookup
from blotter.operators.series import densify, running_total
from blotter.schemas import VERSION_ORDER
from blotter.sources.scratch import checkpoint, checkpoint_with_metrics

_INITIAL_LOAD_SEQUENCE = 0


def historic_categories(staged_df: DataFrame) -> DataFrame:
    """Return monthly counts by each offence code's category in that month and its current category.

    A single scan counts incidents per code, month and label set. Both categories are derived from those
    counts, using the same precedence rule as the two offence dimensions.
    """
    flag_counts = [
        F.count_if(flag).alias(f"{flag}_count") for flag in ("arrest", "domestic")
    ]
    label_window = Window.partitionBy("iucr", *LABEL_COLUMNS)
    first_category = F.first("primary_type")
    return (
        aggregate_label_usage(
            staged_df,
            per=[month_key("crime_date").alias("month_key")],
            measures=flag_counts,
        )
        .repartition("iucr")
        .withColumn(
            "historic_type",
            first_category.over(label_precedence_window(["iucr", "month_key"])),
        )
        .withColumn("last_ever", F.max("last_seen").over(label_window))
        .withColumn("uses_ever", F.sum("crime_count").over(label_window))
        .withColumn(
            "current_type",
            first_category.over(
                label_precedence_window(["iucr"], "last_ever", "uses_ever")
            ),
        )
        .groupBy("month_key", "historic_type", "current_type")
        .agg(*summed_counts())
    )


def monthly_counts_as_known(landing_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return monthly totals and their ``revision`` as of the end of each month in which the feed sent updates.

    The landing table is counted once. Each version that becomes the latest for its id then adds one to its own
    month and subtracts one from the previous version's, so the cost does not grow with the number of cut-offs.
    """
    updates_df = feed_df.groupBy("id", month_key("sent_at").alias("known_month")).agg(
        F.max(_version_struct()).alias("version")
    )
    updates_df, metrics = checkpoint_with_metrics(updates_df, rows=F.count("*"))
    initial_df = landing_df.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "known_month": F.lit(_INITIAL_LOAD_SEQUENCE),
        }
    )
    initial_df = initial_df.select(
        "id", "known_month", _version_struct().alias("version")
    )
    matched_df = Lookup(updates_df.select("id"), metrics["rows"]).join(
        initial_df, ["id"], "left_semi", skewed=False
    )

    preceding_window = (
        Window.partitionBy("id")
        .orderBy("known_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas_df = (
        updates_df.unionByName(matched_df)
        .withColumn("replaced", F.max("version").over(preceding_window))
        .where(F.col("known_month") != _INITIAL_LOAD_SEQUENCE)
        .where(F.isnull("replaced") | (F.col("version") > F.col("replaced")))
        .select(
            "known_month",
            F.stack(F.lit(2), "version", F.lit(1), "replaced", F.lit(-1)).alias(
                "version", "sign"
            ),
        )
    )
    revisions_df = checkpoint(
        union_all([initial_df.withColumn("sign", F.lit(1)), deltas_df])
        .where(F.isnotnull("version.month_key"))
        .groupBy("known_month", F.col("version.month_key").alias("month_key"))
        .agg(
            F.sum("sign").alias("revision"),
            F.sum(F.when(F.col("version.arrest"), F.col("sign"))).alias("arrests"),
        )
    )
    cutoffs_df = union_all(
        [updates_df.select("known_month"), revisions_df.select("known_month")]
    )
    return (
        densify(revisions_df, revisions_df.select("month_key").distinct(), cutoffs_df)
        .withColumn(
            "crime_count", running_total("revision", ["month_key"], ["known_month"])
        )
        .withColumn(
            "arrest_count", running_total("arrests", ["month_key"], ["known_month"])
        )
        .where(
            (F.col("known_month") != _INITIAL_LOAD_SEQUENCE)
            & ((F.col("crime_count") > 0) | (F.col("revision") != 0))
        )
        .select("known_month", "month_key", "crime_count", "arrest_count", "revision")
    )


def _version_struct() -> Column:
    """Build a struct of a version's month and arrest flag, led by the ordering fields so the latest sorts last."""
    return F.struct(
        *VERSION_ORDER, month_key("crime_date").alias("month_key"), "arrest"
    )


def counts_on_current_wards(staged_df: DataFrame) -> DataFrame:
    """Return yearly counts by each block's current ward, so ward boundaries are consistent across years.

    A block's current ward is its most recently reported one, with ties broken by highest frequency and then
    lowest ward number. Incidents with no block, or whose block never had a ward, form a null group.
    ``moved_count`` counts incidents reported in a different ward, and ``filled_count`` those reported without one.
    """
    ward = F.col("ward")
    current_ward = F.col("current_ward")
    crimes = F.col("crime_count")
    ward_window = Window.partitionBy("block", "ward")
    precedence = F.when(
        F.isnotnull("block") & ward.isNotNull(),
        F.struct("last_used", "uses", -ward.cast("int")),
    )
    return (
        staged_df.groupBy("block", "ward", F.year("crime_date").alias("year"))
        .agg(*incident_counts(), F.max("crime_date").alias("last_seen"))
        .repartition("block")
        .withColumns(
            {
                "last_used": F.max("last_seen").over(ward_window),
                "uses": F.sum(crimes).over(ward_window),
            }
        )
        .withColumn(
            "current_ward", F.max_by(ward, precedence).over(Window.partitionBy("block"))
        )
        .groupBy("year", "current_ward")
        .agg(
            *summed_counts(),
            total(F.when(ward != current_ward, crimes)).alias("moved_count"),
            total(F.when(ward.isNull() & current_ward.isNotNull(), crimes)).alias(
                "filled_count"
            ),
        )
    )
