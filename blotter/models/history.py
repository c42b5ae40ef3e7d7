"""Type 2 slowly changing dimension for offence codes: one row per version of a code's labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import month_key
from blotter.models.dimensions import (
    LABEL_COLUMNS,
    is_current_label,
    aggregate_label_usage,
)


def get_monthly_labels(staged_df: DataFrame) -> DataFrame:
    """Return each code's labels for every month it was used, based only on that month's incidents."""
    usage_df = aggregate_label_usage(
        staged_df, per=[month_key("crime_date").alias("month_key")]
    ).repartition("iucr")
    selected_df = usage_df.withColumn(
        "is_chosen", is_current_label(["iucr", "month_key"])
    ).where("is_chosen")
    return selected_df.select("iucr", "month_key", *LABEL_COLUMNS)


def dim_crime_type_history(staged_df: DataFrame) -> DataFrame:
    """Build one version per change in a code's labels, valid until the month the next version starts."""
    window = Window.partitionBy("iucr").orderBy("month_key")
    labels = F.struct(*LABEL_COLUMNS)
    flagged_df = get_monthly_labels(staged_df).withColumn(
        "starts", ~labels.eqNullSafe(F.lag(labels).over(window))
    )
    next_start_month = F.lead("month_key").over(window)
    return flagged_df.where("starts").select(
        "iucr",
        F.row_number().over(window).alias("version_no"),
        *LABEL_COLUMNS,
        F.col("month_key").alias("valid_from_month"),
        next_start_month.alias("valid_to_month"),
        next_start_month.isNull().alias("is_current"),
    )
