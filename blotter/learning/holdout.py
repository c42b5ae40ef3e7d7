"""Time-based split between the training and holdout periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MONTHS = 12


def first_held_out_month(months_df: DataFrame, num_months: int = HOLDOUT_MONTHS) -> int:
    """Return the earliest ``month_key`` of the latest ``num_months`` in the month dimension, or 0 if it is empty."""
    latest_months = (
        months_df.select("month_key").orderBy(F.desc("month_key")).take(num_months)
    )
    return latest_months[-1].month_key if latest_months else 0
