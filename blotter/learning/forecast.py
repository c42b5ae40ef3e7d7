"""Forecast monthly incidents per category a year ahead, using a recent trend with multiplicative seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.functions.calendar import month_index
from blotter.learning.holdout import HOLDOUT_MONTHS
from blotter.models.star import StarSchema
from blotter.operators.series import densify
from blotter.sources.scratch import checkpoint_with_metrics

# Half-life of the exponentially decaying weights used to fit the trend.
HALF_LIFE_MONTHS = 18
# Incident count at which a category's own seasonal factor gets the same weight as the citywide factor.
SEASON_PRIOR_CRIMES = 200


def category_forecast(star: StarSchema, horizon: int = HOLDOUT_MONTHS) -> DataFrame:
    """Forecast the last ``horizon`` complete months from earlier history and return them with the actual counts."""
    counts_df, metrics = checkpoint_with_metrics(
        aggregate(star, ["crime_count"], ["month_key", "primary_type"]),
        months=F.collect_set("month_key"),
    )
    holdout_months = sorted(metrics["months"])[-horizon - 1 : -1] or [0]
    complete_months_df = counts_df.where(
        F.col("month_key") <= holdout_months[-1]
    ).select("month_key")
    months_ahead = month_index(F.col("month_key")) - month_index(
        F.lit(holdout_months[0])
    )
    series_df = densify(
        counts_df,
        counts_df.select("primary_type").dropna().distinct(),
        complete_months_df,
    ).withColumns(
        {"t": months_ahead, "history": F.when(months_ahead < 0, F.col("crime_count"))}
    )
    forecast = F.greatest(F.col("trend") * F.col("season"), F.lit(0.0))
    return (
        _with_trend(_with_seasonality(series_df))
        .where(F.col("t") >= 0)
        .select(
            "month_key",
            "primary_type",
            F.col("crime_count").alias("actual_count"),
            forecast.alias("forecast"),
        )
    )


def _with_seasonality(series_df: DataFrame) -> DataFrame:
    """Add ``season``: each calendar month's ratio to a 12-month moving average, shrunk toward the citywide factor."""
    year_window = Window.partitionBy("primary_type").orderBy("t").rangeBetween(-6, 5)
    moving_avg = F.when(
        F.count("history").over(year_window) == 12, F.avg("history").over(year_window)
    )
    series_df = series_df.withColumns(
        {"usual": moving_avg, "month": F.col("month_key") % 100}
    )
    observed = F.sum(F.when(F.isnotnull("usual"), F.col("history")))
    expected = F.sum("usual")

    def seasonal_factor(observed: Column, expected: Column, prior: Column) -> Column:
        return (F.zeroifnull(observed) + SEASON_PRIOR_CRIMES * prior) / (
            F.zeroifnull(expected) + SEASON_PRIOR_CRIMES
        )

    # At most twelve rows, so it is safe to broadcast.
    citywide_df = series_df.groupBy("month").agg(
        seasonal_factor(observed, expected, F.lit(1.0)).alias("city_season")
    )
    month_window = Window.partitionBy("primary_type", "month")
    return series_df.join(F.broadcast(citywide_df), "month").withColumn(
        "season",
        seasonal_factor(
            observed.over(month_window),
            expected.over(month_window),
            F.col("city_season"),
        ),
    )


def _with_trend(series_df: DataFrame) -> DataFrame:
    """Add ``trend``: a weighted linear fit to the seasonally adjusted history, with noisy slopes shrunk toward 0."""
    category_window = Window.partitionBy("primary_type")
    t = F.col("t")
    weight = F.when(t < 0, F.pow(F.lit(2.0), t / HALF_LIFE_MONTHS))
    deseasonalized = F.col("history") / F.col("season")

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value).over(category_window)

    series_df = series_df.withColumns(
        {
            "offset": t - F.try_divide(weighted_sum(t), weighted_sum(F.lit(1))),
            "level": F.try_divide(weighted_sum(deseasonalized), weighted_sum(F.lit(1))),
        }
    )
    offset, level = F.col("offset"), F.col("level")
    slope = F.try_divide(weighted_sum(offset * deseasonalized), weighted_sum(offset**2))
    slope_variance = F.try_divide(
        level * weighted_sum(weight * offset**2), weighted_sum(offset**2) ** 2
    )
    return series_df.withColumn(
        "trend",
        level
        + offset * F.zeroifnull(F.try_divide(slope**3, slope**2 + slope_variance)),
    )
