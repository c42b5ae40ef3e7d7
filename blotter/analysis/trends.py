"""Crime trends by type, area and time. Periods are compared by calendar offset, never by row position."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.functions.calendar import month_index
from blotter.functions.keys import is_unknown_area
from blotter.functions.numeric import total
from blotter.models.facts import COUNT_COLUMNS
from blotter.models.graph import CUMULATIVE_FACT
from blotter.models.star import StarSchema
from blotter.operators.combine import melt
from blotter.operators.series import trailing_total, collect_periods

BASELINE_MONTHS = 12


def type_trend(star: StarSchema) -> DataFrame:
    """Return monthly counts per offence code with month-over-month and year-over-year changes."""
    month = month_index(F.col("month_key"))
    changes = {
        name: F.col("crime_count")
        - trailing_total("crime_count", ["crime_type_key"], month, lag, lag)
        for name, lag in {"change_on_month": 1, "change_on_year": 12}.items()
    }
    trend = star.label(star.table(CUMULATIVE_FACT).withColumns(changes), ["iucr"])
    return trend.select("month_key", "iucr", "crime_count", *changes)


def area_trend(star: StarSchema) -> DataFrame:
    """Return yearly counts per area and category with the year-over-year change (null if the prior year has no data)."""
    series_keys = ["community_area_key", "primary_type"]
    counts = aggregate(star, ["crime_count"], ["year", *series_keys], coded_only=True)
    has_prior_year = F.array_contains(
        collect_periods(star.table("dim_month"), "year"), F.col("year") - 1
    )
    return (
        counts.withColumn(
            "previous_count",
            trailing_total("crime_count", series_keys, F.col("year"), 1, 1),
        )
        .withColumn(
            "previous_count", F.when(has_prior_year, F.zeroifnull("previous_count"))
        )
        .withColumn("count_change", F.col("crime_count") - F.col("previous_count"))
        .withColumn("growth", F.try_divide("count_change", "previous_count"))
    )


def spike_alerts(
    star: StarSchema, z_threshold: int = 3, min_crimes: int = 3
) -> DataFrame:
    """Return the months in which a category's count in a known area spikes above its trailing 12-month mean.

    A spike exceeds the mean by more than ``z_threshold`` Poisson standard deviations. The inequality is squared
    and cross-multiplied so that it is evaluated in exact integer arithmetic.
    """
    series_keys = ["community_area_key", "primary_type"]
    month = month_index(F.col("month_key"))
    filters = {
        "community_area_key": lambda key: ~is_unknown_area(key),
        "primary_type": F.isnotnull,
    }
    counts = aggregate(
        star, ["crime_count"], ["month_key", *series_keys], filters, coded_only=True
    )

    observed_months = star.table("dim_month").agg(F.collect_set(month).alias("months"))
    eligible_months = observed_months.select(
        F.filter(
            "months",
            lambda m: F.size(
                F.array_except(F.sequence(m - BASELINE_MONTHS, m), "months")
            )
            == 0,
        )
    )
    baseline_total = F.col("earlier")
    excess = (BASELINE_MONTHS * F.col("crime_count") - baseline_total).cast(
        "decimal(19,0)"
    )
    return (
        counts.withColumn(
            "earlier",
            F.zeroifnull(
                trailing_total("crime_count", series_keys, month, BASELINE_MONTHS, 1)
            ),
        )
        .where(
            F.array_contains(eligible_months.scalar(), month)
            & (F.col("crime_count") >= min_crimes)
        )
        .where(
            (excess > 0)
            & (excess * excess > z_threshold**2 * BASELINE_MONTHS * baseline_total)
        )
        .select(
            "month_key",
            *series_keys,
            "crime_count",
            (baseline_total / BASELINE_MONTHS).alias("baseline"),
        )
    )


def unknown_member_impact(star: StarSchema) -> DataFrame:
    """Compare yearly count, arrest rate and growth before and after excluding unknown areas, location types or both."""
    unknown_area = F.col("is_unknown_area")
    unknown_location = F.col("is_unknown_location_type")
    measures = ["crime_count", "arrest_count"]
    counts = aggregate(
        star, measures, ["year", "is_unknown_area", "is_unknown_location_type"]
    )
    exclusions = {
        "area": unknown_area,
        "location_type": unknown_location,
        "either": unknown_area | unknown_location,
    }
    crimes, arrests = map(total, measures)
    included_crimes, included_arrests = (
        total(F.when(~F.col("is_dropped"), F.col(name))) for name in measures
    )

    def yoy_growth(count_col: str) -> Column:
        previous_count = trailing_total(count_col, ["left_out"], F.col("year"), 1, 1)
        return F.try_divide(F.col(count_col) - previous_count, previous_count)

    return (
        melt(counts, ["year", *measures], exclusions, "left_out", "is_dropped")
        .groupBy("year", "left_out")
        .agg(
            crimes.alias("crime_count"),
            included_crimes.alias("kept_count"),
            F.try_divide(arrests, crimes).alias("arrest_rate"),
            F.try_divide(included_arrests, included_crimes).alias("kept_arrest_rate"),
        )
        .withColumns(
            {
                "growth": yoy_growth("crime_count"),
                "kept_growth": yoy_growth("kept_count"),
            }
        )
    )


def cumulative_at_month(star: StarSchema, month_key: int | None = None) -> DataFrame:
    """Return each category's running totals for a month, defaulting to the last closed (second-latest) month."""
    measures = [
        f"{prefix}_{count_col}"
        for prefix in ("cumulative", "ytd")
        for count_col in COUNT_COLUMNS
    ]
    month = month_key or F.try_element_at(
        collect_periods(star.table("dim_month"), "month_key"), F.lit(-2)
    )
    month_filter = {"month_key": lambda key: key == month}
    return aggregate(
        star, measures, ["month_key", "primary_type"], month_filter, coded_only=True
    )


def peak_hours(star: StarSchema) -> DataFrame:
    """Rank each weekday's hours by incident count, excluding hour 0, which is inflated by unknown times."""
    attributes = ["day_of_week", "day_name", "hour_key", "hour_label"]
    counts = aggregate(
        star, ["crime_count"], ["day_of_week", "hour_key"], {"is_midnight_hour": False}
    )
    rank = F.rank().over(
        Window.partitionBy("day_of_week").orderBy(F.desc("crime_count"))
    )
    return star.label(counts, attributes).select(
        *attributes, "crime_count", rank.alias("hour_rank")
    )


def clock_profile(star: StarSchema, dimension: str) -> DataFrame:
    """Return every row of ``dim_time_of_day`` or ``dim_hour`` with its counts, to show where reported times cluster."""
    members = star.table(dimension)
    join_key = members.columns[0]
    return members.join(
        aggregate(star, COUNT_COLUMNS, [join_key]), join_key, "left"
    ).fillna(0, list(COUNT_COLUMNS))
