"""Rates and subtotals. Rates are always computed as a ratio of sums, never as an average of finer-grained rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.functions.keys import UNASSIGNED_AREA
from blotter.models.facts import COUNT_COLUMNS, summed_counts
from blotter.models.star import StarSchema
from blotter.operators.series import trailing_total, running_total
from blotter.sources.scratch import checkpoint

CUBE_ATTRIBUTES = ("year", "primary_type", "community_area_key", "day_part")


def monthly_arrest_rates(star: StarSchema) -> DataFrame:
    """Return crime, arrest and domestic counts and the arrest rate per month and category."""
    return aggregate(
        star,
        [*COUNT_COLUMNS, "arrest_rate"],
        ["month_key", "primary_type"],
        coded_only=True,
    )


def arrest_rates(star: StarSchema) -> DataFrame:
    """Return each category's arrest rate by ``month``, by ``year`` and over all time, plus an ``all`` grand total."""
    measures = ["crime_count", "arrest_count"]
    rollup_columns = ["primary_type", "year", "month_key"]
    grain = (
        F.when(F.grouping("month_key") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .when(F.grouping("primary_type") == 0, "category")
        .otherwise("all")
    )
    return (
        aggregate(star, measures, rollup_columns, coded_only=True)
        .rollup(*rollup_columns)
        .agg(grain.alias("grain"), *[F.sum(name).alias(name) for name in measures])
        .select(
            "grain",
            F.coalesce("month_key", "year").alias("period"),
            "primary_type",
            *measures,
        )
        .withColumn("arrest_rate", F.try_divide("arrest_count", "crime_count"))
    )


def standardised_arrest_ratios(
    star: StarSchema, zone_column: str = "district"
) -> DataFrame:
    """Return each zone's yearly ratio of observed to expected arrests, based on citywide rates per offence code.

    A crude arrest rate mostly reflects a zone's offence mix; this ratio controls for it.
    """
    counts_df = aggregate(
        star,
        ["crime_count", "arrest_count"],
        ["year", zone_column, "crime_type_key"],
        coded_only=True,
    )
    city_window = Window.partitionBy("year", "crime_type_key")
    city_rate = F.sum("arrest_count").over(city_window) / F.sum("crime_count").over(
        city_window
    )
    return (
        counts_df.withColumn("expected_arrests", F.col("crime_count") * city_rate)
        .groupBy("year", zone_column)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("crime_count", "arrest_count", "expected_arrests")
            ]
        )
        .withColumn("arrest_ratio", F.try_divide("arrest_count", "expected_arrests"))
    )


def arrest_rate_change(star: StarSchema) -> DataFrame:
    """Return each year's arrest rate, the previous year's rate, and the rate explained by the category mix alone.

    ``rate_from_mix`` holds each category at its previous-year rate; new categories use their actual rate.
    """

    def get_previous_year_total(column: str) -> Column:
        return trailing_total(column, ["primary_type"], F.col("year"), 1, 1)

    crimes = F.col("crime_count")
    arrests = F.col("arrest_count")
    counts_df = aggregate(
        star, ["crime_count", "arrest_count"], ["year", "primary_type"], coded_only=True
    )
    previous_rate = get_previous_year_total("arrest_count") / get_previous_year_total(
        "crime_count"
    )
    yearly_df = checkpoint(
        counts_df.withColumn("at_old_rate", F.coalesce(crimes * previous_rate, arrests))
        .groupBy("year")
        .agg(F.sum("at_old_rate") / F.sum(crimes), F.sum(arrests) / F.sum(crimes))
        .toDF("year", "rate_from_mix", "arrest_rate")
    )
    previous_year_df = yearly_df.select(F.col("year") + 1, "arrest_rate").toDF(
        "year", "previous_rate"
    )
    return previous_year_df.join(yearly_df, "year")


def dashboard_cube(star: StarSchema) -> DataFrame:
    """Return crime, arrest and domestic counts for every grouping set of ``CUBE_ATTRIBUTES``.

    ``totalled`` is the grouping ID, a bitmask of the rolled-up attributes. The input is pre-aggregated to the
    finest grain so the cube does not expand every incident into 16 rows.
    """
    counts_df = aggregate(star, COUNT_COLUMNS, CUBE_ATTRIBUTES)
    cube_df = counts_df.cube(*CUBE_ATTRIBUTES).agg(
        F.grouping_id().cast("int").alias("totalled"), *summed_counts()
    )
    return cube_df.select("totalled", *CUBE_ATTRIBUTES, *COUNT_COLUMNS)


def quarterly_summary(star: StarSchema) -> DataFrame:
    """Return counts, arrest rates, distinct blocks and running totals per quarter and category.

    Each type of measure is rolled up with its own aggregation rule.
    """
    measures = [*COUNT_COLUMNS, "arrest_rate", "distinct_blocks"]
    quarter_columns = ["year", "quarter"]
    return aggregate(
        star, measures, [*quarter_columns, "primary_type"], coded_only=True
    ).withColumns(
        {
            "cumulative_crime_count": running_total(
                "crime_count", ["primary_type"], quarter_columns
            ),
            "ytd_crime_count": running_total(
                "crime_count", ["primary_type", "year"], ["quarter"]
            ),
        }
    )


def per_capita_rates(star: StarSchema, population_df: DataFrame) -> DataFrame:
    """Return yearly incidents per 100,000 residents for each area, using the latest census as of that year."""
    area_filter = {"community_area": lambda area: area != UNASSIGNED_AREA}
    counts_df = aggregate(
        star, ["crime_count"], ["year", "community_area"], area_filter
    )
    next_census = F.lead("census_year").over(
        Window.partitionBy("community_area").orderBy("census_year")
    )
    census_df = population_df.withColumn("next_census", next_census).withColumnRenamed(
        "community_area", "census_area"
    )
    year = F.col("year")
    is_effective = (year >= F.col("census_year")) & (
        F.isnull("next_census") | (year < F.col("next_census"))
    )
    rate = F.when(
        F.col("population") > 0, F.col("crime_count") * 100_000 / F.col("population")
    )
    return counts_df.join(
        census_df,
        (F.col("community_area") == F.col("census_area")) & is_effective,
        "left",
    ).select(
        "year",
        F.col("community_area").cast("int"),
        "crime_count",
        F.col("census_year").cast("int"),
        "population",
        rate.alias("rate_per_100k"),
    )
