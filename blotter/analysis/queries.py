"""Entry points that run each analysis directly on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analysis import (
    composition,
    drill,
    hindsight,
    rates,
    repeats,
    spatial,
    trends,
)
from blotter.analysis.measures import MeasureRequest, UnanswerableError, aggregate
from blotter.functions.keys import HEX_KEYS, convert_hash_keys
from blotter.models.facts import COUNT_COLUMNS
from blotter.models.graph import STAGING_TABLE
from blotter.models.star import (
    DerivedStar,
    MonthlyStarSchema,
    StarSchema,
    StoredStarSchema,
)
from blotter.operators.combine import melt, union_all
from blotter.plans.build import build_scratch_warehouse
from blotter.sources.tables import create_literal_df, read_source

# Typical analyst requests. Together they cover every fact table; the last two must be rejected.
ANALYST_REQUESTS = {
    "arrest rate by quarter": MeasureRequest(
        ["crime_count", "arrest_rate"], ["year", "quarter"]
    ),
    "domestic rate by weekday and day part": MeasureRequest(
        ["domestic_rate"], ["day_name", "day_part"]
    ),
    "categories by area": MeasureRequest(
        ["crime_count"], ["community_area_key", "primary_type"], coded_only=True
    ),
    "reach of each place type": MeasureRequest(
        ["crime_count", "distinct_blocks"], ["location_type"]
    ),
    "blocks with arrests by year": MeasureRequest(
        ["distinct_blocks"], ["year", "district"], {"arrest": True}
    ),
    "running totals by month": MeasureRequest(
        ["cumulative_crime_count", "ytd_crime_count"], ["month_key"], coded_only=True
    ),
    "running totals summed by year": MeasureRequest(
        ["cumulative_crime_count"], ["year"], coded_only=True
    ),
    "block shares summed by place type": MeasureRequest(
        ["share_of_block"], ["location_type"]
    ),
}


def monthly_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and arrest rate per month and category."""
    return rates.monthly_arrest_rates(DerivedStar.of(spark, data_dir))


def arrest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrest rates per category by month, by year and overall."""
    return rates.arrest_rates(DerivedStar.of(spark, data_dir))


def standardised_arrest_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's yearly arrests with the number expected from its offence mix."""
    return rates.standardised_arrest_ratios(DerivedStar.of(spark, data_dir))


def arrest_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolate the effect of the category mix on the year-over-year change in arrest rate."""
    return rates.arrest_rate_change(DerivedStar.of(spark, data_dir))


def star_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekend incidents with a known time and location, using all six base dimensions."""
    group_by = ["year", "day_part", "primary_type", "district"]
    filters = {
        "is_weekend": True,
        "is_midnight_default": False,
        "block": F.isnotnull,
        "location_type": F.isnotnull,
    }
    return aggregate(
        DerivedStar.of(spark, data_dir),
        COUNT_COLUMNS,
        group_by,
        filters,
        coded_only=True,
    )


def adhoc_measure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and run ``ANALYST_REQUESTS``, returning one row per measure value or rejected request."""
    star = StoredStarSchema(build_scratch_warehouse(spark, data_dir))
    result_dfs, rejections = [], []
    for title, request in ANALYST_REQUESTS.items():
        try:
            result_dfs.append(_run_request(star, title, request))
        except UnanswerableError as error:
            rejections.append((title, str(error)))
    return union_all(
        [
            *result_dfs,
            create_literal_df(spark, rejections, "request string, refusal string"),
        ]
    )


def type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which offence codes are trending upward."""
    return trends.type_trend(DerivedStar.of(spark, data_dir))


def area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the areas in which each category is trending upward."""
    return trends.area_trend(MonthlyStarSchema.of(spark, data_dir))


def area_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a category's count spikes in an area."""
    return trends.spike_alerts(MonthlyStarSchema.of(spark, data_dir))


def cumulative_at_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's running totals as of the last closed month."""
    return trends.cumulative_at_month(MonthlyStarSchema.of(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak hours for each day of the week."""
    return trends.peak_hours(DerivedStar.of(spark, data_dir))


def minute_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-of-day dimension with incident counts for each minute."""
    return trends.clock_profile(DerivedStar.of(spark, data_dir), "dim_time_of_day")


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour dimension with incident counts for each hour."""
    return trends.clock_profile(DerivedStar.of(spark, data_dir), "dim_hour")


def area_crime_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violent and property crime shares of each area."""
    return composition.area_crime_mix(
        DerivedStar.of(spark, data_dir), read_source(spark, data_dir, "crime_classes")
    )


def block_violent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each high-volume block's violent share with the citywide share."""
    classes_df = read_source(spark, data_dir, "crime_classes")
    return composition.block_violent_mix(DerivedStar.of(spark, data_dir), classes_df)


def modal_share_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how low-volume blocks inflate the share of the most common location type."""
    return composition.modal_share_by_volume(DerivedStar.of(spark, data_dir))


def busiest_block_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five location types for the ten blocks with the most incidents."""
    return composition.busiest_block_profile(DerivedStar.of(spark, data_dir))


def block_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of blocks that account for 25%, 50% and 80% of each year's incidents."""
    return composition.block_concentration(DerivedStar.of(spark, data_dir))


def drill_across_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill across four fact tables by offence code."""
    return convert_hash_keys(
        drill.facts_by_type(DerivedStar.of(spark, data_dir)), HEX_KEYS.digest
    )


def drill_across_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill across the three monthly fact tables by month and category."""
    return drill.facts_by_month(MonthlyStarSchema.of(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents in each offence code's peak month."""
    return drill.peak_month_incidents(DerivedStar.of(spark, data_dir))


def violent_block_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents in blocks with an unusually high violent share."""
    return drill.violent_block_incidents(
        DerivedStar.of(spark, data_dir), read_source(spark, data_dir, "crime_classes")
    )


def quarterly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, arrest rates, distinct blocks and running totals per quarter and category."""
    return rates.quarterly_summary(DerivedStar.of(spark, data_dir))


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly incidents per 100,000 residents for each area."""
    return rates.per_capita_rates(
        DerivedStar.of(spark, data_dir), read_source(spark, data_dir, "area_population")
    )


def bi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime, arrest and domestic counts with all subtotals over year, category, area and day part."""
    return rates.dashboard_cube(DerivedStar.of(spark, data_dir))


def monthly_historic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts by historical and current category name."""
    return hindsight.historic_categories(
        DerivedStar.of(spark, data_dir).table(STAGING_TABLE)
    )


def monthly_counts_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time monthly totals as of each past month end."""
    landing_df = read_source(spark, data_dir, "crimes")
    feed_df = read_source(spark, data_dir, "crime_updates")
    return hindsight.monthly_counts_as_known(landing_df, feed_df)


def block_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median coordinates of each block."""
    return spatial.block_centres(DerivedStar.of(spark, data_dir).table(STAGING_TABLE))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster block-sized grid cells into hotspots and corridors."""
    return spatial.hotspots(DerivedStar.of(spark, data_dir).table(STAGING_TABLE))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's near repeats: same-category incidents within 660 feet in the preceding week."""
    return repeats.near_repeats(DerivedStar.of(spark, data_dir).table(STAGING_TABLE))


def unknown_member_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding unknown areas or location types biases the yearly figures."""
    return trends.unknown_member_impact(DerivedStar.of(spark, data_dir))


def ward_counts_on_current_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts per ward, restated on current boundaries."""
    return hindsight.counts_on_current_wards(
        DerivedStar.of(spark, data_dir).table(STAGING_TABLE)
    )


def _run_request(star: StarSchema, title: str, request: MeasureRequest) -> DataFrame:
    labels = [
        F.concat(F.lit(f"{name}="), F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in request.by
    ]
    measure_columns = {name: F.col(name).cast("double") for name in request.measures}
    return melt(
        request.answer(star), request.by, measure_columns, "measure", "value"
    ).select(
        F.lit(title).alias("request"),
        F.lit(request.source(star)).alias("answered_from"),
        F.concat_ws("; ", *labels).alias("cell"),
        "measure",
        "value",
    )
