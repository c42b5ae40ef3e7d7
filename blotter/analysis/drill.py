"""Drill across fact tables on conformed dimensions, and drill through from aggregates to incidents."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.analysis.composition import violent_mix_by_key
from blotter.analysis.measures import UnanswerableError, get_fact_attributes
from blotter.functions.keys import is_unknown_area
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    CUMULATIVE_FACT,
    HOURLY_FACT,
    MONTHLY_FACT,
)
from blotter.models.star import StarSchema
from blotter.operators.combine import full_outer_join_all
from blotter.operators.lookup import lookup

# Aggregates a fact table to one row per combination of the given attributes.
Aggregator = Callable[[DataFrame, Sequence[str]], DataFrame]


def make_aggregator(**measures: Column) -> Aggregator:
    """Return an ``Aggregator`` that computes the given named aggregate expressions."""
    return lambda df, group_by: df.groupBy(*group_by).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def drill_across(
    star: StarSchema,
    group_by: Sequence[str],
    aggregators: Mapping[str, Aggregator],
    coded_only: bool = False,
) -> DataFrame:
    """Full outer join several fact tables on shared attributes.

    Each fact table is aggregated to that grain first, so join fan-out cannot inflate the counts.
    """
    for fact in aggregators:
        if missing := set(group_by) - get_fact_attributes(fact):
            raise UnanswerableError(
                f"{fact} has no dimension with {', '.join(sorted(missing))}"
            )
    dfs = [
        aggregator(star.labelled(fact, group_by, coded_only), group_by)
        for fact, aggregator in aggregators.items()
    ]
    return full_outer_join_all(dfs, group_by)


def facts_by_type(star: StarSchema) -> DataFrame:
    """Drill across the four fact tables that reference the offence code, returning one row per code."""

    def get_peak_hour(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        hourly_df = (
            df.where(F.col("hour_key") > 0)
            .groupBy(*group_by, "hour_key")
            .agg(F.sum("crime_count").alias("n"))
        )
        return make_aggregator(
            peak_hour=F.min_by("hour_key", F.struct(-F.col("n"), "hour_key"))
        )(hourly_df, group_by)

    aggregators = {
        ATOMIC_FACT: make_aggregator(last_seen=F.max("crime_date")),
        MONTHLY_FACT: make_aggregator(
            crime_count=F.sum("crime_count"), active_months=F.count("*")
        ),
        CUMULATIVE_FACT: make_aggregator(
            ytd_crime_count=F.max_by("ytd_crime_count", "month_key")
        ),
        HOURLY_FACT: get_peak_hour,
    }
    return drill_across(star, ["crime_type_key"], aggregators)


def facts_by_month(star: StarSchema) -> DataFrame:
    """Drill across the three monthly fact tables by month and category."""
    is_unknown = is_unknown_area(F.col("community_area_key"))
    aggregators = {
        MONTHLY_FACT: make_aggregator(crime_count=F.sum("crime_count")),
        CUMULATIVE_FACT: make_aggregator(
            cumulative_crime_count=F.sum("cumulative_crime_count")
        ),
        AREA_FACT: make_aggregator(
            known_areas=F.count_if(~is_unknown),
            unknown_area_crimes=F.sum(
                F.when(is_unknown, F.col("crime_count")).otherwise(0)
            ),
        ),
    }
    return drill_across(
        star, ["month_key", "primary_type"], aggregators, coded_only=True
    )


def drill_through(
    star: StarSchema, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the atomic fact rows that match ``summary_df`` on non-null ``join_keys``, with its columns added."""
    return lookup(star.labelled(ATOMIC_FACT, join_keys), summary_df, join_keys, "inner")


def peak_month_incidents(star: StarSchema) -> DataFrame:
    """Return the incidents in each offence code's peak month, breaking ties by earliest month."""
    peaks_df = (
        star.table(MONTHLY_FACT)
        .groupBy("crime_type_key")
        .agg(
            F.min_by("month_key", F.struct(-F.col("crime_count"), "month_key")).alias(
                "month_key"
            ),
            F.max("crime_count").alias("cell_crime_count"),
        )
    )
    incidents_df = star.label(
        drill_through(star, peaks_df, ["crime_type_key", "month_key"]),
        ["iucr", "block"],
    )
    return incidents_df.select(
        "crime_id",
        "month_key",
        "iucr",
        "cell_crime_count",
        "case_number",
        "crime_date",
        "block",
        "arrest",
    )


def violent_block_incidents(
    star: StarSchema, classes_df: DataFrame, min_ratio: float = 1.25
) -> DataFrame:
    """Return all incidents in high-volume blocks whose violent share is at least ``min_ratio`` times the city's."""
    blocks_df = (
        violent_mix_by_key(star, classes_df)
        .where(F.col("mix_ratio") >= min_ratio)
        .select("block_key", "mix_ratio")
    )
    incidents_df = star.label(
        drill_through(star, star.label(blocks_df, ["block"]), ["block_key"]),
        ["primary_type"],
    )
    return incidents_df.select(
        "crime_id",
        "block",
        "mix_ratio",
        "crime_date",
        "primary_type",
        "arrest",
        "domestic",
    )
