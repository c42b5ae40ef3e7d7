"""Test ad hoc measure requests against the stored marts."""

import pytest
from pyspark.sql import functions as F

from blotter.analysis.drill import drill_across, make_aggregator
from blotter.analysis.measures import MeasureRequest, UnanswerableError, aggregate
from blotter.analysis.queries import ANALYST_REQUESTS, adhoc_measure_query
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    HOURLY_FACT,
    MONTHLY_FACT,
)
from blotter.models.star import DerivedStar, StoredStarSchema
from tests.support.compare import assert_same_rows, run_sql, to_sorted_tuples, values

# Each case is (request, fact table it should be routed to, equivalent SQL over the incidents).
VALID_REQUEST_CASES = [
    (
        MeasureRequest(["crime_count", "arrest_rate"], ["year", "quarter"]),
        MONTHLY_FACT,
        "SELECT year, quarter(crime_date), count(*), avg(if(arrest, 1, 0)) FROM incidents GROUP BY ALL",
    ),
    (
        MeasureRequest(["domestic_count"], ["day_part"], {"is_weekend": True}),
        HOURLY_FACT,
        "SELECT day_part, count(*) FILTER (domestic) FROM incidents WHERE isodow(crime_date) > 5 GROUP BY ALL",
    ),
    (
        MeasureRequest(
            ["crime_count"],
            ["community_area_key"],
            {"primary_type": ["THEFT", "BATTERY"]},
            coded_only=True,
        ),
        AREA_FACT,
        "SELECT community_area_key, count(*) FROM incidents WHERE category IN ('THEFT', 'BATTERY') GROUP BY ALL",
    ),
    (
        MeasureRequest(["crime_count"], ["community_area_key"]),
        ATOMIC_FACT,
        "SELECT community_area_key, count(*) FROM incidents GROUP BY ALL",
    ),
    (
        MeasureRequest(["distinct_blocks"], ["year"], {"ward": None}),
        ATOMIC_FACT,
        "SELECT year, count(DISTINCT block) FROM incidents WHERE ward IS NULL GROUP BY ALL",
    ),
    (
        MeasureRequest(
            ["crime_count"], ["is_unknown_area"], {"year": 2020, "ward": [42, None]}
        ),
        ATOMIC_FACT,
        "SELECT coalesce(community_area, 0) = 0, count(*) FROM incidents"
        " WHERE year = 2020 AND coalesce(ward, 42) = 42 GROUP BY ALL",
    ),
    (
        MeasureRequest(["block_crime_count"], ["block"]),
        BLOCK_PROFILE_FACT,
        "SELECT block, count(*) FROM incidents GROUP BY ALL",
    ),
    (
        MeasureRequest(
            ["ytd_crime_count"], where={"year": 2020, "month": 5}, coded_only=True
        ),
        CUMULATIVE_FACT,
        "SELECT count(iucr) FROM incidents WHERE month_key BETWEEN 202001 AND 202005",
    ),
]
INVALID_REQUEST_CASES = [
    (
        MeasureRequest(["cumulative_crime_count"], ["year"], coded_only=True),
        "not additive",
    ),
    (
        MeasureRequest(
            ["ytd_crime_count"], where={"month_key": [202001, 202002]}, coded_only=True
        ),
        "not additive",
    ),
    (MeasureRequest(["share_of_block"], ["location_type"]), "not additive"),
    (
        MeasureRequest(
            ["cumulative_crime_count"], ["month_key", "district"], coded_only=True
        ),
        "lacks district",
    ),
    (MeasureRequest(["crime_count"], ["weather"]), "lacks weather"),
    (MeasureRequest(["danger"]), "no measure danger"),
]


@pytest.mark.parametrize(
    ("question", "fact", "sql"),
    VALID_REQUEST_CASES,
    ids=range(len(VALID_REQUEST_CASES)),
)
def test_request_routes_to_smallest_eligible_fact_and_matches_sql(
    spark, odd_marts, odd_dir, question, fact, sql
):
    expected = run_sql(odd_dir, sql, "incidents").rename_columns(
        [*question.by, *question.measures]
    )
    assert expected.num_rows
    assert question.source(StoredStarSchema(odd_marts)) == fact
    assert_same_rows(question.answer(StoredStarSchema(odd_marts)), expected)
    assert_same_rows(question.answer(DerivedStar.of(spark, odd_dir)), expected)


@pytest.mark.parametrize("dimension", DIMENSION_BY_KEY.values())
def test_aggregate_can_group_by_every_dimension_column(odd_marts, dimension):
    column_aliases = {
        "dim_community_area": {"is_unknown": "is_unknown_area"},
        "dim_location_type": {"is_unknown": "is_unknown_location_type"},
        "dim_hour": {"is_midnight_default": "is_midnight_hour"},
    }
    dimension_df = odd_marts.read(dimension).withColumnsRenamed(
        column_aliases.get(dimension, {})
    )
    actual = to_sorted_tuples(
        aggregate(
            StoredStarSchema(odd_marts),
            ["crime_count"],
            dimension_df.columns,
            coded_only=True,
        )
    )
    assert {row[:-1] for row in actual if row[0] is not None} <= set(
        to_sorted_tuples(dimension_df)
    )
    assert (
        sum(row[-1] for row in actual)
        == odd_marts.read(ATOMIC_FACT).dropna(subset="crime_type_key").count()
    )


@pytest.mark.parametrize(("question", "reason"), INVALID_REQUEST_CASES)
def test_invalid_request_raises_unanswerable_error(odd_marts, question, reason):
    with pytest.raises(UnanswerableError, match=reason):
        question.answer(StoredStarSchema(odd_marts))


@pytest.mark.parametrize(
    ("fact", "attribute"),
    [(HOURLY_FACT, "month_key"), (BLOCK_PROFILE_FACT, "crime_type_key")],
)
def test_drill_across_rejects_fact_missing_the_dimension(odd_marts, fact, attribute):
    aggregators = {
        MONTHLY_FACT: make_aggregator(monthly=F.sum("crime_count")),
        fact: make_aggregator(other=F.sum("crime_count")),
    }
    with pytest.raises(UnanswerableError, match=fact):
        drill_across(StoredStarSchema(odd_marts), [attribute], aggregators)


def test_analyst_requests_cover_every_fact_table(spark, odd_dir, odd_marts):
    results_df = adhoc_measure_query(spark, odd_dir)
    source_by_request = dict(
        to_sorted_tuples(results_df.select("request", "answered_from").distinct())
    )
    assert source_by_request.keys() == ANALYST_REQUESTS.keys()
    assert set(source_by_request.values()) == {*FOREIGN_KEYS, None}
    quarterly_df = results_df.where(
        "request = 'arrest rate by quarter' AND measure = 'crime_count'"
    )
    assert sum(values(quarterly_df, "value")) == odd_marts.read(ATOMIC_FACT).count()
