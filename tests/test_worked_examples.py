"""Test analyses on small datasets against results calculated by hand, independently of the SQL definitions."""

import random
from datetime import datetime, timedelta

import pytest

from blotter.analysis import composition, drill, hindsight, rates, repeats, trends
from blotter.models.lifecycle import fct_case_lifecycle
from blotter.models.staging import stg_crimes
from blotter.models.star import DerivedStar, MonthlyStarSchema
from blotter.profiling import reliability
from tests.support.compare import to_sorted_tuples
from tests.support.rows import feed, create_dataframe, landing, make_feed_row, record

BATTERY = {"iucr": "0486", "primary_type": "BATTERY"}
ARRESTED = {"arrest": True}


@pytest.fixture
def records(spark):
    """Return a factory that builds a landing DataFrame from (row count, column overrides) pairs."""

    def build_landing_df(*row_specs: tuple[int, dict]):
        rows = [values for count, values in row_specs for _ in range(count)]
        return landing(spark, *[record(n, **values) for n, values in enumerate(rows)])

    return build_landing_df


def on(crime_date: str, **values) -> dict:
    return {"crime_date": crime_date, **values}


def test_arrest_milestones_follow_version_order(spark):
    landing_updated_on = record(0)["updated_on"]
    landing_rows = [record(1), record(2, updated_on=None), record(3)]
    landing_rows += [record(4, arrest=True), record(5, arrest=True, updated_on=None)]
    feed_rows = [
        make_feed_row(10, 1, arrest=True, updated_on=landing_updated_on),
        make_feed_row(20, 2, arrest=True),
        make_feed_row(30, 3, arrest=True),
        make_feed_row(31, 3, arrest=None),
        make_feed_row(40, 4, arrest=True),
        make_feed_row(50, 5),
        make_feed_row(51, 5, arrest=True, updated_on="2020-06-01"),
    ]
    cases_df = fct_case_lifecycle(
        landing(spark, *landing_rows), feed(spark, *feed_rows)
    )
    assert to_sorted_tuples(cases_df.select("crime_id", "days_to_arrest")) == [
        (1, 28),
        (2, 58),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_type_trend_compares_calendar_months(records):
    landing_df = records(
        (2, on("2019-03-01")), (1, on("2020-02-01", **BATTERY)), (5, on("2020-03-01"))
    )
    trend_df = (
        trends.type_trend(DerivedStar(landing_df)).where("iucr = '0820'").drop("iucr")
    )
    assert to_sorted_tuples(trend_df) == [
        (201903, 2, None, None),
        (202002, 0, None, None),
        (202003, 5, 5, 3),
    ]


@pytest.mark.parametrize("star", [DerivedStar, MonthlyStarSchema])
def test_area_trend_distinguishes_missing_year_from_zero_incidents(records, star):
    thefts = [(4, on("2019-01-01")), (5, on("2020-01-01")), (1, on("2022-01-01"))]
    landing_df = records(*thefts, (1, on("2020-01-01", **BATTERY)))
    assert to_sorted_tuples(
        trends.area_trend(star(landing_df)).drop("community_area_key")
    ) == [
        (2019, "THEFT", 4, None, None, None),
        (2020, "BATTERY", 1, 0, 1, None),
        (2020, "THEFT", 5, 4, 1, 0.25),
        (2022, "THEFT", 1, None, None, None),
    ]


def test_spike_alert_requires_over_three_stddevs_above_full_year_baseline(records):
    baseline = [
        (1, on(f"2019-{month:02}-01", community_area=area))
        for month in range(1, 13)
        for area in (0, 1, 2)
    ]
    january = [
        (count, on("2020-01-01", community_area=area))
        for area, count in {0: 9, 1: 4, 2: 5}.items()
    ]
    assert to_sorted_tuples(
        trends.spike_alerts(MonthlyStarSchema(records(*baseline, *january)))
    ) == [(202001, 2, "THEFT", 5, 1)]


def test_monthly_arrest_rates(records):
    landing_df = records(
        (1, ARRESTED),
        (3, {"arrest": None}),
        (1, on("2020-04-01", **BATTERY, **ARRESTED)),
    )
    result_df = rates.monthly_arrest_rates(DerivedStar(landing_df)).select(
        "month_key", "primary_type", "arrest_rate"
    )
    assert to_sorted_tuples(result_df) == [
        (202003, "THEFT", 0.25),
        (202004, "BATTERY", 1),
    ]


def test_standardised_ratios_adjust_for_offence_mix(records):
    other_district = {"district": "002"}
    landing_df = records(
        (2, ARRESTED), (2, other_district), (1, other_district | BATTERY | ARRESTED)
    )
    assert to_sorted_tuples(
        rates.standardised_arrest_ratios(DerivedStar(landing_df))
    ) == [
        (2020, "001", 2, 2, 1, 2),
        (2020, "002", 3, 1, 2, 0.5),
    ]


def test_arrest_rate_change_isolates_offence_mix_effect(records):
    prior_year = [(3, on("2019-01-01")), (1, on("2019-01-01", **BATTERY, **ARRESTED))]
    landing_df = records(*prior_year, (1, {}), (1, ARRESTED), (2, BATTERY | ARRESTED))
    assert to_sorted_tuples(rates.arrest_rate_change(DerivedStar(landing_df))) == [
        (2020, 0.25, 0.5, 0.75)
    ]


def test_block_concentration(records):
    landing_df = records(
        *[
            (count, {"block": block})
            for block, count in {"A": 5, "B": 2, "C": 2, "D": 1, None: 9}.items()
        ]
    )
    result_df = composition.block_concentration(DerivedStar(landing_df)).select(
        "crime_percent", "blocks", "blocks_needed"
    )
    assert to_sorted_tuples(result_df) == [(25, 4, 1), (50, 4, 1), (80, 4, 3)]


def test_drill_down_selects_only_high_volume_blocks_with_high_violent_share(
    spark, records
):
    landing_df = records(
        (60, {"block": "A", **BATTERY}),
        (40, {"block": "A"}),
        (100, {"block": "B"}),
        (10, BATTERY),
    )
    classes_df = create_dataframe(
        spark, [("BATTERY", "violent")], "primary_type string, crime_class string"
    )
    result_df = (
        drill.violent_block_incidents(DerivedStar(landing_df), classes_df)
        .groupBy("block", "mix_ratio")
        .count()
    )
    assert to_sorted_tuples(result_df) == [("A", pytest.approx(1.8), 100)]


def test_clock_profiles_include_every_minute_and_hour(records):
    star = DerivedStar(
        records((2, on("2020-01-01 07:05:59")), (1, on("2020-01-02 07:30")))
    )
    for dimension, row_count, nonzero_counts in [
        ("dim_time_of_day", 1440, {705: 2, 730: 1}),
        ("dim_hour", 24, {7: 3}),
    ]:
        profile_df = trends.clock_profile(star, dimension)
        counts = dict(
            to_sorted_tuples(profile_df.select(profile_df.columns[0], "crime_count"))
        )
        assert (
            len(counts),
            {key: count for key, count in counts.items() if count},
        ) == (row_count, nonzero_counts)


def test_midnight_excess(records):
    landing_df = records(
        (6, on("2020-01-01 00:00")),
        (3, on("2020-01-01 23:00")),
        (1, on("2020-01-01 01:00")),
    )
    assert to_sorted_tuples(reliability.midnight_excess(DerivedStar(landing_df))) == [
        ("THEFT", 10, 6, 2, 0.4)
    ]


def test_count_inconsistent_records(records):
    landing_df = records(
        (1, {}), (2, {"year": 1999}), (1, {"ward": 51, "latitude": None})
    )
    result_df = reliability.count_inconsistent_records(landing_df).where("records > 0")
    expected = [
        ("half_a_position", 1, 0.25),
        ("no_such_ward", 1, 0.25),
        ("year_is_not_that_of_date", 2, 0.5),
    ]
    assert to_sorted_tuples(result_df) == expected


def test_count_column_corrections(spark):
    landing_df = landing(spark, record(1, ward=None), record(2), record(3))
    feed_df = feed(
        spark,
        make_feed_row(1, 1, block="B"),
        make_feed_row(2, 2, ward=None),
        make_feed_row(3, 3, ward=1, updated_on=None),
    )
    result_df = reliability.count_column_corrections(landing_df, feed_df).where(
        "filled + cleared + changed > 0"
    )
    assert to_sorted_tuples(result_df) == [("block", 2, 0, 0, 1), ("ward", 2, 1, 1, 0)]


def test_excluding_unknown_areas_turns_flat_count_into_growth(records):
    unknown_values = on(
        "2019-01-01", community_area=0, location_description="UNKNOWN", **ARRESTED
    )
    landing_df = records(
        (1, unknown_values), (1, on("2019-01-01")), (2, {"location_description": " "})
    )
    assert to_sorted_tuples(
        trends.unknown_member_impact(DerivedStar(landing_df)).where(
            "left_out <> 'either'"
        )
    ) == [
        (2019, "area", 2, 1, 0.5, 0, None, None),
        (2019, "location_type", 2, 2, 0.5, 0.5, None, None),
        (2020, "area", 2, 2, 0, 0, 0, 1),
        (2020, "location_type", 2, 0, 0, None, 0, -1),
    ]


def test_block_history_is_reassigned_to_current_ward(records):
    prior_year = [
        (3, on("2019-01-01", ward=1)),
        (1, on("2019-01-01", ward=None)),
        (1, on("2019-01-01", ward=9)),
    ]
    landing_df = records(
        *prior_year, (1, {"ward": 9}), (1, {"ward": 2}), (1, {"block": None})
    )
    result_df = hindsight.counts_on_current_wards(stg_crimes(landing_df)).drop(
        "arrest_count", "domestic_count"
    )
    assert to_sorted_tuples(result_df) == [
        (2019, 9, 5, 3, 1),
        (2020, 9, 2, 1, 0),
        (2020, None, 1, 0, 0),
    ]


def test_near_repeats_match_brute_force_on_dense_and_boundary_points(spark):
    rng = random.Random(1)
    start = datetime(1969, 12, 20)
    points = [
        (
            rng.randint(-900, 900),
            rng.choice([-300, 5, 7, 400]),
            rng.randrange(0, 600, 12),
        )
        for _ in range(300)
    ]
    points += [(50, 5, hour) for hour in (0, 0, 100, 168, 169)] + [
        (446, 533, 168),
        (447, 533, 168),
        (2**31 - 1, 1, 0),
    ]
    rows = [
        record(
            n, x_coordinate=x, y_coordinate=y, crime_date=start + timedelta(hours=hour)
        )
        for n, (x, y, hour) in enumerate(points)
    ]
    expected = []
    for n, (x, y, hour) in enumerate(points):
        neighbours = [
            (a, b, h)
            for a, b, h in points
            if 0 < hour - h <= 168 and (a - x) ** 2 + (b - y) ** 2 <= 660**2
        ]
        latest = max((start + timedelta(hours=h) for *_, h in neighbours), default=None)
        expected.append(
            (
                n,
                len(neighbours),
                sum(point[:2] == (x, y) for point in neighbours),
                latest,
            )
        )
    assert (
        to_sorted_tuples(
            repeats.near_repeats(stg_crimes(landing(spark, *rows))).drop("primary_type")
        )
        == expected
    )
