"""Test that the data quality checks pass on valid marts and detect each kind of corruption."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    HOURLY_FACT,
    MONTHLY_FACT,
)
from blotter.plans.build import write_models
from blotter.quality.checks import find_duplicate_values
from blotter.quality.suite import (
    CHECKS,
    Check,
    get_model_checks,
    run_checks,
    violations,
)
from blotter.warehouse import Warehouse
from tests.support.compare import to_sorted_tuples
from tests.support.rows import create_dataframe, landing, record

# Each case is (table to corrupt, corrupting transform, expected violation count per failing check).
CORRUPTION_CASES = {
    "repeated and missing ids": (
        "crimes",
        lambda df: df.union(df).union(df).withColumn("id", F.nullif("id", F.lit(1))),
        {
            ("crimes", "unique", "id"): 3,
            ("crimes", "not_null", "id"): 3,
            ("stg_crimes", "unique", "crime_id"): 2,
            ("stg_crimes", "not_null", "crime_id"): 3,
        },
    ),
    "a member doubled and one lost": (
        "dim_block",
        lambda df: df.union(df).where("block = 'B'"),
        {
            ("dim_block", "unique", "block_key"): 1,
            ("dim_block", "unique", "block"): 1,
            (ATOMIC_FACT, "relationships", "block_key"): 2,
            (BLOCK_PROFILE_FACT, "relationships", "block_key"): 2,
        },
    ),
    "a month appended twice": (
        MONTHLY_FACT,
        lambda df: df.union(df.where("month_key = 202003")),
        {(MONTHLY_FACT, "grain"): 2, (MONTHLY_FACT, "reconciles"): 1},
    ),
    "an empty rollup": (
        AREA_FACT,
        lambda df: df.limit(0),
        {(AREA_FACT, "reconciles"): 1},
    ),
    "an hour lost": (
        HOURLY_FACT,
        lambda df: df.where("hour_key > 0"),
        {(HOURLY_FACT, "reconciles"): 1},
    ),
    "a key lost": (
        HOURLY_FACT,
        lambda df: df.withColumn("hour_key", F.nullif("hour_key", F.lit(12))),
        {(HOURLY_FACT, "not_null", "hour_key"): 2},
    ),
    "a place type lost": (
        BLOCK_PROFILE_FACT,
        lambda df: df.where("location_type_key <> md5('__UNKNOWN__')"),
        {(BLOCK_PROFILE_FACT, "shares"): 1, (BLOCK_PROFILE_FACT, "reconciles"): 1},
    ),
    "the last month lost": (
        CUMULATIVE_FACT,
        lambda df: df.where("month_key < 202101"),
        {(CUMULATIVE_FACT, "grand_total"): 1},
    ),
}


@pytest.fixture(scope="module")
def sound(spark) -> Warehouse:
    rows = [
        record(1, block="A"),
        record(
            2, block="A", iucr="0281", location_description=None, community_area=None
        ),
        record(3, block="B", crime_date="2021-01-01 00:00"),
        record(4, block=None, crime_date=None),
    ]
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite("crimes", landing(spark, *rows))
    write_models(warehouse)
    return warehouse


def test_suite_has_74_distinct_checks():
    expected_counts = {
        "unique": 16,
        "not_null": 34,
        "relationships": 17,
        "reconciles": 4,
        "grain": 1,
        "shares": 1,
    }
    assert Counter(check.check_name for check in set(CHECKS)) == expected_counts | {
        "grand_total": 1
    }


def test_duplicates_are_detected_per_column_without_normalization(spark):
    df = create_dataframe(
        spark,
        [(1, "1"), (1, "a"), (None, "a "), (None, ""), (2, "")],
        "id bigint, code string",
    )
    assert to_sorted_tuples(find_duplicate_values(df, ["id", "code"])) == [
        ("code", "", 2),
        ("id", "1", 2),
    ]


def test_valid_marts_pass_all_checks(sound):
    assert run_checks(sound) == {}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_corruption_yields_expected_violation_counts_and_rows(sound, warehouse, damage):
    table, corrupt, violation_counts = CORRUPTION_CASES[damage]
    expected = {Check(*check): count for check, count in violation_counts.items()}
    warehouse.commit(sound.tables)
    warehouse.overwrite(table, corrupt(sound.read(table)))
    assert (
        run_checks(warehouse, get_model_checks({check.model for check in expected}))
        == expected
    )
    assert {
        check: violations(warehouse, check).count() for check in expected
    } == expected
