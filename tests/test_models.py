"""Test the staging view, dimensions and facts against hand-computed results for a small dataset."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions.keys import PLAIN_KEYS
from blotter.models.dimensions import dim_crime_type
from blotter.models.graph import (
    DIMENSION_BY_KEY,
    FOREIGN_KEYS,
    MODELS,
    group_into_layers,
    select_models,
)
from blotter.models.history import dim_crime_type_history
from blotter.models.staging import stg_crimes
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import landing, record

COLUMNS = "crime_date block iucr primary_type location_description arrest domestic beat district ward community_area"
RECORDS = [
    (
        "2019-11-30 00:00",
        "A",
        "0281",
        "OLD",
        "street",
        True,
        False,
        "0111",
        "001",
        42,
        32,
    ),
    (
        "2019-11-30 00:30",
        "A ",
        "0281",
        "OLD",
        " STREET ",
        False,
        True,
        "0111",
        "001",
        42,
        32,
    ),
    (
        "2019-12-01 08:59",
        "A",
        "0820",
        "theft",
        "OTHER",
        None,
        False,
        "0111",
        "001",
        None,
        None,
    ),
    ("2020-02-29 12:00", "B", "0281", "NEW", None, True, True, "12", "3", 1, 0),
    ("2020-02-29 23:59:59", "B", "0820", "THEFT", " ", False, False, "1", "23", 1, 0),
    (None, "C", "0999", "ARSON", "ALLEY", True, True, "9", "9", 9, 9),
]

# Model name -> (columns to select, expected rows). Surrogate keys appear as their unhashed input strings.
EXPECTED = {
    "dim_date": ("date_key day_of_week", [(20191130, 6), (20191201, 7), (20200229, 6)]),
    "dim_month": (
        "month_key month_name",
        [(201911, "November"), (201912, "December"), (202002, "February")],
    ),
    "dim_crime_type": ("iucr primary_type", [("0281", "NEW"), ("0820", "THEFT")]),
    "dim_crime_category": ("primary_type", [("NEW",), ("THEFT",)]),
    "dim_location": (
        "location_key",
        [("0111|001|42|32",), ("0111|001||",), ("12|3|1|0",), ("1|23|1|0",)],
    ),
    "dim_location_type": (
        "*",
        [
            ("OTHER", "OTHER", False),
            ("STREET", "STREET", False),
            ("__UNKNOWN__", None, True),
        ],
    ),
    "dim_block": ("block", [("A",), ("B",)]),
    "dim_community_area": ("*", [(-1, None, True), (0, 0, True), (32, 32, False)]),
    "fct_crimes": (
        "crime_id time_key is_crime",
        [(1, 0, 1), (2, 30, 1), (3, 859, 1), (4, 1200, 1), (5, 2359, 1)],
    ),
    "fct_monthly_crime_types": (
        "*",
        [
            (201911, "0281", 2, 1, 1, 1),
            (201912, "0820", 1, 0, 0, 1),
            (202002, "0281", 1, 1, 1, 1),
            (202002, "0820", 1, 0, 0, 1),
        ],
    ),
    "fct_crime_types_cumulative": (
        "crime_type_key month_key crime_count cumulative_crime_count ytd_crime_count cumulative_arrest_count",
        [
            ("0281", 201911, 2, 2, 2, 1),
            ("0281", 201912, 0, 2, 2, 1),
            ("0281", 202002, 1, 3, 1, 2),
            ("0820", 201911, 0, 0, 0, 0),
            ("0820", 201912, 1, 1, 1, 0),
            ("0820", 202002, 1, 2, 1, 0),
        ],
    ),
    "fct_monthly_area_crimes": (
        "month_key community_area_key crime_category_key crime_count",
        [
            (201911, 32, "NEW", 2),
            (201912, -1, "THEFT", 1),
            (202002, 0, "NEW", 1),
            (202002, 0, "THEFT", 1),
        ],
    ),
    "fct_hourly_crime_profile": (
        "hour_key day_name crime_count",
        [
            (0, "Saturday", 2),
            (8, "Sunday", 1),
            (12, "Saturday", 1),
            (23, "Saturday", 1),
        ],
    ),
    "fct_block_location_profile": (
        "*",
        [
            ("A", "OTHER", 1, 3, Decimal("0.333333")),
            ("A", "STREET", 2, 3, Decimal("0.666667")),
        ]
        + [("B", "__UNKNOWN__", 2, 2, Decimal(1))],
    ),
}


@pytest.fixture
def model(spark):
    rows = [
        record(n, **dict(zip(COLUMNS.split(), row)))
        for n, row in enumerate(RECORDS, start=1)
    ]

    def build_model(name: str):
        return (
            MODELS[name].rows(spark, build_model, PLAIN_KEYS)
            if name in MODELS
            else landing(spark, *rows)
        )

    return build_model


@pytest.mark.parametrize("name", EXPECTED)
def test_model_matches_expected_rows(model, name):
    columns, expected_rows = EXPECTED[name]
    assert to_sorted_tuples(model(name).select(*columns.split())) == expected_rows


def test_time_dimensions_cover_full_day_regardless_of_input(model):
    minutes = to_sorted_tuples(model("dim_time_of_day"))
    hours = to_sorted_tuples(model("dim_hour"))
    assert [row[0] for row in minutes] == [
        hour * 100 + minute for hour in range(24) for minute in range(60)
    ]
    assert minutes[0] == (0, 0, 0, "00:00", 12, "AM", "LATE NIGHT", True)
    assert minutes[1] == (1, 0, 1, "00:01", 12, "AM", "LATE NIGHT", False)
    assert minutes[719] == (1159, 11, 59, "11:59", 11, "AM", "MORNING", False)
    assert minutes[720] == (1200, 12, 0, "12:00", 12, "PM", "AFTERNOON", False)
    assert len(hours) == 24
    assert hours[0] == (0, 0, "LATE NIGHT", True, "00:00")
    assert hours[18] == (18, 18, "EVENING", False, "18:00")


def test_staging_trims_only_spaces_and_uppercases_only_labels(spark):
    raw_values = {
        "block": " a\t ",
        "iucr": "  ",
        "primary_type": " straße",
        "description": "é  x\xa0",
        "fbi_code": "08b",
    }
    staged_df = stg_crimes(landing(spark, record(1, **raw_values)))
    assert to_sorted_tuples(staged_df.select(*raw_values)) == [
        ("a\t", None, "STRASSE", "É  X\xa0", "08b")
    ]
    assert_same_rows(
        stg_crimes(staged_df.withColumn("id", F.col("crime_id"))), staged_df
    )


def test_current_label_is_chosen_by_recency_then_frequency_then_sort_order(spark):
    labels_by_code = {
        "latest": [("2020-01-01", "A"), ("2020-01-01", "A"), ("2020-01-02", None)],
        "commonest": [("2020-01-02", "A"), ("2019-01-01", "B"), ("2020-01-02", "B")],
        "lowest": [("2020-01-02", None), ("2020-01-02", "É"), ("2020-01-02", "Z")],
    }
    rows = [
        record(0, iucr=code, crime_date=day, primary_type=label)
        for code in labels_by_code
        for day, label in labels_by_code[code]
    ]
    current_labels_df = dim_crime_type(stg_crimes(landing(spark, *rows))).select(
        "iucr", "primary_type"
    )
    assert dict(to_sorted_tuples(current_labels_df)) == {
        "latest": None,
        "commonest": "B",
        "lowest": "Z",
    }


def test_reverting_to_earlier_label_creates_new_scd2_version(spark):
    label_by_month = {1: "A", 2: "A", 4: None, 5: None, 9: "A"}
    rows = [
        record(month, crime_date=f"2020-0{month}-01", primary_type=label)
        for month, label in label_by_month.items()
    ]
    history_df = dim_crime_type_history(stg_crimes(landing(spark, *rows))).drop(
        "iucr", "description", "fbi_code"
    )
    assert to_sorted_tuples(history_df) == [
        (1, "A", 202001, 202004, False),
        (2, None, 202004, 202009, False),
        (3, "A", 202009, None, True),
    ]


def test_models_are_ordered_after_inputs_and_not_before_referenced_dimensions():
    built = {"crimes"}
    for layer in group_into_layers(MODELS):
        assert all(built.issuperset(MODELS[name].reads) for name in layer)
        built.update(layer)
        assert all(
            DIMENSION_BY_KEY[key] in built
            for name in layer
            for key in FOREIGN_KEYS.get(name, ())
        )


def test_selectors_include_upstream_and_downstream_models():
    assert select_models(["dim_hour", "+dim_month"]) == [
        "stg_crimes",
        "dim_date",
        "dim_hour",
        "dim_month",
    ]
    assert select_models(["dim_month+"]) == ["dim_month", "fct_crime_types_cumulative"]
    with pytest.raises(LookupError):
        select_models(["dim_nothing"])
