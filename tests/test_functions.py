"""Test type conversion, key, calendar and numeric functions against values computed by hand or in Python."""

import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.functions import calendar
from blotter.functions.conversion import convert
from blotter.functions.keys import COMPACT_KEYS, HEX_KEYS
from blotter.functions.numeric import exact_ratio, log_gamma
from blotter.schemas import LANDING_SCHEMA
from tests.support.compare import to_sorted_tuples
from tests.support.rows import create_dataframe

# Input string -> expected value, keyed by a column of the target type. Inputs mapped to None are intentionally invalid.
CONVERSION_CASES = {
    "id": {
        " +007\t": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1.0",
                "1e3",
                "1 2",
                "1_000",
                "٣",
                "+",
                " ",
                "\x011",
                "1\xa0",
                "1L",
            ]
        ),
    },
    "ward": {"32767": 32767, "-32768": -32768, "32768": None},
    "arrest": {
        **dict.fromkeys(["true", "T", " Yes ", "y", "ON", "1", "\x0bt\x0c"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "off\n", "0"], False),
        **dict.fromkeys(["tr", "2", "01", " ", "yeſ"]),
    },
    "latitude": {
        "41.1234565": Decimal("41.123457"),
        "-41.1234565": Decimal("-41.123457"),
        "41.12345649999999999999999999999999999999999999": Decimal("41.123456"),
        " +.5e1 ": Decimal(5),
        "5.": Decimal(5),
        "5E-7": Decimal("0.000001"),
        "1e-999999999999": Decimal(0),
        "0e999999999": Decimal(0),
        "999.9999994": Decimal("999.999999"),
        **dict.fromkeys(
            [
                "999.9999995",
                "1e3",
                "1e999999999",
                "NaN",
                "Infinity",
                "1,5",
                ".",
                "1e",
                "1d",
                "0x1p1",
            ]
        ),
    },
    "crime_date": {
        "07/04/2021 09:15:00 PM": datetime(2021, 7, 4, 21, 15),
        "\t7/4/2021 9:5:3 am ": datetime(2021, 7, 4, 9, 5, 3),
        "12/12/2012 12:12:12 AM": datetime(2012, 12, 12, 0, 12, 12),
        " 12/31/9999 12:00:00 pM": datetime(9999, 12, 31, 12),
        "03/08/2020 02:30:00 AM": datetime(2020, 3, 8, 2, 30),
        "03/08/2020 01:30:00 PM": datetime(2020, 3, 8, 13, 30),
        "02/29/0004 01:00:00 AM": datetime(4, 2, 29, 1),
        **dict.fromkeys(
            ["02/29/2021 01:00:00 AM", "13/01/2021 01:00:00 AM", "01/01/21 01:00:00 AM"]
        ),
        **dict.fromkeys(
            [
                "01/01/2021 00:10:00 AM",
                "01/01/2021 13:00:00 PM",
                "01/01/2021 01:60:00 AM",
            ]
        ),
        **dict.fromkeys(
            [
                "01/01/2021 01:00:60 AM",
                "01/01/2021 01:00:00",
                "2021-01-01 01:00:00",
                " ",
            ]
        ),
        **dict.fromkeys(
            [
                "00/01/2021 01:00:00 AM",
                "01/00/2021 01:00:00 AM",
                "01/01/0000 01:00:00 AM",
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("column", CONVERSION_CASES)
def test_converts_strings_to_column_type(spark, configure, column, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    input_df = create_dataframe(spark, zip(CONVERSION_CASES[column]), "text string")
    converted_df = input_df.withColumn(
        "value", convert(F.col("text"), LANDING_SCHEMA[column].dataType)
    )
    assert dict(to_sorted_tuples(converted_df)) == CONVERSION_CASES[column]


def test_surrogate_keys_are_md5_of_documented_input(spark):
    def md5(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    input_df = create_dataframe(
        spark, [("É", None, -3)], "text string, nothing string, number smallint"
    )
    keys_df = input_df.select(
        HEX_KEYS.natural("text"),
        HEX_KEYS.natural("nothing"),
        HEX_KEYS.or_unknown("nothing"),
        HEX_KEYS.composite("text", "nothing", "number", "nothing"),
        COMPACT_KEYS.natural("text"),
    )
    assert to_sorted_tuples(keys_df) == [
        (md5("É"), None, md5("__UNKNOWN__"), md5("É||-3|"), bytes.fromhex(md5("É")))
    ]


def test_day_attributes_over_leap_year(spark):
    days = [date(2019, 12, 31) + timedelta(n) for n in range(368)]
    day_col = F.col("day")
    attributes_df = create_dataframe(spark, zip(days), "day date").select(
        calendar.date_key(day_col),
        *calendar.derive_attributes(day_col, calendar.DAY_ATTRIBUTES),
    )
    assert to_sorted_tuples(attributes_df) == [
        (int(f"{d:%Y%m%d}"), d, d.year, (d.month + 2) // 3, d.month, f"{d:%B}")
        + (d.day, d.isoweekday(), f"{d:%A}", d.isoweekday() > 5)
        for d in days
    ]


def test_seconds_between_uses_wall_clock_time_and_truncates_toward_zero(spark):
    start = datetime(2020, 3, 8, 1)
    deltas = [
        timedelta(seconds=-1.9),
        timedelta(seconds=-0.5),
        timedelta(seconds=1.9),
        timedelta(hours=3),
    ]
    pairs_df = create_dataframe(
        spark,
        [(start, start + delta) for delta in deltas],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert to_sorted_tuples(
        pairs_df.select(calendar.seconds_between(F.col("a"), F.col("b")))
    ) == [(-1,), (0,), (1,), (10_800,)]


def test_exact_ratio_rounds_half_up_for_small_and_large_counts(spark):
    expected = {
        (1, 128): "0.007813",
        (2, 3): "0.666667",
        (5, 5): "1",
        (2**55, 2**62): "0.007813",
    }
    expected[2**55 - 1, 2**62] = "0.007812"
    counts_df = create_dataframe(spark, expected, "part bigint, whole bigint")
    actual = to_sorted_tuples(
        counts_df.withColumn("share", exact_ratio(F.col("part"), F.col("whole")))
    )
    assert actual == sorted((*pair, Decimal(share)) for pair, share in expected.items())


def test_log_gamma(spark):
    input_df = create_dataframe(
        spark, zip([1e-6, 0.5, 1.0, 7.25, 1e4, 1e12]), "x double"
    )
    for x, actual in to_sorted_tuples(input_df.withColumn("y", log_gamma(F.col("x")))):
        assert actual == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-7)
