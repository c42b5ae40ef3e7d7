"""Keys and labels for the date and time dimensions.

Timestamps are wall-clock times. They are never formatted or cast to a time-zone-aware type here, because either
would shift a time that falls in a daylight saving gap of the session time zone.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numeric import integer_divide

Attributes = Mapping[str, Callable[[Column], Column]]

# Labels for months, weekdays (Monday first) and the four six-hour day parts.
MONTH_NAMES = "January,February,March,April,May,June,July,August,September,October,November,December"
DAY_NAMES = "Monday,Tuesday,Wednesday,Thursday,Friday,Saturday,Sunday"
DAY_PARTS = "LATE NIGHT,MORNING,AFTERNOON,EVENING"


def _label_at(labels: str, position: Column) -> Column:
    return F.element_at(F.split(F.lit(labels), ","), position)


def _format_time(hour: Column, minute: Column) -> Column:
    return F.concat_ws(
        ":", F.lpad(hour.cast("string"), 2, "0"), F.lpad(minute.cast("string"), 2, "0")
    )


def month_key(moment: Column | str) -> Column:
    """Return the YYYYMM key of a date or timestamp."""
    return F.year(moment) * 100 + F.month(moment)


def date_key(moment: Column | str) -> Column:
    """Return the YYYYMMDD key of a date or timestamp."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def time_key(moment: Column | str) -> Column:
    """Return the HHMM key of a timestamp."""
    return F.hour(moment) * 100 + F.minute(moment)


def coarser_key(key: Column | str) -> Column:
    """Roll a key up one grain by dropping its last two digits: day to month, month to year, minute to hour."""
    return integer_divide(key, 100).cast("int")


def first_day(month: Column) -> Column:
    """Return the first day of a YYYYMM month."""
    return F.make_date(coarser_key(month), month % 100, F.lit(1))


def month_index(month: Column) -> Column:
    """Convert a YYYYMM key to a sequential index in which consecutive months differ by one."""
    return coarser_key(month) * 12 + month % 100


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def day_name(weekday: Column) -> Column:
    """Return the English name of an ISO weekday, regardless of locale."""
    return _label_at(DAY_NAMES, weekday)


def is_weekend(weekday: Column) -> Column:
    """Return whether an ISO weekday is Saturday or Sunday."""
    return weekday >= 6


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("long")


def derive_attributes(value: Column, attributes: Attributes) -> list[Column]:
    """Derive one aliased column per attribute from ``value``."""
    return [derive(value).alias(name) for name, derive in attributes.items()]


# Attributes derived from any date in the month.
MONTH_ATTRIBUTES: Attributes = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": lambda day: _label_at(MONTH_NAMES, F.month(day)),
}

# Attributes derived from a date or timestamp.
DAY_ATTRIBUTES: Attributes = {
    "full_date": lambda day: day.cast("date"),
    **MONTH_ATTRIBUTES,
    "day_of_month": F.dayofmonth,
    "day_of_week": iso_weekday,
    "day_name": lambda day: day_name(iso_weekday(day)),
    "is_weekend": lambda day: is_weekend(iso_weekday(day)),
}

# Attributes derived from an HHMM key. Unknown times default to 00:00, which is_midnight_default flags.
MINUTE_ATTRIBUTES: Attributes = {
    "hour_24": coarser_key,
    "minute": lambda key: key % 100,
    "time_label": lambda key: _format_time(coarser_key(key), key % 100),
    "hour_12": lambda key: (coarser_key(key) + 11) % 12 + 1,
    "am_pm": lambda key: F.when(key < 1200, "AM").otherwise("PM"),
    "day_part": lambda key: _label_at(
        DAY_PARTS, integer_divide(key, 600).cast("int") + 1
    ),
    "is_midnight_default": lambda key: key == 0,
}
