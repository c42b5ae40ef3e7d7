"""Strict parsing of exported strings into typed values.

Each parser returns null for input that does not match its type's format. Spark's casts alone are too
lenient (they accept ``1.5`` as an integer) and recognise too few boolean literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted formats for exported values. Matching ignores case and surrounding ASCII whitespace.
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?"
TIMESTAMP_PATTERN = (
    r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (0?[1-9]|1[0-2]):([0-5]?\d):([0-5]?\d) [AP]M"
)
TRUE_PATTERN = "true|t|yes|y|on|1"
FALSE_PATTERN = "false|f|no|n|off|0"


def _full_match_pattern(pattern: str) -> str:
    return rf"(?i)\A\s*+(?:{pattern})\s*+\z"


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only ASCII whitespace."""
    return text.rlike(r"\A\s*+\z")


def to_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an optionally signed integer within the range of ``data_type``."""
    return F.when(
        text.rlike(_full_match_pattern(INTEGER_PATTERN)), text.try_cast(data_type)
    )


def to_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero to the scale of ``data_type``.

    The magnitude is checked as a double first, because a direct decimal cast would expand arbitrarily large exponents.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~text.rlike(_full_match_pattern(DECIMAL_PATTERN)), F.lit(None))
        .when(magnitude < 10.0 ** -(data_type.scale + 1), F.lit(0).cast(data_type))
        .when(magnitude < 10.0**data_type.precision, text.try_cast(data_type))
    )


def to_boolean(text: Column) -> Column:
    """Parse any of the accepted boolean literals."""
    return F.when(text.rlike(_full_match_pattern(FALSE_PATTERN)), False).when(
        text.rlike(_full_match_pattern(TRUE_PATTERN)), True
    )


def to_timestamp(text: Column) -> Column:
    """Parse a valid ``M/D/YYYY h:m:s AM`` or ``PM`` string as a wall-clock timestamp."""
    pattern = _full_match_pattern(TIMESTAMP_PATTERN)
    timestamp_12h = F.regexp_replace(text, pattern, "$3-$1-$2 $4:$5:$6").try_cast(
        "timestamp_ntz"
    )
    is_pm = text.contains("P") | text.contains("p")
    half_day_offset = is_pm.cast("int") - text.contains(" 12:").cast("int")
    return F.when(
        text.rlike(pattern),
        timestamp_12h + F.expr("INTERVAL 12 HOURS") * half_day_offset,
    )


def convert(text: Column, data_type: DataType) -> Column:
    """Convert a string column to any data type used in the landing schema."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return to_integer(text, data_type)
        case DecimalType():
            return to_decimal(text, data_type)
        case BooleanType():
            return to_boolean(text)
        case TimestampNTZType():
            return to_timestamp(text)
    raise TypeError(f"no conversion from text to {data_type.simpleString()}")
