"""Numeric helpers that have no built-in Spark equivalent."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers without casting to double, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded half up to six decimal places. Exact for counts of any size."""

    def scaled_ratio(data_type: str) -> Column:
        return integer_divide(
            numerator.cast(data_type) * 2_000_000 + denominator,
            denominator.cast(data_type) * 2,
        )

    # High-precision decimals are slow, so use them only where a bigint would overflow.
    rounded = F.when(denominator < 2**42, scaled_ratio("bigint")).otherwise(
        scaled_ratio("decimal(19,0)")
    )
    return (rounded.cast("decimal(7,0)") * F.lit(Decimal("0.000001"))).cast(
        "decimal(7,6)"
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def logit(probability: Column) -> Column:
    """Convert a probability to log-odds."""
    return F.log(probability) - F.log1p(-probability)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability, clamping the input so the result is strictly between 0 and 1."""
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))


def log_gamma(x: Column) -> Column:
    """Approximate ln Gamma(x) for positive x to about eight decimal places.

    Evaluates Stirling's series at x + 5, then applies the gamma recurrence to shift back to x.
    """
    z = x + 5
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
