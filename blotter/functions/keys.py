"""Surrogate keys.

A surrogate key is a hash of the dimension member's natural key. Facts and dimensions compute it with
the same expression, so fact tables derive their foreign keys without joining any dimension.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published keys depend on these constants: the placeholder hashed for nulls, the composite key separator,
# the key for a missing community area and the source system's "not assigned" area code.
UNKNOWN_MEMBER = "__UNKNOWN__"
PART_SEPARATOR = "|"
MISSING_AREA = -1
UNASSIGNED_AREA = 0

HASH_KEY_COLUMNS = (
    "crime_type_key",
    "crime_category_key",
    "location_key",
    "location_type_key",
    "block_key",
)


def _identity(key: Column) -> Column:
    return key


@dataclass(frozen=True)
class KeyScheme:
    """Strategy for deriving a surrogate key from a natural key."""

    digest: Callable[[Column], Column]
    # Convert a key to and from its most compact lossless encoding, which rollups use for grouping and shuffling.
    pack: Callable[[Column], Column] = _identity
    unpack: Callable[[Column], Column] = _identity

    def natural(self, column: str) -> Column:
        """Return the surrogate key for a single column, preserving nulls."""
        return self.digest(F.col(column))

    def or_unknown(self, column: str) -> Column:
        """Return the surrogate key for a single column, mapping nulls to the unknown member."""
        return self.digest(F.coalesce(column, F.lit(UNKNOWN_MEMBER)))

    def composite(self, *columns: str) -> Column:
        """Return the surrogate key for multiple columns. Nulls become empty strings, so the key is never null."""
        parts = [F.expr(f"coalesce(string(`{column}`), '')") for column in columns]
        return self.digest(F.concat_ws(PART_SEPARATOR, *parts))


HEX_KEYS = KeyScheme(F.md5, F.unhex, lambda key: F.lower(F.hex(key)))
COMPACT_KEYS = KeyScheme(lambda text: F.unhex(F.md5(text)))
# Groups and joins exactly like the hashed schemes, so hashing can be deferred until after aggregation.
PLAIN_KEYS = KeyScheme(_identity)


def convert_hash_keys(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    """Apply ``convert`` to every hash key column in the DataFrame."""
    return df.withColumns(
        {name: convert(F.col(name)) for name in df.columns if name in HASH_KEY_COLUMNS}
    )


def area_key(area: Column) -> Column:
    """Return the community area number as its key, or ``MISSING_AREA`` if it is null."""
    return F.coalesce(area.cast("int"), F.lit(MISSING_AREA))


def is_unknown_area(key: Column) -> Column:
    """Check whether the key represents a missing or unassigned area."""
    return key.isin(MISSING_AREA, UNASSIGNED_AREA)
