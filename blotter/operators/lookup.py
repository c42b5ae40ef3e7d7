"""Joins from a large DataFrame to a lookup table whose size is only known at runtime."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from blotter.functions.numeric import total
from blotter.operators.sieve import Sieve
from blotter.sources.scratch import checkpoint_with_metrics, spill_with_metrics
from blotter.sources.tables import create_literal_df

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row and per-field size in a broadcast hash table, excluding variable-length data.
ROW_BYTES = 32
FIELD_BYTES = 8
# A salted join splits each hot key into buckets of at most 1 / SALT_BUCKETS of the rows.
SALT_BUCKETS = 1000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with upper bounds on its row count and the byte size of its variable-length values."""

    table: DataFrame
    rows: int
    text_bytes: int = 0
    _sieves: dict[tuple[str, ...], Sieve] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def measure(cls, df: DataFrame) -> "Lookup":
        """Checkpoint the DataFrame and collect its size metrics in the same pass."""
        df, metrics = checkpoint_with_metrics(df, **_size(df))
        return cls(df, **metrics)

    @classmethod
    def write(cls, df: DataFrame) -> "Lookup":
        """Like ``measure``, but write to scratch storage. Suits large tables and those with an expensive final stage."""
        df, metrics = spill_with_metrics(df, **_size(df))
        return cls(df, **metrics)

    @property
    def is_small(self) -> bool:
        """Whether the table is safe to broadcast."""
        fixed_bytes = ROW_BYTES + FIELD_BYTES * len(self.table.columns)
        return self.rows * fixed_bytes + self.text_bytes <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, on: Sequence[str], how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Join ``rows`` to the table, using a broadcast join if it is small and a salted shuffle join otherwise.

        ``how`` is inner, left, left_semi or left_anti. Set ``skewed=False`` when keys are known to have
        few duplicates, to skip the pass that detects hot keys.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        if skewed:
            return salted_join(rows, self.table, on, how)
        return rows.join(self.table, list(on), how)

    def narrow(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Filter out unmatched rows without a shuffle. Exact for small tables; otherwise false positives may remain."""
        return (
            self.join(rows, on, "left_semi")
            if self.is_small
            else self._sift(rows, on)[0]
        )

    def matched(
        self, rows: DataFrame, on: Sequence[str], skewed: bool = True
    ) -> DataFrame:
        """Semi join for a table that matches few rows. Pre-filtering keeps most unmatched rows out of the shuffle."""
        return self.join(
            rows if self.is_small else self.narrow(rows, on), on, "left_semi", skewed
        )

    def unmatched(
        self, rows: DataFrame, on: Sequence[str], skewed: bool = True
    ) -> DataFrame:
        """Anti join for a table that matches few rows. Rows rejected by the Bloom filter bypass the shuffle."""
        if self.is_small:
            return self.join(rows, on, "left_anti")
        candidates_df, unmatched_df = self._sift(rows, on)
        return self.join(candidates_df, on, "left_anti", skewed).unionByName(
            unmatched_df
        )

    def may_match(self, key: str) -> Column:
        """Return a predicate for the rows that ``narrow`` keeps. The key must have the same type as in the table."""
        if self.is_small:
            return F.col(key).isin(F.broadcast(self.table.select(key)))
        if (key,) not in self._sieves:
            self._sieves[(key,)] = Sieve.of(self.table, [key], self.rows)
        return self._sieves[(key,)].passes(key)

    def _sift(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        # Equal values of different types hash differently, so skip the Bloom filter on a type mismatch.
        if rows.select(*on).dtypes != self.table.select(*on).dtypes:
            return rows, rows.limit(0)
        if (cache_key := tuple(on)) not in self._sieves:
            self._sieves[cache_key] = Sieve.of(self.table, on, self.rows)
        return self._sieves[cache_key].split(rows, on)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, choosing the join strategy from its measured size."""
    return Lookup.measure(lookup_df).join(rows, on, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join that salts each hot key in ``rows``, including null, in proportion to its frequency.

    Only the ``SALT_BUCKETS`` most frequent keys can be hot, so their list is safe to broadcast, and only
    their rows in ``lookup_df`` are replicated. The salt is derived from the input partition id, so it is
    deterministic across task retries regardless of row order.
    """
    key_hash = F.xxhash64(*on)
    top_key_counts = dict(
        rows.groupBy(key_hash).count().orderBy(F.desc("count")).take(SALT_BUCKETS)
    )
    bucket_size = sum(top_key_counts.values()) / SALT_BUCKETS
    hot_keys = [
        (hashed, math.ceil(count / bucket_size))
        for hashed, count in top_key_counts.items()
        if count > bucket_size
    ]
    hot_keys_df = F.broadcast(
        create_literal_df(rows.sparkSession, hot_keys, "_key bigint, _pieces int")
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_pieces")

    salted_df = add_salt(rows, F.spark_partition_id() % num_buckets)
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _size(df: DataFrame) -> dict[str, Column]:
    return {"rows": F.count("*"), "text_bytes": total(_text_bytes(df.schema))}


def _text_bytes(schema: StructType) -> Column:
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampNTZType)
    text_cols = [
        F.col(column.name).cast("string")
        for column in schema
        if not isinstance(column.dataType, fixed_width_types)
    ]
    return sum(
        (F.coalesce(F.octet_length(text_col), F.lit(0)) for text_col in text_cols),
        F.lit(0).cast("long"),
    )
