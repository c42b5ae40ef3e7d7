"""Deduplication to the latest version of each record, and change detection for upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.combine import union_all
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import checkpoint_with_metrics


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, with nulls sorting lowest.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    A subsequent join on the same key does not need to shuffle these rows again.
    """
    latest_df = df.groupBy(*key_cols).agg(
        _max_by_struct(df.columns, order_cols).alias("winner")
    )
    return latest_df.select(
        *[
            name if name in key_cols else F.col("winner")[name].alias(name)
            for name in df.columns
        ]
    )


@dataclass(frozen=True)
class ChangeSet:
    """Incoming records to upsert: those that are new, or newer than their stored version."""

    rows: DataFrame
    count: int
    key: str
    # Months that rows are removed from (``vacated``) and added to (``entered``).
    vacated: frozenset[int]
    entered: frozenset[int]
    # Keys of the superseded stored records, in column ``_record``. Inserts are excluded: they have no stored row.
    replaced: Lookup

    @property
    def touched(self) -> frozenset[int]:
        """All months with added or removed rows."""
        return self.vacated | self.entered

    def remove_from(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose ``key_col`` does not match a replaced record (anti join)."""
        return self._join(df, key_col, self.replaced.unmatched)

    def find_in(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose ``key_col`` matches a replaced record (semi join)."""
        return self._join(df, key_col, self.replaced.matched)

    def apply_to(self, target_df: DataFrame) -> DataFrame:
        """Return ``target_df`` with the changes upserted."""
        return self.remove_from(target_df, self.key).unionByName(self.rows)

    @staticmethod
    def _join(
        df: DataFrame, key_col: str, join_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        joined_df = join_fn(
            df.withColumnRenamed(key_col, "_record"), ["_record"], skewed=False
        )
        return joined_df.withColumnRenamed("_record", key_col)


def detect_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    month_expr: Column,
) -> ChangeSet:
    """Find the inserts and updates in ``source_df``. ``target_df`` must be unique on the integer ``key_col``.

    Only the key, the ordering columns and the inputs of ``month_expr`` are read from the target, which is
    prefiltered so that few rows without a source match are shuffled. A version that ties with the stored one
    is ignored, so reprocessing it is idempotent.
    """
    source_df = source_df.select(*target_df.columns)
    prefiltered_target_df = Lookup(source_df.select(key_col), source_df.count()).narrow(
        target_df, [key_col]
    )
    candidates_df = union_all(
        [
            source_df,
            prefiltered_target_df.select(
                key_col, *order_cols, month_expr.alias("_stored_in")
            ),
        ]
    )
    # Only target rows have ``_stored_in``, so using it as the last ordering column breaks ties in their favour.
    latest_df = candidates_df.groupBy(key_col).agg(
        _max_by_struct(candidates_df.columns, [*order_cols, "_stored_in"]).alias(
            "winner"
        ),
        F.max("_stored_in").alias("_vacated"),
    )
    upserts_df, metrics = checkpoint_with_metrics(
        latest_df.select("winner.*", "_vacated").where(F.isnull("_stored_in")),
        rows=F.count("*"),
        replaced=F.count("_vacated"),
        vacated=F.collect_set("_vacated"),
        entered=F.collect_set(month_expr),
    )
    old_months = frozenset(metrics["vacated"])
    new_months = frozenset(metrics["entered"])
    replaced_keys = Lookup(
        upserts_df.where(F.isnotnull("_vacated")).select(
            F.col(key_col).alias("_record")
        ),
        metrics["replaced"],
    )
    return ChangeSet(
        upserts_df.select(*target_df.columns),
        metrics["rows"],
        key_col,
        old_months,
        new_months,
        replaced_keys,
    )


def _max_by_struct(columns: Sequence[str], order_cols: Sequence[str]) -> Column:
    return F.max_by(F.struct(*columns), F.struct(*order_cols))
