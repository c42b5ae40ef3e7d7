"""Upsert the feed of new and corrected records into the landing table."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import month_key
from blotter.models.graph import LANDING_TABLE
from blotter.operators.versions import ChangeSet, detect_changes
from blotter.schemas import VERSION_ORDER, with_update_id_column
from blotter.sources.store import TableStore

UNDATED = 0


def landing_month() -> Column:
    """Return a merged record's partition month, or ``UNDATED`` if it has no date."""
    return F.coalesce(month_key("crime_date"), F.lit(UNDATED))


def preview_merge(landing_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the result of merging the feed into the landing rows, without writing to the table."""
    landing_df = landing_df.to(with_update_id_column(landing_df.schema))
    return _detect_landing_changes(landing_df, feed_df).apply_to(landing_df)


def merge_feed(
    store: TableStore, feed_df: DataFrame, table: str = LANDING_TABLE
) -> ChangeSet:
    """Upsert the feed into the stored landing table in one commit, keeping the latest version of each id.

    Only files containing a replaced row are rewritten, regardless of how the table was created, and the output
    is partitioned by period. Duplicate, out-of-order and replayed messages are handled safely.
    """
    table_version = store.version(table)
    table_version = replace(
        table_version, schema=with_update_id_column(table_version.schema)
    )
    changes = _detect_landing_changes(store.scan(table_version), feed_df)
    if changes.count:
        stale_files = store.files_with(
            table_version.during(changes.vacated), lambda df: changes.find_in(df, "id")
        )
        table_version = store.revise(
            table, stale_files, changes.apply_to, landing_month()
        )
    store.commit({table: table_version})
    return changes


def _detect_landing_changes(landing_df: DataFrame, feed_df: DataFrame) -> ChangeSet:
    return detect_changes(
        landing_df, feed_df.to(landing_df.schema), "id", VERSION_ORDER, landing_month()
    )
