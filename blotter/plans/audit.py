"""Auditing of corrections: record version history (SCD Type 2) and snapshot diffs for full reloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.models.graph import LANDING_TABLE
from blotter.operators.counting import with_prefix_sums
from blotter.operators.lookup import Lookup
from blotter.plans.merge import landing_month
from blotter.schemas import LANDING_SCHEMA, VERSION_ORDER, with_update_id_column
from blotter.sources.scratch import spill
from blotter.sources.store import TableStore

RECORD_HISTORY = "record_history"
RELOAD_CHANGES = "reload_changes"
# Skew threshold: a record with more versions is numbered across multiple tasks instead of in one window partition.
MAX_WINDOW_VERSIONS = 10_000
# Sentinel partition that the initial history load uses for records about to receive a new version.
_PENDING_VERSION = -100

_VERSION_SCHEMA = with_update_id_column(LANDING_SCHEMA)
_VALUE_COLUMNS = [name for name in LANDING_SCHEMA.names if name != "id"]
_TRACKED_COLUMNS = [name for name in _VALUE_COLUMNS if name != "updated_on"]


def merge_into_history(store: TableStore, feed: DataFrame) -> None:
    """Merge the feed's versions into the history table in one commit, seeding it from the landing table if needed.

    Only files containing a record with a new version are rewritten. The initial load puts those records in a
    separate partition, so the rest are read and written only once. No-op versions are stored without a version
    number, because a late-arriving version may still precede them. The result is therefore independent of
    batching, and reruns are idempotent.
    """
    with store.transaction():
        is_initial_load = RECORD_HISTORY not in store.tables
        history_df = (
            _initial_versions(store.read(LANDING_TABLE))
            if is_initial_load
            else store.read(RECORD_HISTORY)
        )
        seen_update_ids = Lookup.write(
            history_df.select("update_id").where(F.isnotnull("update_id"))
        )
        new_versions_df = spill(
            seen_update_ids.unmatched(
                feed.to(_VERSION_SCHEMA), ["update_id"]
            ).distinct()
        )
        affected_ids = Lookup.write(new_versions_df.select("id").distinct())
        if is_initial_load:
            partition_expr = F.when(
                affected_ids.may_match("id"), _PENDING_VERSION
            ).otherwise(landing_month())
            store.overwrite(RECORD_HISTORY, history_df, partition_expr)
        if not affected_ids.rows:
            return

        def filter_affected(df: DataFrame) -> DataFrame:
            return affected_ids.matched(df, ["id"])

        def merge_versions(df: DataFrame) -> DataFrame:
            versions_df = spill(
                filter_affected(df).select(*_VERSION_SCHEMA.names)
            ).unionByName(new_versions_df)
            return affected_ids.unmatched(df, ["id"]).unionByName(
                _number_versions(versions_df)
            )

        table_version = store.version(RECORD_HISTORY)
        stale_files = store.files_with(
            (
                table_version.during([_PENDING_VERSION])
                if is_initial_load
                else table_version
            ),
            filter_affected,
        )
        store.commit(
            {
                RECORD_HISTORY: store.revise(
                    RECORD_HISTORY, stale_files, merge_versions, landing_month()
                )
            }
        )


def read_history(store: TableStore) -> DataFrame:
    """Read the history without no-op versions. Each row is valid from ``updated_on`` to ``valid_to`` (exclusive)."""
    return store.read(RECORD_HISTORY).where(F.isnotnull("version_no"))


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the records that differ between two landing snapshots: the new row, or the old row for deletes.

    Row hashes are compared first, so few unchanged rows are shuffled with all their columns.
    """
    row_hash = F.xxhash64(
        *[part for name in _VALUE_COLUMNS for part in (F.isnull(name), F.col(name))]
    )
    hashes_df = old.select("id", row_hash.alias("old")).join(
        new.select("id", row_hash.alias("new")), "id", "full"
    )
    changed_ids = Lookup.write(hashes_df.where("old IS DISTINCT FROM new").select("id"))
    before_df, after_df = (
        changed_ids.narrow(df, ["id"]).select(
            "id", F.struct(*_VALUE_COLUMNS).alias(name)
        )
        for name, df in {"old": old, "new": new}.items()
    )
    change_kind = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("updated")
    )
    changed_cols = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in _VALUE_COLUMNS
    ]
    return (
        before_df.join(after_df, "id", "full")
        .where("old IS DISTINCT FROM new")
        .withColumn("shown", F.coalesce("new", "old"))
        .withColumns(
            {
                "change_kind": change_kind,
                "changed_columns": F.when(
                    change_kind == "updated", F.concat_ws(",", *changed_cols)
                ),
            }
        )
        .select("id", "shown.*", "change_kind", "changed_columns")
    )


def write_snapshot_diff(store: TableStore, old: DataFrame, new: DataFrame) -> DataFrame:
    """Write the result of ``diff_snapshots`` to a table and return that table."""
    store.overwrite(RELOAD_CHANGES, diff_snapshots(old, new))
    return store.read(RELOAD_CHANGES)


def _initial_versions(landing_df: DataFrame) -> DataFrame:
    scd_cols = {
        "version_no": F.lit(1),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "is_current": F.lit(True),
    }
    return landing_df.to(_VERSION_SCHEMA).withColumns(scd_cols)


def _number_versions(versions_df: DataFrame) -> DataFrame:
    """Assign version numbers and validity intervals, given all versions of each record. No-op versions get neither."""
    hot_ids = Lookup.write(
        versions_df.groupBy("id")
        .count()
        .where(F.col("count") > MAX_WINDOW_VERSIONS)
        .select("id")
    )
    unskewed_df = _number_versions_with_windows(
        hot_ids.unmatched(versions_df.dropna(subset=["id"]), ["id"])
    )
    return (
        unskewed_df.unionByName(
            _number_versions_with_joins(hot_ids.matched(versions_df, ["id"]))
        )
        if hot_ids.rows
        else unskewed_df
    )


def _number_versions_with_windows(versions_df: DataFrame) -> DataFrame:
    """Number versions with window functions that share a single shuffle and sort."""
    window = Window.partitionBy("id").orderBy(*VERSION_ORDER)
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    is_change = F.col("changes")
    flagged_df = versions_df.withColumn(
        "changes", ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    )
    version_no = F.count_if(is_change).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_change = F.expr(
        "lead(if(changes, struct(updated_on), NULL)) IGNORE NULLS"
    ).over(window)
    return flagged_df.withColumns(
        {"number": version_no, "following": next_change}
    ).select(
        *_VERSION_SCHEMA.names,
        F.when(is_change, F.col("number").cast("int")).alias("version_no"),
        F.when(is_change, F.col("following.updated_on")).alias("valid_to"),
        (is_change & F.isnull("following")).alias("is_current"),
    )


def _number_versions_with_joins(versions_df: DataFrame) -> DataFrame:
    """Number versions with self-joins on row index instead of lag/lead, so a record may have any number of them."""

    def with_row_index(df: DataFrame) -> DataFrame:
        return with_prefix_sums(df, ["id"], VERSION_ORDER, place=F.lit(1)).select(
            *_VERSION_SCHEMA.names, "place"
        )

    def with_offset_value(df: DataFrame, offset: int, value: Column) -> DataFrame:
        shifted_df = df.select(
            "id", (F.col("place") - offset).alias("place"), value.alias("neighbour")
        )
        return df.join(shifted_df, ["id", "place"], "left")

    tracked_values = F.struct(*_TRACKED_COLUMNS)
    flagged_df = with_offset_value(with_row_index(versions_df), -1, tracked_values)
    flagged_df = spill(
        flagged_df.select(
            *_VERSION_SCHEMA.names,
            tracked_values.eqNullSafe(F.col("neighbour")).alias("is_repeat"),
        )
    )
    changes_df = with_offset_value(
        with_row_index(flagged_df.where("NOT is_repeat")), 1, F.struct("updated_on")
    ).select(
        *_VERSION_SCHEMA.names,
        (F.col("place") + 1).cast("int").alias("version_no"),
        F.col("neighbour.updated_on").alias("valid_to"),
        F.isnull("neighbour").alias("is_current"),
    )
    unchanged_df = flagged_df.where("is_repeat").select(
        *_VERSION_SCHEMA.names, F.lit(False).alias("is_current")
    )
    return changes_df.unionByName(unchanged_df, allowMissingColumns=True)
