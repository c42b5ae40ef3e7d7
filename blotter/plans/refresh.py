"""Incremental month-end refresh: equivalent to a full rebuild, with expensive work limited to affected months."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.models.facts import (
    PROFILE_INPUT_COLUMNS,
    apply_block_profile_delta,
    apply_hourly_profile_delta,
    fact_month,
    fct_crimes,
    in_months,
)
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    HOURLY_FACT,
    MODELS,
    MONTHLY_FACT,
    ROLLUPS,
)
from blotter.models.staging import stg_crimes
from blotter.operators.versions import ChangeSet
from blotter.plans.build import write_models
from blotter.plans.merge import UNDATED, merge_feed
from blotter.plans.relabel import diff_crime_types
from blotter.quality.checks import find_unreconciled_rollups
from blotter.sources.scratch import spill
from blotter.sources.store import FILE, Version
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Summary of the feed's changes, with any nonzero incident count differences (rollup minus atomic fact)."""

    changed_records: int
    touched_months: frozenset[int]
    differences: Mapping[str, int]


def refresh(warehouse: Warehouse, feed_df: DataFrame) -> RefreshReport:
    """Merge the feed and update every mart in a single commit.

    In the landing table and the atomic fact, only files containing a replaced row are rewritten. The two
    monthly snapshots are recomputed only for affected months. The hourly and block profiles are updated with
    deltas from the changed incidents, which are looked up once. Dimensions are rebuilt from column-pruned
    scans, because a correction can remove a member's last incident.
    """
    write_models(warehouse, resume=True)
    old_types_df = warehouse.read("dim_crime_type")
    with warehouse.transaction():
        changes = merge_feed(warehouse, feed_df)
        months = changes.touched - {UNDATED}
        replaced_df = _find_replaced_incidents(warehouse, changes)
        incremental_builders = {
            ATOMIC_FACT: lambda: upsert_atomic_fact(warehouse, changes, replaced_df),
            MONTHLY_FACT: lambda: _recompute_months(warehouse, MONTHLY_FACT, months),
            AREA_FACT: lambda: _recompute_months(
                warehouse,
                AREA_FACT,
                months | _find_recategorised_months(warehouse, old_types_df),
            ),
            HOURLY_FACT: lambda: _update_hourly_profile(
                warehouse, replaced_df, changes
            ),
            BLOCK_PROFILE_FACT: lambda: _update_block_profile(
                warehouse, replaced_df, changes
            ),
        }
        write_models(warehouse, resume=True, shortcuts=incremental_builders)
    return RefreshReport(changes.count, months, _rollup_count_differences(warehouse))


def upsert_atomic_fact(
    warehouse: Warehouse, changes: ChangeSet, replaced_df: DataFrame | None = None
) -> Version:
    """Write a new atomic fact version, upserting changed incidents and deleting those that no longer have a date.

    Pass the replaced incidents and their source files as ``replaced_df`` to avoid scanning for them again.
    """
    upserts_df = _build_new_incidents(warehouse, changes)

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        return changes.remove_from(existing_df, "crime_id").unionByName(upserts_df)

    pruned_version = warehouse.version(ATOMIC_FACT).during(changes.vacated)
    if replaced_df is None:
        stale_files = warehouse.files_with(
            pruned_version, lambda df: changes.find_in(df, "crime_id")
        )
    else:
        stale_files = warehouse.files_of(pruned_version, replaced_df)
    return warehouse.revise(ATOMIC_FACT, stale_files, apply_changes, fact_month())


def replace_months(
    snapshot_df: DataFrame, months: Collection[int], recomputed_df: DataFrame
) -> DataFrame:
    """Return the monthly snapshot with the rows for ``months`` replaced by ``recomputed_df``."""
    return snapshot_df.where(~F.col("month_key").isin(*months)).unionByName(
        recomputed_df
    )


def _build_new_incidents(warehouse: Warehouse, changes: ChangeSet) -> DataFrame:
    return fct_crimes(stg_crimes(changes.rows), keys=warehouse.keys)


def _find_replaced_incidents(warehouse: Warehouse, changes: ChangeSet) -> DataFrame:
    """Return the stored incidents superseded by ``changes``, with their source files."""
    candidates_df = warehouse.scan_with_files(
        warehouse.version(ATOMIC_FACT).during(changes.vacated)
    )
    replaced_df = changes.find_in(candidates_df, "crime_id").select(
        *PROFILE_INPUT_COLUMNS, FILE
    )
    return spill(replaced_df) if changes.vacated else replaced_df.limit(0)


def _update_hourly_profile(
    warehouse: Warehouse, replaced_df: DataFrame, changes: ChangeSet
) -> Version:
    profile_df = warehouse.read(HOURLY_FACT)
    added_df = _build_new_incidents(warehouse, changes)
    return warehouse.write(
        HOURLY_FACT, apply_hourly_profile_delta(profile_df, replaced_df, added_df)
    )


def _update_block_profile(
    warehouse: Warehouse, replaced_df: DataFrame, changes: ChangeSet
) -> Version:
    profile_df = warehouse.read(BLOCK_PROFILE_FACT)
    added_df = _build_new_incidents(warehouse, changes)
    return warehouse.write(
        BLOCK_PROFILE_FACT,
        apply_block_profile_delta(profile_df, replaced_df, added_df, warehouse.keys),
    )


def _recompute_months(
    warehouse: Warehouse, model: str, months: Collection[int]
) -> Version:
    incidents_df = warehouse.scan(warehouse.version(ATOMIC_FACT).during(months)).where(
        in_months(months)
    )

    def read_input(name: str) -> DataFrame:
        return incidents_df if name == ATOMIC_FACT else warehouse.read(name)

    recomputed_df = MODELS[model].rows(warehouse.spark, read_input, warehouse.keys)
    return warehouse.write(
        model, replace_months(warehouse.read(model), months, recomputed_df)
    )


def _find_recategorised_months(
    warehouse: Warehouse, old_types_df: DataFrame
) -> set[int]:
    """Return the months containing a code whose category changed, since that change applies to its entire history."""
    diff_df = diff_crime_types(old_types_df, warehouse.read("dim_crime_type"))
    recategorised_df = diff_df.where(
        ~F.col("primary_type").eqNullSafe(F.col("old_primary_type"))
    )
    affected_df = warehouse.read(MONTHLY_FACT).join(
        recategorised_df, "crime_type_key", "left_semi"
    )
    return set(affected_df.agg(F.collect_set("month_key")).first()[0])


def _rollup_count_differences(warehouse: Warehouse) -> dict[str, int]:
    rollups = {name: warehouse.read(name) for name in ROLLUPS}
    differences = {}
    for name, rollup_count, atomic_count in find_unreconciled_rollups(
        rollups, warehouse.read(ATOMIC_FACT)
    ).collect():
        log.info("%s accounts for %d of %d incidents", name, rollup_count, atomic_count)
        differences[name] = rollup_count - atomic_count
    return differences
