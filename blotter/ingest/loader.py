"""Strict loads: each export is either committed to the landing table atomically or rejected in full."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import functions as F

from blotter.ingest.screening import (
    BAD_HEADER,
    Rejection,
    ValidatedExport,
    Status,
    validate_exports,
)
from blotter.models.graph import LANDING_TABLE
from blotter.operators.combine import count_table_rows, union_all
from blotter.operators.lookup import Lookup
from blotter.sources.csv_files import export_name, read_lines
from blotter.warehouse import Warehouse

log = logging.getLogger(__name__)

# Values of the "clean" setting (case-insensitive) that select append mode.
APPEND_SETTINGS = ("false", "0", "no")

# The sources containing an id are tracked in a bigint bitmask: one bit for the table and one per export in a batch.
LOADS_PER_PASS = 62
_CONFLICT_REJECTION = Rejection(
    Status.CONFLICT, "the table already holds some of its ids"
)


class Mode(StrEnum):
    """Write mode: whether a load replaces the table's existing rows or appends to them."""

    REPLACE = "replace"
    APPEND = "append"

    @classmethod
    def from_setting(cls, clean: str | None) -> "Mode":
        """Parse the ``clean`` setting. Defaults to replace so that rerunning a load is idempotent."""
        return cls.APPEND if (clean or "").lower() in APPEND_SETTINGS else cls.REPLACE


@dataclass(frozen=True)
class Load:
    """A request to load one export, either a CSV file or a directory of part files."""

    path: str
    mode: Mode = Mode.REPLACE


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load and the table's row count after it."""

    load: Load
    outcome: ValidatedExport | Rejection
    table_rows: int

    @property
    def status(self) -> Status:
        """The rejection status, or ``loaded`` on success."""
        return (
            self.outcome.status
            if isinstance(self.outcome, Rejection)
            else Status.LOADED
        )

    @property
    def rows_loaded(self) -> int:
        """The number of records written to the table."""
        return 0 if isinstance(self.outcome, Rejection) else self.outcome.records

    def __str__(self) -> str:
        detail = (
            self.outcome.detail
            if isinstance(self.outcome, Rejection)
            else f"{self.rows_loaded} rows"
        )
        return f"{self.load.mode} {self.load.path}: {self.status}, {detail}; the table has {self.table_rows} rows"


def load_exports(warehouse: Warehouse, requests: Sequence[Load]) -> list[LoadResult]:
    """Run the loads in order. A rejected load leaves the table unchanged and does not stop the others.

    An export is rejected if its header has the wrong field count, a value is invalid for its column, or an id
    is missing or duplicated. In append mode, it is also rejected if an id already exists in the table at that point.
    """
    start_time, results = time.monotonic(), []
    warehouse.create_landing()
    for offset in range(0, len(requests), LOADS_PER_PASS):
        results += _load_batch(warehouse, requests[offset : offset + LOADS_PER_PASS])
    for result in results:
        log.info("%s", result)
    elapsed = time.monotonic() - start_time
    row_count = sum(result.rows_loaded for result in results)
    log.info(
        "loaded %d rows in %.1f s, %.0f rows per second",
        row_count,
        elapsed,
        row_count / elapsed,
    )
    return results


def _load_batch(warehouse: Warehouse, requests: Sequence[Load]) -> list[LoadResult]:
    """Validate all exports and check for id conflicts up front, so that each load only needs a commit."""
    names = [export_name(warehouse.spark, req.path) for req in requests]
    validated = validate_exports(
        warehouse,
        LANDING_TABLE,
        read_lines(warehouse.spark, [req.path for req in requests]),
    )
    if unexpected_names := validated.keys() - set(names):
        raise LookupError(
            f"an export is a file or a folder of files, so {min(unexpected_names)} belongs to none"
        )
    non_empty = {
        name: export
        for name, export in validated.items()
        if isinstance(export, ValidatedExport) and export.records
    }
    conflicts = (
        _find_id_conflicts(warehouse, non_empty)
        if non_empty and any(req.mode is Mode.APPEND for req in requests)
        else {}
    )

    active_sources = {LANDING_TABLE}
    outcomes = []
    versions = []
    for req, name in zip(requests, names, strict=True):
        outcome = validated.get(name, BAD_HEADER)
        if req.mode is Mode.APPEND and active_sources.intersection(
            conflicts.get(name, ())
        ):
            outcome = _CONFLICT_REJECTION
        elif isinstance(outcome, ValidatedExport) and req.mode is Mode.APPEND:
            warehouse.commit(
                {LANDING_TABLE: warehouse.extended(LANDING_TABLE, outcome.data)}
            )
            active_sources.add(name)
        elif isinstance(outcome, ValidatedExport):
            warehouse.commit({LANDING_TABLE: outcome.data})
            active_sources = {name}
        outcomes.append(outcome)
        versions.append(warehouse.version(LANDING_TABLE))

    versions_by_id = {version.id: version for version in versions}
    row_counts = count_table_rows(
        {version.id: warehouse.scan(version) for version in versions_by_id.values()}
    )
    return list(
        map(
            LoadResult,
            requests,
            outcomes,
            [row_counts[version.id] for version in versions],
        )
    )


def _find_id_conflicts(
    warehouse: Warehouse, exports: Mapping[str, ValidatedExport]
) -> dict[str, set[str]]:
    """Map each export to the sources that contain any of its ids: the landing table, other exports and itself."""
    sources = [LANDING_TABLE, *exports]
    incoming_df = union_all(
        warehouse.scan(export.data).select(
            "id", F.lit(1 << bit).cast("long").alias("holders")
        )
        for bit, export in enumerate(exports.values(), start=1)
    )
    # New records have high ids, so a range filter alone lets the scan skip most of a large table.
    min_id = min(e.ids[0] for e in exports.values())
    max_id = max(e.ids[-1] for e in exports.values())
    existing_df = (
        warehouse.read(LANDING_TABLE)
        .where(F.col("id").between(min_id, max_id))
        .select("id", F.lit(1))
    )
    existing_df = Lookup(
        incoming_df.select("id"), sum(export.records for export in exports.values())
    ).narrow(existing_df, ["id"])
    bitmasks_df = (
        incoming_df.union(existing_df)
        .groupBy("id")
        .agg(F.bit_or("holders").alias("holders"))
        .selectExpr(
            [
                f"bit_or(holders) FILTER (WHERE getbit(holders, {bit}) = 1)"
                for bit in range(1, len(sources))
            ]
        )
    )
    return {
        name: {source for bit, source in enumerate(sources) if bitmask >> bit & 1}
        for name, bitmask in zip(exports, bitmasks_df.first(), strict=True)
    }
