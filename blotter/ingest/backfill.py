"""Permissive backfill of the full export archive that quarantines invalid lines instead of failing."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from blotter.ingest.archive import Archive
from blotter.ingest.records import is_valid_header, validate_lines, format_errors
from blotter.models.graph import LANDING_TABLE
from blotter.operators.lookup import lookup
from blotter.operators.versions import get_latest_records
from blotter.schemas import LANDING_SCHEMA
from blotter.sources.scratch import checkpoint_with_metrics
from blotter.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_lines"


@dataclass(frozen=True)
class BackfillResult:
    """Line counts by outcome. The three counts sum to the number of input lines."""

    loaded: int
    superseded: int
    quarantined: int


def backfill(warehouse: Warehouse, archive: Archive) -> BackfillResult:
    """Atomically overwrite the landing table with the valid lines and the quarantine table with the rest.

    Valid lines are deduplicated by id, keeping the record from the latest export along with its ``export_id``.
    """
    headers_df = archive.exports.select(
        "export_id", is_valid_header(F.col("header_line")).alias("has_header")
    )
    typed_df, errors = validate_lines(archive.lines)
    reason = (
        F.when(F.isnull("has_header"), "the export is not listed")
        .when(~F.col("has_header"), "the export's header has the wrong width")
        .otherwise(format_errors(errors))
    )
    checked_df = lookup(typed_df, headers_df, ["export_id"]).withColumn(
        "reason", reason
    )
    invalid_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    checked_df, metrics = checkpoint_with_metrics(
        checked_df.select(
            *LANDING_SCHEMA.names, "export_id", "line_id", invalid_text, "reason"
        ),
        lines=F.count("*"),
        faulty=F.count("reason"),
    )
    valid_df = checked_df.where(F.isnull("reason")).select(
        *LANDING_SCHEMA.names, "export_id"
    )
    with warehouse.transaction():
        warehouse.overwrite(
            LANDING_TABLE, get_latest_records(valid_df, ["id"], ["export_id"])
        )
        warehouse.overwrite(
            QUARANTINE_TABLE,
            checked_df.where(F.isnotnull("reason")).drop(*LANDING_SCHEMA.names),
        )
    loaded_count = warehouse.read(LANDING_TABLE).count()
    return BackfillResult(
        loaded_count,
        metrics["lines"] - metrics["faulty"] - loaded_count,
        metrics["faulty"],
    )
