"""Convert and validate any number of exports in a single pass, before any of them is committed."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from blotter.ingest.records import first_fault, is_valid_header, with_typed_fields
from blotter.operators.counting import count_ids
from blotter.schemas import EXPORT_COLUMN_COUNT, LANDING_SCHEMA
from blotter.sources.csv_files import assemble_records
from blotter.sources.store import TableStore, Version, bounded_file_writer

_HEADERS = "headers"


class Status(StrEnum):
    """The final status of a load. If several errors apply, the one listed first is reported."""

    BAD_HEADER = "bad_header"
    BAD_VALUE = "bad_value"
    BAD_KEY = "bad_key"
    CONFLICT = "conflict"
    LOADED = "loaded"


@dataclass(frozen=True)
class Rejection:
    """The reason an export cannot be loaded."""

    status: Status
    detail: str


@dataclass(frozen=True)
class ValidatedExport:
    """An export's staged but uncommitted data, with its record count and id range."""

    data: Version
    records: int = 0
    ids: range = range(0)


BAD_HEADER = Rejection(
    Status.BAD_HEADER, f"the header does not have {EXPORT_COLUMN_COUNT} fields"
)


def validate_exports(
    store: TableStore, table: str, lines_df: DataFrame
) -> dict[str, ValidatedExport | Rejection]:
    """Stage ``lines_df`` in one new directory of ``table`` per export and validate each export independently.

    The number of Spark jobs does not depend on the number of exports. Empty files are omitted from the result.
    """
    staging_dir = store.new_folder(table)
    records_df = _validate_records(lines_df)
    bounded_file_writer(records_df).partitionBy("part").parquet(staging_dir)
    staged_df = store.spark.read.schema(records_df.schema).parquet(staging_dir)
    findings_by_export = defaultdict(list)
    for finding in count_ids(staged_df, "id", ["export", "part", "problem"]).collect():
        findings_by_export[finding.export].append(finding)
    return {
        export: _evaluate_export(findings, staging_dir)
        for export, findings in findings_by_export.items()
    }


def _validate_records(lines_df: DataFrame) -> DataFrame:
    is_header = F.col("is_header")
    text = F.col("text")
    error = (
        F.when(~F.col("is_whole"), "a quote is not closed")
        .when(~F.col("is_utf8"), "not UTF-8")
        .when(is_header, F.when(~is_valid_header(text), "wrong width"))
        .otherwise(first_fault())
    )
    partition_key = F.when(is_header, _HEADERS).otherwise(F.hex(F.xxhash64("export")))
    typed_df = with_typed_fields(
        assemble_records(lines_df, len(LANDING_SCHEMA)), "text"
    )
    return typed_df.select(
        *LANDING_SCHEMA.names,
        "export",
        error.alias("problem"),
        partition_key.alias("part"),
    )


def _evaluate_export(
    findings: Sequence[Row], staging_dir: str
) -> ValidatedExport | Rejection:
    """Accept or reject an export from its findings: one for the header, one per error and one for valid records."""
    if not any(
        finding.part == _HEADERS and not finding.problem for finding in findings
    ):
        return BAD_HEADER
    if errors := sorted(
        _format_finding(finding) for finding in findings if finding.problem
    ):
        return Rejection(Status.BAD_VALUE, "; ".join(errors))
    stats = next((finding for finding in findings if finding.part != _HEADERS), None)
    if stats is None:
        return ValidatedExport(Version(LANDING_SCHEMA))
    if stats.distinct_ids < stats.rows:
        null_count = stats.rows - stats.ids
        duplicate_count = stats.ids - stats.distinct_ids
        return Rejection(
            Status.BAD_KEY,
            f"missing ids: {null_count}; repeats of an id: {duplicate_count}",
        )
    version = Version(LANDING_SCHEMA, {f"{staging_dir}/part={stats.part}": None})
    return ValidatedExport(version, stats.rows, range(stats.lowest, stats.highest + 1))


def _format_finding(finding: Row) -> str:
    example = "" if finding.lowest is None else f", lowest id: {finding.lowest}"
    return f"{finding.problem} (records: {finding.rows}{example})"
