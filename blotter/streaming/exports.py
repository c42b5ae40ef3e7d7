"""Exactly-once ingestion of CSV exports from a watched directory into a history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from blotter.ingest.screening import BAD_HEADER, Rejection, validate_exports
from blotter.schemas import LANDING_SCHEMA
from blotter.sources.csv_files import resolve_export_names, stream_lines
from blotter.sources.store import TableStore, Version
from blotter.sources.tables import create_literal_df
from blotter.streaming.runner import list_batch_files, start_stream

EXPORT_HISTORY = "export_history"
REFUSED = "refused_exports"

_HISTORY_SCHEMA = StructType([StructField("export", StringType()), *LANDING_SCHEMA])
_REJECTED_SCHEMA = "export string, status string, detail string"


def watch_exports(
    store: TableStore, input_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid export to the history table, and record each rejected one with the reason.

    Each export is validated independently, as in a batch load, so an empty file is rejected for a bad header.
    Files must be moved into the directory atomically, by a rename.
    """
    store.create(EXPORT_HISTORY, _HISTORY_SCHEMA)
    store.create(REFUSED, StructType.fromDDL(_REJECTED_SCHEMA))

    def process_batch(lines_df: DataFrame) -> None:
        default_results = dict.fromkeys(
            resolve_export_names(
                store.spark, input_dir, list_batch_files(store, EXPORT_HISTORY)
            ),
            BAD_HEADER,
        )
        rejections = []
        accepted = Version(_HISTORY_SCHEMA)
        for export, result in (
            default_results | validate_exports(store, EXPORT_HISTORY, lines_df)
        ).items():
            if isinstance(result, Rejection):
                rejections.append((export, result.status, result.detail))
            else:
                accepted = accepted.plus(result.data)
        if accepted.folders:
            store.commit({EXPORT_HISTORY: store.extended(EXPORT_HISTORY, accepted)})
        if rejections:
            store.overwrite(
                REFUSED,
                store.read(REFUSED).union(
                    create_literal_df(store.spark, rejections, _REJECTED_SCHEMA)
                ),
            )

    return start_stream(
        store,
        EXPORT_HISTORY,
        stream_lines(store.spark, input_dir),
        process_batch,
        every,
    )
