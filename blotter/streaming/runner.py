"""Exactly-once processing of streaming micro-batches into a table store."""

import json
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.schemas import FEED_SCHEMA
from blotter.sources.files import MAX_FILE_AGE_OPTIONS, HadoopFileSystem
from blotter.sources.store import TableStore


def read_feed_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the change feed as a stream, from a directory of incoming Parquet files or from a single file.

    By default a micro-batch includes all new files, so a backlog rewrites the stored tables only once.
    """
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{file_name}}}")
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .options(**MAX_FILE_AGE_OPTIONS, **rate_limit)
        .parquet(path)
    )


def start_stream(
    store: TableStore,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query stops after processing all available data, unless ``every`` is a trigger interval like ``"5 minutes"``.
    A batch's changes and its ID are committed atomically. Spark may replay the last batch after a restart, and
    the stored ID makes that replay idempotent.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.batches.get(name, -1):
            with store.transaction():
                process_batch(batch_df)
                store.commit({}, {name: batch_id})

    checkpoint_dir = _checkpoint_location(store, name)
    if name in store.batches and not store.files.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so the stream cannot tell which files it has read"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def list_batch_files(store: TableStore, name: str) -> list[str]:
    """List the current micro-batch's input files from the file source log, the only place empty files appear."""
    checkpoint_dir = _checkpoint_location(store, name)
    batch_id = store.batches.get(name, -1) + 1

    def read_log_offset(target_batch_id: int) -> int:
        return json.loads(
            store.files.read_text(
                f"{checkpoint_dir}/offsets/{target_batch_id}"
            ).splitlines()[-1]
        )["logOffset"]

    log_offsets = range(
        read_log_offset(batch_id - 1) + 1 if batch_id else 0,
        read_log_offset(batch_id) + 1,
    )
    log_paths = [f"{checkpoint_dir}/sources/0/{offset}" for offset in log_offsets]
    log_paths = [
        path if store.files.exists(path) else f"{path}.compact" for path in log_paths
    ]
    entries_df = store.spark.read.schema("path string, batchId long").json(log_paths)
    return [
        entry.path
        for entry in entries_df.where(F.col("batchId").isin(*log_offsets)).collect()
    ]


def _checkpoint_location(store: TableStore, name: str) -> str:
    return f"{store.root}/streams/{name}"
