"""Queries that run each streaming job to completion over a data directory's feed or exports, using a scratch store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.ingest.archive import Archive
from blotter.models.graph import ATOMIC_FACT
from blotter.schemas import LANDING_SCHEMA
from blotter.sources.scratch import create_scratch_dir
from blotter.sources.store import TableStore
from blotter.sources.tables import source_path
from blotter.streaming import bursts, exports, marts, monitors
from blotter.streaming.runner import read_feed_stream
from blotter.warehouse import Warehouse


def stream_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every valid export, with ``export_id`` parsed from the export's name."""
    store = TableStore(spark, create_scratch_dir(spark))
    exports_dir = f"{create_scratch_dir(spark)}/exports"
    Archive.of(spark, data_dir).restore(exports_dir)
    exports.watch_exports(store, exports_dir).awaitTermination()
    export_id = F.substring_index("export", "=", -1).cast("long").alias("export_id")
    return store.read(exports.EXPORT_HISTORY).select(export_id, *LANDING_SCHEMA.names)


def stream_fct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the atomic fact table for ``crimes`` after streaming the entire feed into it."""
    warehouse = Warehouse.scratch(spark, data_dir)
    marts.maintain_fact(
        warehouse, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(ATOMIC_FACT)


def stream_monthly_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per crime code, using the latest version of each feed record."""
    return _consume_feed(spark, data_dir, marts.maintain_monthly_counts).read(
        marts.LIVE_MONTHLY
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed quality metrics covering redeliveries, late records and missing values."""
    return _consume_feed(spark, data_dir, monitors.monitor_feed).read(
        monitors.FEED_QUALITY
    )


def stream_district_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day counts per police district."""
    return _consume_feed(spark, data_dir, monitors.monitor_districts).read(
        monitors.DISTRICT_WEEKS
    )


def stream_block_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more incidents on one block, each within three days of the previous one."""
    return bursts.bursts(_consume_feed(spark, data_dir, bursts.track_runs))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, source_path(data_dir, "crime_updates"))


def _consume_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[TableStore, DataFrame], StreamingQuery],
) -> TableStore:
    store = TableStore(spark, create_scratch_dir(spark))
    start_query(store, _read_feed_stream(spark, data_dir)).awaitTermination()
    return store
