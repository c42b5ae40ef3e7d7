"""Collect shuffle and scan metrics for Spark jobs from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Totals across all tasks: shuffle rows and bytes written, bytes spilled to disk, and input rows scanned."""

    rows: int = 0
    bytes: int = 0
    spilled: int = 0
    scanned: int = 0


@contextmanager
def measured_shuffles(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Yield metrics for the jobs run inside the block. The totals are only populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    totals = ShuffleMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield totals
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            totals.rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.spilled += task_metrics["Disk Bytes Spilled"]
            totals.scanned += task_metrics["Input Metrics"]["Records Read"]
