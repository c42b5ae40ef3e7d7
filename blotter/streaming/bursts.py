"""Burst detection: sessionize the incidents on each block into runs separated by a time gap.

Time is split into buckets (slots) as long as the maximum gap within a run, so all of a block's incidents in
one bucket belong to the same run. Runs are then built from buckets, whose number is bounded by the date
range, even for a skewed block with a third of all incidents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.calendar import month_key
from blotter.models.staging import stg_crimes
from blotter.operators.combine import union_all
from blotter.operators.lookup import lookup
from blotter.sources.scratch import checkpoint_with_metrics
from blotter.sources.store import TableStore
from blotter.streaming.runner import start_stream

RUNS, SIGHTINGS = "block_runs", "block_sightings"

GAP_DAYS = 3
MIN_BURST_SIZE = 3


def track_runs(
    store: TableStore, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain all runs for each block, including short ones, since a late incident may merge two of them.

    Runs are partitioned by end time, so a batch skips the partitions before its earliest incident.
    """
    store.create(
        SIGHTINGS,
        StructType.fromDDL(
            "block string, slot bigint, crime_id bigint, first_at timestamp_ntz"
        ),
    )
    store.create(
        RUNS,
        StructType.fromDDL(
            "block string, first_at timestamp_ntz, last_at timestamp_ntz, reported bigint"
        ),
    )

    def process_batch(batch_df: DataFrame) -> None:
        incoming_df, metrics = checkpoint_with_metrics(
            batch_df.groupBy(
                "block", _time_bucket("crime_date").alias("slot"), "crime_id"
            ).agg(*_span_bounds("crime_date")),
            reach=F.min(month_key(F.col("first_at") - _gap_interval())),
        )
        if metrics["reach"] is None:
            return
        store.append(SIGHTINGS, incoming_df.drop("last_at"), month_key("first_at"))
        new_spans_df = (
            incoming_df.groupBy("block", "slot")
            .agg(*_span_bounds("first_at", "last_at"))
            .drop("slot")
        )

        def merge_runs(runs_df: DataFrame) -> DataFrame:
            return _recount_incidents(
                store, _merge_spans(union_all([runs_df, new_spans_df]))
            )

        store.commit(
            {
                RUNS: store.revise(
                    RUNS,
                    store.version(RUNS).since(metrics["reach"]),
                    merge_runs,
                    month_key("last_at"),
                )
            }
        )

    incidents_df = (
        stg_crimes(feed)
        .where(F.isnotnull("block"))
        .select("block", "crime_date", "crime_id")
    )
    return start_stream(store, RUNS, incidents_df, process_batch, every)


def bursts(store: TableStore, min_reported: int = MIN_BURST_SIZE) -> DataFrame:
    """Return the current runs with at least ``min_reported`` distinct incidents."""
    return store.read(RUNS).where(F.col("reported") >= min_reported)


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each block's spans that are at most ``GAP_DAYS`` apart. Only unchanged runs keep their count."""
    block_window = Window.partitionBy("block").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_gap", F.col("first_at") - prev_max_end > _gap_interval()
        )
        .withColumn("run", F.count_if("after_gap").over(block_window))
        .groupBy("block", "run")
        .agg(
            *_span_bounds("first_at", "last_at"),
            F.when(F.count("*") == 1, F.max("reported")).alias("reported")
        )
        .drop("run")
    )


def _recount_incidents(store: TableStore, runs_df: DataFrame) -> DataFrame:
    """Recompute the distinct incident count of runs with a null count, from the sightings in their time buckets."""
    is_changed = F.isnull("reported")
    runs_df, metrics = checkpoint_with_metrics(
        runs_df, reach=F.min(F.when(is_changed, month_key("first_at")))
    )
    run_keys = ["block", "first_at", "last_at"]
    slot = F.explode(
        F.sequence(_time_bucket("first_at"), _time_bucket("last_at"))
    ).alias("slot")
    sightings_df = store.scan(store.version(SIGHTINGS).since(metrics["reach"])).drop(
        "first_at"
    )
    return (
        lookup(
            sightings_df,
            runs_df.where(is_changed).select(*run_keys, slot),
            ["block", "slot"],
            "inner",
        )
        .groupBy(*run_keys)
        .agg(F.count_distinct("crime_id").alias("reported"))
        .unionByName(runs_df.where(~is_changed))
    )


def _span_bounds(start_col: str, end_col: str | None = None) -> list[Column]:
    return [
        F.min(start_col).alias("first_at"),
        F.max(end_col or start_col).alias("last_at"),
    ]


def _gap_interval() -> Column:
    return F.make_dt_interval(F.lit(GAP_DAYS))


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(F.col(timestamp_col).cast("date")) / GAP_DAYS)
