"""Test that streams produce the same tables regardless of arrival order, batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.models.graph import ATOMIC_FACT
from blotter.schemas import FEED_SCHEMA
from blotter.sources.store import PERIOD_SETTING
from blotter.streaming import bursts, exports, marts, monitors
from blotter.streaming.runner import read_feed_stream
from tests.support.compare import assert_matches_reference, to_sorted_tuples
from tests.support.rows import arrow_table, make_feed_row, write_export

# Maps each reference definition to the functions that start its stream and read the result.
STREAMS = {
    "stream_fct_crimes": (marts.maintain_fact, lambda store: store.read(ATOMIC_FACT)),
    "stream_monthly_crime_types": (
        marts.maintain_monthly_counts,
        lambda store: store.read(marts.LIVE_MONTHLY),
    ),
    "stream_feed_quality": (
        monitors.monitor_feed,
        lambda store: store.read(monitors.FEED_QUALITY),
    ),
    "stream_district_weeks": (
        monitors.monitor_districts,
        lambda store: store.read(monitors.DISTRICT_WEEKS),
    ),
    "stream_block_bursts": (bursts.track_runs, bursts.bursts),
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def inject_failure_at_batch(store, method_name: str, batch_no: int) -> None:
    """Patch a store method to raise once the commit of the given batch has started."""
    original_commit = store.commit
    original_method = getattr(store, method_name)
    seen_batches = []

    def recording_commit(versions, batches=None):
        seen_batches.extend((batches or {}).values())
        original_commit(versions, batches)

    def failing_method(*args):
        if batch_no in seen_batches:
            raise RuntimeError("stopped on purpose")
        original_method(*args)

    store.commit = recording_commit
    setattr(store, method_name, failing_method)


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, warehouse, odd_dir, inbox, name
):
    start_stream, read_result = STREAMS[name]
    warehouse.adopt_landing(f"{odd_dir}/crimes.parquet")
    messages = pq.read_table(f"{odd_dir}/crime_updates.parquet")
    for n in range(3):
        pq.write_table(
            messages.take(list(range(n, messages.num_rows, 3))), inbox / f"{n}.parquet"
        )

    def run_stream(store) -> None:
        start_stream(
            store, read_feed_stream(spark, str(inbox), files_per_batch=1)
        ).awaitTermination()

    for method_name in ("_write_manifest", "published"):
        failing_store = warehouse.reopened()
        inject_failure_at_batch(failing_store, method_name, batch_no=1)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            run_stream(failing_store)
    run_stream(warehouse.reopened())
    assert_matches_reference(read_result(warehouse.reopened()), odd_dir, name)


def test_late_incident_merges_two_runs_across_partitions(
    spark, warehouse, inbox, configure
):
    configure(PERIOD_SETTING, "month")

    def process_batch(
        file_name: str, *incidents: tuple[int, str | None]
    ) -> list[tuple]:
        rows = [
            make_feed_row(0, record_id, crime_date=timestamp)
            for record_id, timestamp in incidents
        ]
        pq.write_table(arrow_table(rows, FEED_SCHEMA), inbox / file_name)
        bursts.track_runs(
            warehouse, read_feed_stream(spark, str(inbox))
        ).awaitTermination()
        return [
            (str(first), str(last), n)
            for _, first, last, n in to_sorted_tuples(bursts.bursts(warehouse))
        ]

    assert not process_batch(
        "first",
        (1, "2019-12-28"),
        (2, "2019-12-30"),
        (2, "2020-01-05"),
        (4, "2020-01-08 00:00:01"),
    )
    assert not process_batch("undated", (9, None))
    assert process_batch("late", (3, "2020-01-02")) == [
        ("2019-12-28 00:00:00", "2020-01-05 00:00:00", 3)
    ]


def test_each_export_is_loaded_or_rejected_exactly_once(warehouse, inbox):
    write_export(inbox / "a.csv", [1, 2, '3,"two\nlines"'])
    write_export(inbox / "repeats.csv", [4, 4])
    inject_failure_at_batch(warehouse, "published", batch_no=0)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        exports.watch_exports(warehouse, str(inbox)).awaitTermination()

    os.utime(write_export(inbox / "years old.csv", [1]), (10**9, 10**9))
    write_export(inbox / "narrow.csv", [5], header="id")
    restarted_store = warehouse.reopened()
    exports.watch_exports(restarted_store, str(inbox)).awaitTermination()
    (inbox / "no bytes.csv").touch()
    for _ in range(2):
        exports.watch_exports(restarted_store, str(inbox)).awaitTermination()

    def read_export_rows(table: str, column: str) -> list[tuple]:
        return to_sorted_tuples(
            restarted_store.read(table).selectExpr(
                "url_decode(substring_index(export, '/', -1))", column
            )
        )

    assert read_export_rows(exports.EXPORT_HISTORY, "id") == [
        ("a.csv", 1),
        ("a.csv", 2),
        ("a.csv", 3),
        ("years old.csv", 1),
    ]
    expected_rejections = [
        ("narrow.csv", "bad_header"),
        ("no bytes.csv", "bad_header"),
        ("repeats.csv", "bad_key"),
    ]
    assert read_export_rows(exports.REFUSED, "status") == expected_rejections


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, warehouse, inbox):
    warehouse.commit({}, {monitors.FEED_QUALITY: 3})
    with pytest.raises(FileNotFoundError):
        monitors.monitor_feed(warehouse, read_feed_stream(spark, str(inbox)))
