"""Tests for record version history (SCD Type 2) and snapshot diffs."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import audit
from blotter.plans.audit import (
    RECORD_HISTORY,
    merge_into_history,
    read_history,
    diff_snapshots,
)
from blotter.plans.merge import merge_feed
from blotter.sources.tables import read_source
from tests.support.compare import assert_matches_reference, to_sorted_tuples
from tests.support.rows import feed, landing, make_feed_row, record
from tests.support.shuffles import measured_shuffles

NUM_RECORDS = 2000


def test_late_arriving_version_restores_suppressed_no_op_update(spark, warehouse):
    def collect_history() -> list[tuple]:
        return to_sorted_tuples(
            read_history(warehouse).select(
                "version_no", "update_id", F.month("valid_to"), "is_current"
            )
        )

    warehouse.overwrite("crimes", landing(spark, record(1)))
    merge_into_history(
        warehouse, feed(spark, make_feed_row(11, 1, updated_on="2020-06-01"))
    )
    assert collect_history() == [(1, None, None, True)]
    merge_into_history(
        warehouse,
        feed(spark, *[make_feed_row(10, 1, updated_on="2020-05-01", arrest=True)] * 2),
    )
    assert collect_history() == [
        (1, None, 5, False),
        (2, 10, 6, False),
        (3, 11, None, True),
    ]


def test_incremental_history_merge_is_idempotent_and_matches_reference(
    spark, warehouse, odd_dir, no_broadcasts
):
    warehouse.adopt_landing(f"{odd_dir}/crimes.parquet")
    updates_df = read_source(spark, odd_dir, "crime_updates")
    merge_into_history(warehouse, updates_df.where("update_id % 2 = 0"))
    merge_into_history(warehouse, updates_df)
    merged_version = warehouse.version(RECORD_HISTORY)
    merge_into_history(warehouse, updates_df)
    assert warehouse.version(RECORD_HISTORY) == merged_version
    assert_matches_reference(
        read_history(warehouse.reopened()), odd_dir, "record_history"
    )


def test_history_matches_reference_when_records_exceed_max_window_versions(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(audit, "MAX_WINDOW_VERSIONS", 2)
    warehouse.adopt_landing(f"{odd_dir}/crimes.parquet")
    merge_into_history(warehouse, read_source(spark, odd_dir, "crime_updates"))
    assert not read_history(warehouse).where("version_no > 2").isEmpty()
    assert_matches_reference(read_history(warehouse), odd_dir, "record_history")


@pytest.mark.parametrize("broadcasts", [True, False])
def test_initial_history_load_scans_unchanged_records_once(
    spark, warehouse, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    warehouse.overwrite("crimes", landing(spark, *map(record, range(NUM_RECORDS))))
    with measured_shuffles(spark, tmp_path) as metrics:
        merge_into_history(
            warehouse,
            feed(
                spark, make_feed_row(1, 7, arrest=True), make_feed_row(2, NUM_RECORDS)
            ),
        )
    assert read_history(warehouse).count() == NUM_RECORDS + 2
    assert NUM_RECORDS <= metrics.scanned < 1.1 * NUM_RECORDS


@pytest.mark.parametrize("broadcasts", [True, False])
def test_initial_history_load_keeps_duplicate_null_date_and_null_id_records(
    spark, warehouse, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rows = [
        record(None),
        record(1),
        record(1),
        record(2),
        record(2),
        record(3, crime_date=None),
    ]
    warehouse.overwrite("crimes", landing(spark, *rows))
    updates = [
        make_feed_row(10, 1, arrest=True),
        make_feed_row(11, 3),
        make_feed_row(12, None),
    ]
    merge_into_history(warehouse, feed(spark, *updates, *updates))
    history_df = read_history(warehouse).select(
        F.zeroifnull("id"), "version_no", "update_id", "is_current"
    )
    assert to_sorted_tuples(history_df) == [
        (0, 1, None, True),
        (1, 1, None, False),
        (1, 2, 10, True),
        (2, 1, None, True),
        (2, 1, None, True),
        (3, 1, None, False),
        (3, 2, 11, True),
    ]


def test_history_is_initialized_when_feed_is_already_merged_into_landing(
    spark, warehouse
):
    warehouse.overwrite("crimes", landing(spark, record(1), record(2)))
    updates_df = feed(spark, make_feed_row(10, 1, arrest=True))
    merge_feed(warehouse, updates_df)
    merge_into_history(warehouse, updates_df)
    history_df = warehouse.reopened().read(RECORD_HISTORY)
    assert to_sorted_tuples(history_df.select("id", "update_id", "version_no")) == [
        (1, 10, 1),
        (2, None, 1),
    ]


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    old_df = landing(
        spark,
        record(1),
        record(2, beat=None, district="x"),
        record(3, block=None),
        record(4),
    )
    new_df = landing(
        spark,
        record(1),
        record(2, beat="x", district=None),
        record(3, block=""),
        record(5),
    )
    assert to_sorted_tuples(
        diff_snapshots(old_df, new_df).select(
            "id", "beat", "change_kind", "changed_columns"
        )
    ) == [
        (2, "x", "updated", "beat,district"),
        (3, "0111", "updated", "block"),
        (4, "0111", "deleted", None),
        (5, "0111", "inserted", None),
    ]
    assert diff_snapshots(old_df, old_df).isEmpty()
