"""Test that records unaffected by the change feed are not shuffled, even if the feed is too large to broadcast."""

import random

import pytest

from blotter.models.graph import ATOMIC_FACT, BLOCK_PROFILE_FACT, MONTHLY_FACT
from blotter.operators import lookup
from blotter.plans.audit import diff_snapshots
from blotter.plans.build import build_scratch_warehouse, write_models
from blotter.plans.merge import merge_feed, preview_merge
from blotter.sources.tables import read_source
from tests.support.compare import (
    discover_queries,
    assert_matches_reference,
    to_sorted_tuples,
)
from tests.support.rows import feed, make_feed_row, record, write_data_folder
from tests.support.shuffles import measured_shuffles

RECORDS, RECORD_BYTES = 2000, 2000
MAX_SHUFFLE_BYTES = RECORDS * RECORD_BYTES / 10


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    # The synthetic case numbers are long and random so that they dominate the size of any shuffle that includes them.
    rng = random.Random(3)
    crimes = [
        record(n, case_number=rng.randbytes(RECORD_BYTES // 2).hex())
        for n in range(RECORDS)
    ]
    updates = [
        make_feed_row(1, 7, arrest=True),
        make_feed_row(2, 8, crime_date=None),
        make_feed_row(3, RECORDS),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("wide"), crimes=crimes, crime_updates=updates
    )


@pytest.fixture
def bytes_shuffled_by(spark, wide_dir, no_broadcasts, tmp_path):
    def measure_shuffle_bytes(query_name: str) -> int:
        with measured_shuffles(spark, tmp_path) as shuffle_metrics:
            assert_matches_reference(
                discover_queries()[query_name](spark, wide_dir), wide_dir, query_name
            )
        return shuffle_metrics.bytes

    return measure_shuffle_bytes


@pytest.fixture
def bytes_spilled_by(spark, wide_dir, tmp_path):
    """Yield a function that measures a query's spill, with in-memory sorts capped at 100 rows to mimic a large table."""

    def measure_spill_bytes(query_name: str) -> int:
        with measured_shuffles(spark, tmp_path) as shuffle_metrics:
            assert_matches_reference(
                discover_queries()[query_name](spark, wide_dir), wide_dir, query_name
            )
        return shuffle_metrics.spilled

    spark_conf = spark._jsc.sc().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(spill_threshold_key, "100")
    yield measure_spill_bytes
    spark_conf.remove(spill_threshold_key)


def test_snapshot_diff_shuffle_is_bounded(spark, wide_dir, no_broadcasts, tmp_path):
    snapshot_df, updates_df = (
        read_source(spark, wide_dir, name) for name in ("crimes", "crime_updates")
    )
    with measured_shuffles(spark, tmp_path) as shuffle_metrics:
        changes = to_sorted_tuples(
            diff_snapshots(snapshot_df, preview_merge(snapshot_df, updates_df)).select(
                "id", "change_kind"
            )
        )
    assert changes == [(7, "updated"), (8, "updated"), (RECORDS, "inserted")]
    assert 0 < shuffle_metrics.bytes < MAX_SHUFFLE_BYTES


def test_stream_fct_crimes_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("stream_fct_crimes") < MAX_SHUFFLE_BYTES


def test_record_history_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("record_history") < MAX_SHUFFLE_BYTES


def test_month_end_refresh_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("month_end_refresh") < MAX_SHUFFLE_BYTES


def test_build_selected_models_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("build_selected_models") < MAX_SHUFFLE_BYTES


def test_correction_profile_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("correction_profile") < MAX_SHUFFLE_BYTES


def test_landing_upsert_shuffle_is_bounded(bytes_shuffled_by):
    assert 0 < bytes_shuffled_by("landing_upsert") < MAX_SHUFFLE_BYTES


def test_stream_fct_crimes_spill_is_bounded(bytes_spilled_by):
    assert bytes_spilled_by("stream_fct_crimes") < MAX_SHUFFLE_BYTES


def test_month_end_refresh_spill_is_bounded(bytes_spilled_by):
    assert bytes_spilled_by("month_end_refresh") < MAX_SHUFFLE_BYTES


def test_build_selected_models_spill_is_bounded(bytes_spilled_by):
    assert bytes_spilled_by("build_selected_models") < MAX_SHUFFLE_BYTES


def test_landing_upsert_spill_is_bounded(bytes_spilled_by):
    assert bytes_spilled_by("landing_upsert") < MAX_SHUFFLE_BYTES


def test_inserts_do_not_force_shuffle_of_replaced_records(
    spark, warehouse, wide_dir, no_broadcasts, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        lookup, "MAX_BROADCAST_BYTES", 1000 * (lookup.ROW_BYTES + lookup.FIELD_BYTES)
    )
    warehouse.adopt_landing(f"{wide_dir}/crimes.parquet")
    upsert_ids = range(RECORDS - 500, RECORDS + 1000)
    with measured_shuffles(spark, tmp_path) as shuffle_metrics:
        merge_feed(warehouse, feed(spark, *[make_feed_row(n, n) for n in upsert_ids]))
    stored_rows = to_sorted_tuples(warehouse.read("crimes").select("id", "update_id"))
    assert sorted(stored_rows) == [
        (n, n if n in upsert_ids else None) for n in range(upsert_ids.stop)
    ]
    assert 0 < shuffle_metrics.bytes < MAX_SHUFFLE_BYTES


def test_merge_compresses_hex_strings_to_just_over_half_size(
    spark, warehouse, wide_dir
):
    warehouse.adopt_landing(f"{wide_dir}/crimes.parquet")
    merge_feed(warehouse, read_source(spark, wide_dir, "crime_updates"))
    assert_matches_reference(warehouse.read("crimes"), wide_dir, "landing_upsert")
    assert (
        sum(map(warehouse.files.size, warehouse.version("crimes").folders))
        < 0.7 * RECORDS * RECORD_BYTES
    )


@pytest.mark.parametrize("rollup", [MONTHLY_FACT, BLOCK_PROFILE_FACT])
def test_block_rollup_shuffles_fewer_bytes_per_row_than_hex_block_key(
    spark, tmp_path, rollup
):
    data_dir = write_data_folder(
        tmp_path / "data",
        crimes=[record(n, block=f"BLOCK {n}") for n in range(RECORDS)],
    )
    warehouse = build_scratch_warehouse(spark, data_dir, ATOMIC_FACT)
    with measured_shuffles(spark, tmp_path) as shuffle_metrics:
        write_models(warehouse, [rollup])
    assert_matches_reference(warehouse.read(rollup), data_dir, rollup)
    assert 0 < shuffle_metrics.bytes < 32 * shuffle_metrics.rows
