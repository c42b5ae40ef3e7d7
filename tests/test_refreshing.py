"""Test merging the change feed and incrementally refreshing the stored marts."""

import pytest
from pyspark.sql import functions as F

from blotter.ingest.loader import Load, Mode, load_exports
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    BLOCK_PROFILE_FACT,
    CUMULATIVE_FACT,
    HOURLY_FACT,
    MARTS,
)
from blotter.models.staging import stg_crimes
from blotter.plans.build import write_models
from blotter.plans.merge import merge_feed
from blotter.plans.refresh import refresh
from blotter.plans.relabel import relabel
from blotter.sources import store
from blotter.sources.store import PERIOD_SETTING
from blotter.sources.tables import read_source
from blotter.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    to_sorted_tuples,
    values,
)
from tests.support.rows import feed, landing, make_feed_row, record, write_export


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt = Warehouse.scratch(warehouse.spark)
    rebuilt.commit({"crimes": warehouse.version("crimes")})
    write_models(rebuilt)
    for mart in MARTS:
        assert_same_rows(warehouse.read(mart), rebuilt.read(mart))


def test_merge_replaces_entire_row_with_latest_version(spark, warehouse):
    stored_updated_on = record(0)["updated_on"]
    warehouse.overwrite(
        "crimes", landing(spark, record(1), record(2), record(3, updated_on=None))
    )
    updates = [
        make_feed_row(10, 1, updated_on="2020-01-01"),
        make_feed_row(11, 1, updated_on=None),
        make_feed_row(13, 2, updated_on=stored_updated_on, block=None),
        make_feed_row(12, 2, updated_on=stored_updated_on),
        make_feed_row(14, 3, updated_on=None, block="C"),
        make_feed_row(15, 4, block="D"),
        make_feed_row(16, 4, updated_on=None),
    ]
    assert merge_feed(warehouse, feed(spark, *updates)).count == 3
    merged_df = warehouse.read("crimes").select("id", "update_id", "block")
    assert to_sorted_tuples(merged_df) == [
        (1, None, record(1)["block"]),
        (2, 13, None),
        (3, 14, "C"),
        (4, 15, "D"),
    ]


def test_merge_is_idempotent_and_independent_of_batching(spark, warehouse, odd_dir):
    warehouse.adopt_landing(f"{odd_dir}/crimes.parquet")
    updates_df = read_source(spark, odd_dir, "crime_updates")
    for month in (4, 1, 2):
        merge_feed(warehouse, updates_df.where(F.month("sent_at") == month))
    merged_version = warehouse.version("crimes")
    assert merge_feed(warehouse, updates_df).count == 0
    assert warehouse.version("crimes") == merged_version
    assert_matches_reference(warehouse.read("crimes"), odd_dir, "landing_upsert")


def test_export_can_be_appended_after_merge(spark, warehouse, tmp_path):
    warehouse.create_landing()
    merge_feed(warehouse, feed(spark, make_feed_row(10, 1)))
    load_exports(
        warehouse, [Load(write_export(tmp_path / "export.csv", [2]), Mode.APPEND)]
    )
    assert to_sorted_tuples(warehouse.read("crimes").select("id", "update_id")) == [
        (1, 10),
        (2, None),
    ]


def test_update_rewrites_one_size_limited_file_even_right_after_load(
    spark, tmp_path, namespaces, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FILE_ROWS", 10)
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"), namespaces)
    load_exports(warehouse, [Load(write_export(tmp_path / "export.csv", range(100)))])
    write_models(warehouse)
    for record_id in (42, 77, 43):
        files_before = {
            table: set(warehouse.read(table).inputFiles())
            for table in ("crimes", ATOMIC_FACT)
        }
        refresh(warehouse, feed(spark, make_feed_row(1, record_id, arrest=True)))
        warehouse = warehouse.reopened()
        for table, old_files in files_before.items():
            files = set(warehouse.read(table).inputFiles())
            assert len(old_files - files) == 1
            assert warehouse.read(table).where(
                F.input_file_name().isin(*files - old_files)
            ).count() in range(1, 11)
    assert values(spark.table(warehouse.catalog_name("crimes")), "id") == list(
        range(100)
    )
    assert values(
        spark.table(warehouse.catalog_name(ATOMIC_FACT)).where("arrest"), "crime_id"
    ) == [42, 43, 77]
    assert_matches_full_rebuild(warehouse)


def test_incremental_refresh_matches_full_rebuild(spark, built, odd_dir):
    updates_df = read_source(spark, odd_dir, "crime_updates")
    refresh(built, updates_df.where(F.month("sent_at") == 2))
    report = refresh(built, updates_df)
    assert set(report.differences) == {AREA_FACT, CUMULATIVE_FACT}
    assert_matches_full_rebuild(built)

    refreshed_versions = dict(built.tables)
    assert refresh(built, updates_df).changed_records == 0
    assert built.tables == refreshed_versions


def test_category_rename_restates_history_without_rewriting_old_partitions(
    spark, warehouse, configure
):
    configure(PERIOD_SETTING, "month")
    rows = [
        record(1, crime_date="2020-01-05"),
        record(2, block="LAST OF ITS BLOCK"),
        record(3),
    ]
    warehouse.overwrite("crimes", landing(spark, *rows))
    write_models(warehouse)
    january_folders = warehouse.version(ATOMIC_FACT).during([202001]).folders
    updates = [
        make_feed_row(10, 2, crime_date=None),
        make_feed_row(11, 4, crime_date="2020-04-30", primary_type="LARCENY"),
    ]
    report = refresh(warehouse, feed(spark, *updates))
    assert (report.touched_months, report.differences) == ({202003, 202004}, {})
    assert warehouse.version(ATOMIC_FACT).during([202001]).folders == january_folders
    assert_matches_full_rebuild(warehouse)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_refresh_updates_block_profile_without_reading_unaffected_years(
    spark, warehouse, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rows = [
        record(1, crime_date="2018-01-05"),
        record(2, block="LAST OF ITS BLOCK"),
        record(3),
        record(4, block=None),
    ]
    warehouse.overwrite(
        "crimes", landing(spark, *rows, record(5, crime_date=None), record(6))
    )
    write_models(warehouse)
    unaffected_files = set(
        warehouse.scan(warehouse.version(ATOMIC_FACT).during([201801])).inputFiles()
    )
    input_files, original_write = {}, warehouse.write

    def spy_write(name, df, month=None):
        input_files[name] = set(df.inputFiles())
        return original_write(name, df, month)

    monkeypatch.setattr(warehouse, "write", spy_write)
    updates = [
        make_feed_row(10, 2, crime_date=None),
        make_feed_row(11, 3, location_description=None),
        make_feed_row(12, 4, block=None, arrest=True),
        make_feed_row(13, 5, block=None),
        make_feed_row(14, 6, block="STALE", updated_on=None),
        make_feed_row(15, 7, block="NEW"),
    ]
    refresh(warehouse, feed(spark, *updates, *updates))
    assert unaffected_files and not unaffected_files & input_files[BLOCK_PROFILE_FACT]
    counts = to_sorted_tuples(
        warehouse.read(BLOCK_PROFILE_FACT).select("crime_count", "block_crime_count")
    )
    assert counts == [(1, 1), (1, 3), (2, 2), (2, 3)]
    refreshed_df = warehouse.read(BLOCK_PROFILE_FACT)
    write_models(warehouse, [BLOCK_PROFILE_FACT])
    assert_same_rows(refreshed_df, warehouse.read(BLOCK_PROFILE_FACT))


@pytest.mark.parametrize("broadcasts", [True, False])
def test_refresh_updates_both_profiles_without_rescanning_atomic_fact(
    spark, warehouse, monkeypatch, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    only_friday_row = record(1, crime_date="2018-01-05", domestic=True)
    duplicate_row = record(2, arrest=True)
    rows_with_nulls = [
        record(3, iucr=None, arrest=None),
        record(4, iucr=None),
        record(5, crime_date=None),
    ]
    warehouse.overwrite(
        "crimes",
        landing(
            spark,
            only_friday_row,
            duplicate_row,
            duplicate_row,
            *rows_with_nulls,
            record(6),
        ),
    )
    write_models(warehouse)
    input_files, original_write = {}, warehouse.write

    def spy_write(name, df, month=None):
        input_files[name] = df.inputFiles()
        return original_write(name, df, month)

    monkeypatch.setattr(warehouse, "write", spy_write)
    updates = [
        make_feed_row(10, 1, crime_date=None),
        make_feed_row(11, 2, arrest=None, domestic=True),
        make_feed_row(12, 3, iucr=None, arrest=True),
        make_feed_row(13, 5, crime_date="2020-03-08 02:30"),
        make_feed_row(14, 7, iucr="NEW", domestic=None),
    ]
    refresh(warehouse, feed(spark, *updates, *updates))
    refreshed_dfs = {
        profile: warehouse.read(profile)
        for profile in (HOURLY_FACT, BLOCK_PROFILE_FACT)
    }
    assert not [
        file
        for profile in refreshed_dfs
        for file in input_files[profile]
        if f"/{ATOMIC_FACT}/" in file
    ]
    write_models(warehouse, list(refreshed_dfs))
    for profile, refreshed_df in refreshed_dfs.items():
        assert refreshed_df.dtypes == warehouse.read(profile).dtypes
        assert_same_rows(refreshed_df, warehouse.read(profile))


def test_refresh_populates_hourly_profile_in_empty_warehouse(spark, warehouse):
    warehouse.create_landing()
    assert refresh(warehouse, feed(spark)).changed_records == 0
    refresh(warehouse, feed(spark, make_feed_row(10, 1, arrest=True)))
    assert to_sorted_tuples(warehouse.read(HOURLY_FACT).drop("crime_type_key")) == [
        (12, 3, "Wednesday", 1, 1, 0)
    ]


def test_interrupted_refresh_commits_nothing(spark, built, monkeypatch):
    versions_before = dict(built.tables)
    original_write = built.write

    def interrupt_fact_write(name, df, month=None):
        if name == ATOMIC_FACT:
            raise KeyboardInterrupt
        return original_write(name, df, month)

    monkeypatch.setattr(built, "write", interrupt_fact_write)
    with pytest.raises(KeyboardInterrupt):
        refresh(built, feed(spark, make_feed_row(1, 10**6)))
    assert built.reopened().tables == versions_before


def test_relabel_keeps_category_dimension_in_sync(spark, built):
    changes_df = relabel(
        built,
        stg_crimes(
            landing(spark, record(1, primary_type="LARCENY"), record(2, iucr="X"))
        ),
    )
    change_kinds = dict(to_sorted_tuples(changes_df.select("iucr", "change_kind")))
    assert (change_kinds["0820"], change_kinds["X"], change_kinds["0281"]) == (
        "updated",
        "inserted",
        "removed",
    )
    assert values(built.reopened().read("dim_crime_category"), "primary_type") == [
        "LARCENY",
        "THEFT",
    ]
