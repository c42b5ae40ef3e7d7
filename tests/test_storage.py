"""Test that table commits are atomic and that the catalog stays in sync with them."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from blotter.schemas import COLUMN_DESCRIPTIONS, LANDING_SCHEMA
from blotter.sources import store
from blotter.sources.catalog import NameTakenError
from blotter.sources.scratch import checkpoint, create_scratch_dir
from blotter.sources.store import PERIOD_SETTING, ConcurrentWriteError
from blotter.warehouse import Warehouse
from tests.support.compare import values
from tests.support.rows import create_dataframe, landing, record


def months(spark, *month_keys: int):
    return create_dataframe(spark, zip(month_keys), "month int")


def test_writes_are_invisible_until_committed(spark, warehouse):
    warehouse.overwrite("t", months(spark, 1))
    snapshot_df = warehouse.read("t")
    version = warehouse.write("t", months(spark, 2))
    assert values(warehouse.reopened().read("t"), "month") == [1]
    warehouse.commit({"t": version})
    assert values(warehouse.reopened().read("t"), "month") == [2]
    assert values(snapshot_df, "month") == [1]


def test_transaction_commits_all_tables_atomically(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.overwrite("a", months(spark, 1))
        raise ZeroDivisionError
    assert not warehouse.tables
    with warehouse.transaction():
        warehouse.overwrite("a", months(spark, 1))
        with warehouse.transaction():
            warehouse.overwrite("b", warehouse.read("a"))
        assert not warehouse.reopened().tables
    assert warehouse.reopened().tables == warehouse.tables
    assert set(warehouse.tables) == {"a", "b"}


def test_concurrent_write_is_rejected_and_first_commit_is_preserved(spark, warehouse):
    second_writer = warehouse.reopened()
    warehouse.overwrite("t", months(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite("t", months(spark, 2))
    assert values(warehouse.reopened().read("t"), "month") == [1]


@pytest.mark.parametrize(("period", "kept_folders"), [("year", 2), ("month", 3)])
def test_revise_rewrites_only_affected_partitions(
    spark, warehouse, configure, period, kept_folders
):
    configure(PERIOD_SETTING, period)
    month_col = F.col("month")
    warehouse.overwrite("t", months(spark, 0, 201912, 202001, 202012), month_col)
    old_version = warehouse.reopened().version("t")

    def transform(df):
        return df.where(month_col != 202012).union(months(spark, 201912))

    warehouse.commit(
        {"t": warehouse.revise("t", old_version.during([202012]), transform, month_col)}
    )
    assert values(warehouse.read("t"), "month") == [0, 201912, 201912, 202001]
    assert (
        len(old_version.folders.keys() & warehouse.version("t").folders.keys())
        == kept_folders
    )
    assert warehouse.unused_folders() == list(old_version.during([202012]).folders)


@pytest.mark.parametrize("years", [3, store.MAX_OPEN_FILES + 5])
def test_interleaved_years_are_partitioned_into_size_limited_files(
    spark, warehouse, monkeypatch, years
):
    monkeypatch.setattr(store, "MAX_FILE_ROWS", 2)
    year_col = 1980 + F.col("id") % years
    warehouse.overwrite(
        "t", spark.range(0, 3 * years, numPartitions=1), year_col * 100 + 1
    )
    stored_df = warehouse.read("t").withColumn("file", F.col("_metadata.file_path"))
    assert values(stored_df, "id") == list(range(3 * years))
    assert stored_df.where(
        ~F.contains("file", F.format_string("/period=%d/", year_col))
    ).isEmpty()
    assert max(values(stored_df.groupBy("file").count(), "count")) == 2


def test_partitioned_write_respects_and_preserves_session_config(
    spark, warehouse, configure
):
    configure("spark.sql.parquet.compression.codec", "gzip")
    conf_before = spark.conf.getAll
    warehouse.overwrite("t", months(spark, 201912, 202001), F.col("month"))
    assert {file.split(".")[-2] for file in warehouse.read("t").inputFiles()} == {"gz"}
    assert spark.conf.getAll == conf_before
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .where("namespace = 'global_temp'")
        .isEmpty()
    )


def test_repeated_appends_to_partition_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIKE_FOLDERS", 2)
    warehouse.create("t", months(spark).schema)
    for month in range(202001, 202006):
        warehouse.append("t", months(spark, month), F.col("month"))
        assert len(warehouse.version("t").folders) <= 2
    assert values(warehouse.read("t"), "month") == list(range(202001, 202006))


def test_compaction_of_small_folders_skips_large_folder(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIKE_FOLDERS", 3)
    monkeypatch.setattr(store, "_SMALL_FOLDER_BYTES", 1000)
    warehouse.overwrite("t", spark.range(50_000))
    (large_folder,) = warehouse.version("t").folders
    for n in range(7):
        warehouse.commit(
            {
                "t": warehouse.extended(
                    "t", warehouse.write("t", spark.range(n, n + 1, 1, 1))
                )
            }
        )
        assert (
            large_folder in warehouse.version("t").folders
            and len(warehouse.version("t").folders) <= 3
        )
    assert warehouse.read("t").count() == 50_007


def test_create_landing_preserves_existing_rows(spark, tmp_path, namespaces):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), namespaces)
    warehouse.create_landing()
    table_name = f"{namespaces.landing}.crimes"
    expected_fields = [
        StructField(
            c.name, c.dataType, metadata={"comment": COLUMN_DESCRIPTIONS[c.name]}
        )
        for c in LANDING_SCHEMA
    ]
    assert spark.table(table_name).schema.fields == expected_fields
    assert spark.table(table_name).isEmpty()
    crimes_df = landing(spark, record(1), record(2, crime_date="2021-01-01"))
    warehouse.overwrite("crimes", crimes_df, F.year("crime_date") * 100 + 1)
    warehouse.reopened().create_landing()
    assert values(spark.table(table_name), "id") == [1, 2]


def test_catalog_table_owned_by_another_warehouse_is_not_replaced(
    spark, tmp_path, namespaces
):
    first, second = (
        Warehouse(spark, str(tmp_path / name), namespaces)
        for name in ("first", "second")
    )
    first.overwrite("crimes", landing(spark, record(1)))
    with pytest.raises(NameTakenError):
        second.create_landing()
    assert values(spark.table(first.catalog_name("crimes")), "id") == [1]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(urlparse(create_scratch_dir(spark)).path).parent == checkpoint_dir
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert values(df, "id") == [0, 1, 2]
