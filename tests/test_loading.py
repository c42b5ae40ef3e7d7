"""Test strict loads and the permissive backfill. Exports are synthetic, some intentionally malformed."""

import gzip
from pathlib import Path

import pytest

from blotter.ingest import loader
from blotter.ingest.archive import Archive
from blotter.ingest.backfill import QUARANTINE_TABLE, backfill
from blotter.ingest.loader import Load, Mode, load_exports
from blotter.ingest.queries import export_fault_report, load_audit
from blotter.sources import store
from blotter.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_sorted_tuples, values
from tests.support.rows import (
    HEADER,
    csv_line,
    landing,
    record,
    write_data_folder,
    write_export,
)


def read_stored_ids(warehouse: Warehouse) -> list[int]:
    return values(warehouse.reopened().read("crimes"), "id")


@pytest.mark.parametrize(
    ("setting", "mode"),
    [
        ("false", "append"),
        ("0", "append"),
        ("No", "append"),
        (" no", "replace"),
        ("off", "replace"),
        (None, "replace"),
    ],
)
def test_load_mode_is_parsed_from_setting(setting, mode):
    assert Mode.from_setting(setting) == mode


def test_csv_round_trip_preserves_records(spark, warehouse, tmp_path):
    rows = [
        record(
            2**40,
            crime_date="2020-03-08 02:30",
            block=" Élan,\t",
            description='"a"\\\r\n\nb',
            iucr="NULL",
        ),
        record(
            -1,
            case_number="é" * 20,
            crime_date="2020-11-01 00:00",
            ward=-1,
            arrest=True,
        ),
        dict.fromkeys(record(0)) | {"id": 0},
    ]
    csv_path = Path(write_export(tmp_path / "export.csv", map(csv_line, rows)))
    gzip_path = tmp_path / "export.csv.gz"
    gzip_path.write_bytes(gzip.compress(csv_path.read_bytes()))
    results = load_exports(warehouse, [Load(str(csv_path)), Load(str(gzip_path))])
    assert [result.rows_loaded for result in results] == [3, 3]
    assert_same_rows(warehouse.read("crimes"), landing(spark, *rows))


def test_any_validation_error_rejects_entire_export_and_leaves_table_unchanged(
    warehouse, tmp_path
):
    def make_export(name: str, *lines, header: str = HEADER) -> str:
        return write_export(tmp_path / name, [100, *lines], header)

    (tmp_path / "nothing").touch()
    (tmp_path / "latin").write_bytes(f"{HEADER}\n5,café\n".encode("latin-1"))
    bad_ward_line = csv_line(record(5), ward="40000")
    expected_errors = {
        make_export("narrow", bad_ward_line, header="a,b"): ("bad_header", "22 fields"),
        make_export("wide", header=HEADER + ","): ("bad_header", "22 fields"),
        str(tmp_path / "nothing"): ("bad_header", "22 fields"),
        make_export("ward", bad_ward_line, 100): (
            "bad_value",
            "ward: malformed (records: 1, lowest id: 5)",
        ),
        make_export("long", csv_line(record(5, case_number="é" * 21))): (
            "bad_value",
            "case_number: too_long",
        ),
        make_export("blank", csv_line(record(5), arrest=" ")): (
            "bad_value",
            "arrest: malformed",
        ),
        make_export("open", '5,"never closed', 6): (
            "bad_value",
            "a quote is not closed",
        ),
        str(tmp_path / "latin"): ("bad_value", "not UTF-8"),
        make_export("repeat", " +0100"): ("bad_key", "repeats of an id: 1"),
        make_export("gap", "", 5): ("bad_key", "missing ids: 1"),
    }
    _, *results = load_exports(
        warehouse, [Load(path) for path in [make_export("sound", 1), *expected_errors]]
    )
    for result, (status, detail) in zip(results, expected_errors.values(), strict=True):
        assert (result.status, result.rows_loaded, result.table_rows) == (status, 0, 2)
        assert detail in str(result)
    assert read_stored_ids(warehouse) == [1, 100]


@pytest.mark.parametrize("loads_per_pass", [3, loader.LOADS_PER_PASS])
def test_append_conflicts_only_with_ids_in_table_at_load_time(
    spark, warehouse, tmp_path, monkeypatch, loads_per_pass
):
    monkeypatch.setattr(loader, "LOADS_PER_PASS", loads_per_pass)
    warehouse.overwrite("crimes", landing(spark, record(1)))
    steps = [
        ("append", [1, 2], "conflict", 1),
        ("append", [2, 3], "loaded", 3),
        ("append", [2, 3], "conflict", 3),
        ("append", [], "loaded", 3),
        ("replace", [3, 4], "loaded", 2),
        ("append", [1, 2], "loaded", 4),
        ("append", [4], "conflict", 4),
        ("replace", [], "loaded", 0),
        ("append", [4], "loaded", 1),
    ]
    loads = [
        Load(write_export(tmp_path / f"{sum(ids)}.csv", ids), Mode(mode))
        for mode, ids, *_ in steps
    ]
    assert [(r.status, r.table_rows) for r in load_exports(warehouse, loads)] == [
        step[2:] for step in steps
    ]
    assert read_stored_ids(warehouse) == [4]


@pytest.mark.parametrize("split_bytes", [150_000, 2**27])
def test_load_rejections_match_fault_report(spark, configure, tmp_path, split_bytes):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    valid_line = csv_line(record(1))
    exports = {
        1: [valid_line.replace("(1, 2)", "\n" * 1_000_001)],
        2: ["\ufeff21", valid_line],
        3: [valid_line, "\ufeff21"],
        4: [csv_line(record(1), ward="\n" * 200_000 + "7")],
        5: [csv_line(record(1), block="\n" * 200_000)],
    }
    lines = [
        (export_id, text) for export_id, texts in exports.items() for text in texts
    ]
    data_dir = write_data_folder(
        tmp_path,
        export_files=[
            {"export_id": export_id, "header_line": f"\ufeff{HEADER}"}
            for export_id in exports
        ],
        export_lines=[
            {"line_id": n, "export_id": line[0], "line_text": line[1]}
            for n, line in enumerate(lines)
        ],
    )
    assert values(export_fault_report(spark, data_dir), "export_id") == [2, 3, 5]
    statuses = [
        status
        for _, status in to_sorted_tuples(
            load_audit(spark, data_dir).select("export_id", "status")
        )
    ]
    assert statuses == ["loaded", "bad_value", "bad_value", "loaded", "bad_value"]


def test_repeated_appends_are_compacted(warehouse, tmp_path):
    num_loads = 2 * store.MAX_LIKE_FOLDERS + 3
    loads = [
        Load(write_export(tmp_path / f"{n}.csv", [n]), Mode.APPEND)
        for n in range(num_loads)
    ]
    assert [result.table_rows for result in load_exports(warehouse, loads)] == list(
        range(1, num_loads + 1)
    )
    assert len(warehouse.reopened().version("crimes").folders) < store.MAX_LIKE_FOLDERS
    assert read_stored_ids(warehouse) == list(range(num_loads))


def test_export_with_nested_directory_is_not_partially_loaded(warehouse, tmp_path):
    (tmp_path / "export/inner").mkdir(parents=True)
    write_export(tmp_path / "export/part-0", [1])
    write_export(tmp_path / "export/inner/part-1", [2])
    with pytest.raises(LookupError, match="inner"):
        load_exports(warehouse, [Load(str(tmp_path / "export"))])
    assert read_stored_ids(warehouse) == []


def test_load_interrupted_before_commit_is_not_visible_and_can_be_retried(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.overwrite("crimes", landing(spark, record(1)))
    loads = [Load(write_export(tmp_path / "export.csv", [2]), Mode.APPEND)]

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(warehouse.files, "rename", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        load_exports(warehouse, loads)
    assert read_stored_ids(warehouse) == [1]
    load_exports(warehouse.reopened(), loads)
    assert read_stored_ids(warehouse) == [1, 2]


def test_backfill_reconciles_line_counts_and_records_quarantine_reasons(
    spark, warehouse, odd_dir
):
    archive = Archive.of(spark, odd_dir)
    result = backfill(warehouse, archive)
    assert (
        result.loaded + result.superseded + result.quarantined == archive.lines.count()
    )
    assert result.superseded == 2

    quarantine_df = warehouse.reopened().read(QUARANTINE_TABLE)
    assert (
        quarantine_df.join(archive.lines, archive.lines.columns).count()
        == result.quarantined
    )
    assert set(to_sorted_tuples(quarantine_df.select("export_id", "reason"))) == {
        (7, "crime_date: malformed; ward: malformed"),
        (7, "updated_on: malformed"),
        (7, "block: too_long; arrest: malformed"),
        (7, "latitude: malformed"),
        (7, "id: malformed"),
        (8, "id: repeated"),
        (9, "id: missing"),
        (10, "the export's header has the wrong width"),
        (99, "the export is not listed"),
    }
