"""End-to-end CLI tests, from CSV exports to query results. The invalid export is intentionally malformed."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.cli import main
from blotter.schemas import FEED_SCHEMA
from blotter.sources.jdbc import SETTINGS_PREFIX, Database
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import (
    arrow_table,
    csv_line,
    landing,
    make_feed_row,
    record,
    write_export,
)


@pytest.fixture
def blotter(spark, tmp_path, namespaces, capsys):
    """Return a function that runs a command on the test warehouse, asserts its exit code and returns its output."""
    options = [
        f"--{layer}-namespace={name}" for layer, name in vars(namespaces).items()
    ]

    def run(*arguments, status: int = 0) -> str:
        assert (
            main(
                [f"--root={tmp_path}/warehouse", *options, *map(str, arguments)], spark
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run


def test_end_to_end_load_refresh_query_and_publish(
    spark, blotter, tmp_path, namespaces, configure
):
    blotter("run", write_export(tmp_path / "export.csv", [1, 2]))
    assert "stale" not in blotter("status")

    pq.write_table(
        arrow_table([make_feed_row(1, 2, arrest=True)], FEED_SCHEMA),
        tmp_path / "feed.parquet",
    )
    assert "1 records added or replaced" in blotter(
        "refresh", tmp_path / "feed.parquet"
    )
    blotter("sketch")
    blotter("compact-keys")
    assert "THEFT" in blotter("report", "approx_distinct_blocks")
    blotter(
        "ask",
        "arrest_rate",
        "--by",
        "primary_type",
        "--where",
        "year=2019|2020",
        "--output",
        tmp_path / "rates",
    )
    assert to_sorted_tuples(pq.read_table(tmp_path / "rates")) == [("THEFT", 0.5)]
    assert "Wednesday" in blotter("report", "peak_hours")
    assert "MAIN ST" in blotter(
        "sql", f"SELECT block FROM {namespaces.marts}.dim_block"
    )

    blotter("extract", tmp_path / "extracts")
    assert list(tmp_path.glob("extracts/**/year=2020/*.parquet"))
    database = Database.in_process(spark, namespaces.marts)
    configure(f"{SETTINGS_PREFIX}url", database.url)
    blotter("publish", "--select", "+dim_block")
    assert database.read_table(namespaces.marts, "dim_block").count() == 1


def test_imports_landing_table_from_database(spark, blotter, namespaces, configure):
    source_df = landing(
        spark,
        record(1, crime_date="2020-03-08 02:30", block="É"),
        record(2**40, ward=None),
    )
    database = Database.in_process(spark, namespaces.landing)
    database.replace_tables("old", {"crimes": source_df})
    configure(f"{SETTINGS_PREFIX}url", database.url)
    blotter("import", "--database-schema", "old")
    assert_same_rows(spark.table(f"{namespaces.landing}.crimes"), source_df)


def test_rejected_load_exits_with_1(blotter, tmp_path):
    valid_export = write_export(tmp_path / "export.csv", [1])
    invalid_export = write_export(
        tmp_path / "faulty.csv", [csv_line(record(2), year="soon")]
    )
    blotter("create")
    output = blotter(
        "load", "--clean=no", valid_export, valid_export, invalid_export, status=1
    )
    assert "conflict" in output
    assert "year: malformed" in output


def test_failed_check_exits_with_1_and_can_show_examples(blotter, odd_dir):
    blotter("import", "--parquet", f"{odd_dir}/crimes.parquet")
    output = blotter(
        "build", "--gated", "--select", "+fct_block_location_profile", status=1
    )
    assert "FAILED not_null on fct_crimes.block_key" in output
    assert "SKIPPED fct_block_location_profile" in output
    assert "case_number" in blotter(
        "check", "--select", "fct_crimes", "--examples=1", status=1
    )
    blotter("check", "--select", "+fct_crimes", "--exclude", "fct_crimes")


def test_custom_and_skipped_checks(blotter, odd_dir, tmp_path):
    checks_path = tmp_path / "checks.toml"
    checks_path.write_text(
        'check = [{model = "dim_date", name = "mine", query = "FROM {dim_date}, {crime_classes}"}]'
    )
    blotter("import", "--parquet", f"{odd_dir}/crimes.parquet")
    blotter("build", "--select", "+dim_date")
    output = blotter(
        "check",
        "--select=dim_date",
        "--checks",
        checks_path,
        "--data",
        odd_dir,
        status=1,
    )
    assert "FAILED mine on dim_date" in output
    assert "needs a table crime_classes" in blotter(
        "check", "--checks", checks_path, status=2
    )
    assert "SKIPPED relationships on fct_crimes.block_key" in blotter(
        "build", "--select", "fct_crimes", status=1
    )
    blotter(
        "ask",
        "last_seen",
        "--by",
        "block_key",
        "--where",
        "block_key=",
        "--output",
        tmp_path / "blockless",
    )
    assert pq.read_table(tmp_path / "blockless")["block_key"].to_pylist() == [None]
    assert "One row per incident" in blotter("dictionary")


def test_history_and_changes_commands(blotter, odd_dir, namespaces):
    crimes_path = f"{odd_dir}/crimes.parquet"
    blotter("import", "--parquet", crimes_path)
    blotter("history", f"{odd_dir}/crime_updates.parquet")
    assert "true" in blotter(
        "sql", f"SELECT max(version_no) > 1 FROM {namespaces.landing}.record_history"
    )
    assert "updated " not in blotter("changes", crimes_path, crimes_path)


def test_archive_and_update_feed_commands(blotter, odd_dir, namespaces):
    assert "REFUSED" in blotter("replay", odd_dir, status=1)
    assert "2 superseded" in blotter("backfill", odd_dir)
    blotter("build", "--select", "+dim_crime_category")
    blotter("merge", f"{odd_dir}/crime_updates.parquet")
    assert "stale dim_crime_category" in blotter("status")
    assert "inserted" in blotter("relabel")
    blotter("stream", "feed-quality", f"{odd_dir}/crime_updates.parquet")
    assert "2022-04-03" in blotter(
        "sql", f"SELECT max(sent_day) FROM {namespaces.landing}.feed_quality"
    )


def test_job_that_cannot_run_prints_error_and_exits_with_2(blotter, tmp_path):
    assert "no table crimes" in blotter("build", status=2)
    assert "no model dim_nothing" in blotter(
        "build", "--select", "dim_nothing", status=2
    )
    assert "does not exist" in blotter("load", tmp_path / "absent.csv", status=2)
    assert "not additive" in blotter("ask", "ytd_crime_count", "--by", "year", status=2)
    assert "needs a data folder" in blotter("report", "per_capita_rates", status=2)
    assert "jdbc.url" in blotter("publish", status=2)


def test_package_runs_as_module():
    command = [sys.executable, "-m", "blotter", "--help"]
    output = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    assert "compact-keys" in output
