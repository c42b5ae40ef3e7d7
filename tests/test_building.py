"""Tests for full, gated, selective and resumed builds, and for surrogate key migration."""

import pytest
from pyspark.sql import functions as F

from blotter.models.facts import incident_counts, summed_counts
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    CUMULATIVE_FACT,
    HOURLY_FACT,
    MARTS,
    MODELS,
    MONTHLY_FACT,
    ROLLUPS,
    select_models,
)
from blotter.models.star import DerivedStar
from blotter.plans.build import build, build_gated, is_current, write_models
from blotter.plans.dictionary import data_dictionary
from blotter.plans.merge import merge_feed
from blotter.plans.migrate import BrokenRelationshipsError, compact_keys
from blotter.quality.declared import DeclarationError, parse_checks
from blotter.quality.suite import Check, get_model_checks, run_checks
from blotter.warehouse import Warehouse
from tests.support.compare import (
    assert_matches_reference,
    assert_same_rows,
    to_sorted_tuples,
    values,
)
from tests.support.rows import feed, landing, make_feed_row, record
from tests.support.shuffles import measured_shuffles

NUM_RECORDS = 2000
DISTINCT_VALUE_DIMENSIONS = [
    "dim_date",
    "dim_location",
    "dim_community_area",
    "dim_location_type",
    "dim_block",
]


@pytest.mark.parametrize("model", MODELS)
def test_stored_models_match_reference(odd_marts, odd_dir, model):
    assert_matches_reference(odd_marts.read(model), odd_dir, model)


@pytest.mark.parametrize(
    "rollup", [MONTHLY_FACT, HOURLY_FACT, AREA_FACT, CUMULATIVE_FACT]
)
def test_rollup_counts_reconcile_with_atomic_fact(odd_marts, rollup):
    fact_df = odd_marts.read(ATOMIC_FACT)
    incidents_df = (
        fact_df.where(F.isnotnull("crime_type_key"))
        if rollup in (AREA_FACT, CUMULATIVE_FACT)
        else fact_df
    )
    assert_same_rows(
        odd_marts.read(rollup).agg(*summed_counts()),
        incidents_df.agg(*incident_counts()),
    )


@pytest.mark.parametrize("mart", ["dim_crime_type", *ROLLUPS])
def test_marts_are_independent_of_row_order_and_partitioning(odd_marts, mart):
    shuffled_df = (
        odd_marts.read("crimes").repartition(7).sortWithinPartitions(F.desc("id"))
    )
    assert_same_rows(DerivedStar(shuffled_df).mart(mart), odd_marts.read(mart))


def test_staging_view_reflects_landing_changes_while_marts_stay_stale_until_rebuilt(
    spark, tmp_path, namespaces
):
    warehouse = Warehouse(spark, str(tmp_path), namespaces)
    warehouse.overwrite("crimes", landing(spark, record(1, block=" A")))
    assert not build(warehouse, select_models(["+dim_block"])).failures
    view = f"{namespaces.staging}.stg_crimes"
    mart = f"{namespaces.marts}.dim_block"
    assert values(spark.table(view), "block") == ["A"]

    warehouse.overwrite("crimes", landing(spark, record(1, block="B ")))
    assert (values(spark.table(view), "block"), values(spark.table(mart), "block")) == (
        ["B"],
        ["A"],
    )
    assert not is_current(warehouse, "dim_block")
    write_models(warehouse, select_models(["+dim_block"]), resume=True)
    assert values(spark.table(mart), "block") == ["B"]


def test_gated_build_skips_models_downstream_of_failed_check(spark, built):
    versions_before = dict(built.tables)
    built.overwrite("crimes", landing(spark, record(1), record(2, iucr=None)))
    report = build_gated(built)
    assert report.skipped == [CUMULATIVE_FACT]
    assert report.failures[Check(MONTHLY_FACT, "not_null", "crime_type_key")] == 1
    assert [mart for mart in MARTS if built.version(mart) == versions_before[mart]] == [
        CUMULATIVE_FACT
    ]


def test_gated_build_skips_downstream_marts_when_landing_has_duplicate_id(
    spark, warehouse
):
    warehouse.overwrite("crimes", landing(spark, record(1), record(1, crime_date=None)))
    report = build_gated(warehouse)
    assert report.failures == {Check("crimes", "unique", "id"): 1}
    assert report.written == ["stg_crimes", "dim_time_of_day", "dim_hour"]


def test_check_against_missing_dimension_is_reported_as_skipped(spark, warehouse):
    warehouse.overwrite("crimes", landing(spark, record(1)))
    report = build(warehouse, select_models([f"+{ATOMIC_FACT}", "dim_block"]))
    assert Check(ATOMIC_FACT, "relationships", "block_key") in report.passed_checks
    assert (
        len(report.skipped_checks) == 5
        and Check(ATOMIC_FACT, "relationships", "date_key") in report.skipped_checks
    )


def test_custom_check_gates_build(spark, warehouse):
    checks_toml = """
        [[check]]
        model = "dim_date"
        name = "no_wednesdays"
        query = "SELECT * FROM {dim_date} WHERE day_name = 'Wednesday'"

        [[check]]
        model = "dim_block"
        name = "relationships"
        column = "block_key"
        to = "fct_block_location_profile"

        [[check]]
        model = "fct_crimes"
        name = "relationships"
        column = "date_key"
        to = "dim_month"
        field = "month_key"
    """
    failing_check, deferred_check, skipped_check = custom_checks = parse_checks(
        checks_toml
    )
    warehouse.overwrite("crimes", landing(spark, record(1)))
    report = build_gated(warehouse, own_checks=custom_checks)
    assert (report.failures, report.skipped) == (
        {failing_check: 1},
        [HOURLY_FACT, "dim_month", CUMULATIVE_FACT],
    )
    assert (
        deferred_check in report.passed_checks
        and skipped_check in report.skipped_checks
    )


@pytest.mark.parametrize(
    "entry",
    [
        'model = "dim_date", name = "unique"',
        'model = "dim_nothing", name = "unique", column = "a"',
        'model = "dim_date", name = "mine", query = "FROM {elsewhere}"',
        "model =",
    ],
)
def test_invalid_check_config_raises(entry):
    with pytest.raises(DeclarationError):
        parse_checks(f"check = [{{{entry}}}]")


def test_catalog_descriptions_persist_across_merges_and_rebuilds(
    spark, tmp_path, namespaces
):
    warehouse = Warehouse(spark, str(tmp_path), namespaces)
    warehouse.overwrite("crimes", landing(spark, record(1), record(2, crime_date=None)))
    write_models(warehouse)
    merge_feed(warehouse, feed(spark, make_feed_row(1, 3, block=None)))
    write_models(warehouse, select_models([f"+{ATOMIC_FACT}"]))
    entries = {
        (model, column): rest
        for model, column, *rest in to_sorted_tuples(
            data_dictionary(warehouse.reopened())
        )
    }
    assert len(entries) == 18 + 22 + 22 and all(
        description.strip() for _, description, *_ in entries.values()
    )
    assert entries["crimes", "*"][2:] == [None, 2, 3] and entries[
        "stg_crimes", "block"
    ][2:] == [None, 0, 1]
    assert entries["stg_crimes", "crime_id"][2:] == [None, 2, 2] and entries[
        ATOMIC_FACT, "*"
    ][2:] == ["stg_crimes", 13, 2]
    schema, description, inputs, *_ = entries[CUMULATIVE_FACT, "*"]
    assert (schema, inputs) == (
        namespaces.marts,
        f"dim_crime_type,dim_month,{MONTHLY_FACT}",
    )
    assert "never be summed" in description


def test_interrupted_build_resumes_without_rewriting_models_or_exposing_uncommitted_data(
    odd_dir, warehouse, monkeypatch
):
    warehouse.adopt_landing(f"{odd_dir}/crimes.parquet")
    original_write = warehouse.write

    def write_and_interrupt_on_monthly_fact(name, rows, month=None):
        version = original_write(name, rows, month)
        if name == MONTHLY_FACT:
            raise KeyboardInterrupt
        return version

    monkeypatch.setattr(warehouse, "write", write_and_interrupt_on_monthly_fact)
    with pytest.raises(KeyboardInterrupt):
        write_models(warehouse)
    restarted = warehouse.reopened()
    assert set(MODELS) - set(restarted.tables) == {MONTHLY_FACT, CUMULATIVE_FACT}
    assert write_models(restarted, resume=True) == [MONTHLY_FACT, CUMULATIVE_FACT]
    assert write_models(restarted, resume=True) == []
    assert_matches_reference(restarted.read(CUMULATIVE_FACT), odd_dir, CUMULATIVE_FACT)


def test_compact_keys_replace_all_hash_keys_and_persist_after_rebuild(built):
    hex_key_df = built.read(AREA_FACT)
    migrated = compact_keys(built)
    key_types = {
        dtype
        for mart in MARTS
        for name, dtype in built.reopened().read(mart).dtypes
        if name.endswith("_key")
    }
    assert (len(migrated), key_types) == (11, {"int", "binary"})
    assert all(is_current(built, model) for model in MODELS)
    assert compact_keys(built) == []
    write_models(built, [ATOMIC_FACT, AREA_FACT])
    assert_same_rows(
        built.read(AREA_FACT),
        hex_key_df.withColumn("crime_category_key", F.unhex("crime_category_key")),
    )


def test_key_migration_aborts_without_changes_on_orphaned_foreign_keys(built):
    built.overwrite("dim_block", built.read("dim_block").where("block <> 'HOT'"))
    versions_before = dict(built.tables)
    with pytest.raises(BrokenRelationshipsError, match="block_key"):
        compact_keys(built)
    assert built.reopened().tables == built.tables == versions_before


def test_dimensions_share_one_landing_table_scan(spark, warehouse, tmp_path):
    warehouse.overwrite("crimes", landing(spark, *map(record, range(NUM_RECORDS))))
    with measured_shuffles(spark, tmp_path) as metrics:
        write_models(warehouse, ["stg_crimes", *DISTINCT_VALUE_DIMENSIONS])
    assert NUM_RECORDS <= metrics.scanned < 2 * NUM_RECORDS


@pytest.mark.parametrize("copies", [0, 2])
def test_shared_scan_distinguishes_null_values_from_other_dimensions_columns(
    spark, warehouse, copies
):
    rows = [
        record(1, block=None, location_description=" "),
        record(2, beat=None, community_area=None, crime_date="2020-03-04 23:59"),
        record(
            3,
            crime_date=None,
            block="UNDATED",
            beat=None,
            district=None,
            ward=None,
            community_area=None,
        ),
    ]
    warehouse.overwrite("crimes", landing(spark, *rows * copies))
    write_models(warehouse, ["stg_crimes", *DISTINCT_VALUE_DIMENSIONS])
    for name in DISTINCT_VALUE_DIMENSIONS:
        standalone_df = MODELS[name].rows(spark, warehouse.read, warehouse.keys)
        assert warehouse.read(name).dtypes == standalone_df.dtypes
        assert_same_rows(warehouse.read(name), standalone_df)


def test_staging_checks_share_one_scan_and_key_and_total_checks_share_another(
    spark, warehouse, tmp_path
):
    warehouse.overwrite("crimes", landing(spark, *map(record, range(NUM_RECORDS))))
    write_models(warehouse, select_models([f"+{CUMULATIVE_FACT}"]))
    checks = [
        *get_model_checks(["stg_crimes", MONTHLY_FACT, CUMULATIVE_FACT]),
        Check(ATOMIC_FACT, "relationships", "date_key"),
    ]
    with measured_shuffles(spark, tmp_path) as metrics:
        assert run_checks(warehouse, checks) == {}
    assert 2 * NUM_RECORDS <= metrics.scanned < 3 * NUM_RECORDS


def test_null_dates_do_not_mask_null_or_duplicate_ids(spark, warehouse, monkeypatch):
    staging_df = spark.sql("""
        VALUES (1L, DATE'2020-03-04', 20200304), (1L, NULL, NULL), (NULL, DATE'2020-03-04', NULL),
            (NULL, DATE'2020-03-04', 20200304) AS staged(crime_id, crime_date, date_key)
    """)
    monkeypatch.setattr(warehouse, "read", lambda name: staging_df)
    assert run_checks(warehouse, get_model_checks(["stg_crimes"])) == {
        Check("stg_crimes", "unique", "crime_id"): 1,
        Check("stg_crimes", "not_null", "crime_id"): 2,
        Check("stg_crimes", "not_null", "crime_date"): 1,
        Check("stg_crimes", "not_null", "date_key"): 2,
    }


def test_reconciliation_checks_give_same_results_with_compact_keys(built):
    reconciliation_checks = [
        check
        for check in get_model_checks(ROLLUPS)
        if check.check_name in ("reconciles", "grand_total")
    ]
    compact_keys(built)
    assert run_checks(built, reconciliation_checks) == {
        Check(AREA_FACT, "reconciles"): 1,
        Check(CUMULATIVE_FACT, "grand_total"): 1,
    }
