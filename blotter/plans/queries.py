"""Entry points that run the warehouse jobs against a data directory, using a scratch warehouse."""

from collections.abc import Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analysis.measures import aggregate
from blotter.analysis.rates import monthly_arrest_rates
from blotter.ingest.archive import Archive
from blotter.models.facts import COUNT_COLUMNS
from blotter.models.graph import (
    AREA_FACT,
    ATOMIC_FACT,
    CUMULATIVE_FACT,
    FOREIGN_KEYS,
    LANDING_TABLE,
    MARTS,
    MODELS,
    MONTHLY_FACT,
    STAGING_TABLE,
    select_models,
)
from blotter.models.staging import stg_crimes
from blotter.models.star import DerivedStar, StoredStarSchema
from blotter.operators.combine import count_table_rows
from blotter.operators.lookup import lookup
from blotter.plans import dictionary
from blotter.plans.audit import merge_into_history, read_history
from blotter.plans.build import (
    build,
    build_gated,
    build_scratch_warehouse,
    write_models,
)
from blotter.plans.merge import merge_feed, preview_merge
from blotter.plans.migrate import compact_keys
from blotter.plans.refresh import refresh
from blotter.plans.relabel import relabel, diff_counts
from blotter.quality.declared import OwnCheck, parse_checks
from blotter.session import run_concurrently
from blotter.sources.jdbc import Database
from blotter.sources.scratch import checkpoint, create_scratch_dir
from blotter.sources.store import TableStore
from blotter.sources.tables import create_literal_df, read_source
from blotter.warehouse import DEFAULT_NAMESPACES, Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table by its catalog name."""
    return spark.table(
        Warehouse.scratch(spark, data_dir, listed=True).catalog_name(LANDING_TABLE)
    )


def materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging as a view and the atomic fact as a table, then read the fact from the catalog."""
    warehouse = Warehouse.scratch(spark, data_dir, listed=True)
    write_models(warehouse, [STAGING_TABLE, ATOMIC_FACT])
    return spark.table(warehouse.catalog_name(ATOMIC_FACT))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check all models, and return each one's catalog metadata, row count and failed check count."""
    warehouse = Warehouse.scratch(spark, data_dir, listed=True)
    report = build(warehouse)
    row_counts = count_table_rows(
        {model: spark.table(warehouse.catalog_name(model)) for model in MODELS}
    )
    rows = []
    for model in MODELS:
        catalog_table = spark.catalog.getTable(warehouse.catalog_name(model))
        materialization = "view" if catalog_table.tableType == "VIEW" else "table"
        rows.append(
            (
                model,
                catalog_table.database,
                materialization,
                row_counts[model],
                report.failed_checks(model),
            )
        )
    return create_literal_df(
        spark,
        rows,
        "model string, schema_name string, kind string, row_count bigint, failed_checks int",
    )


def build_warehouse_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, skipping models downstream of a failed check, and return each model's status."""
    warehouse = Warehouse.scratch(spark, data_dir)
    report = build_gated(warehouse)
    row_counts = _count_model_rows(warehouse, report.written)
    rows = [
        (
            model,
            report.status(model),
            row_counts.get(model),
            report.failed_checks(model) if model in row_counts else None,
        )
        for model in MODELS
    ]
    return create_literal_df(
        spark, rows, "model string, status string, row_count bigint, failed_checks int"
    )


def build_with_own_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated build that also includes the example custom checks, and return the result of every check."""
    reference_tables = {
        name: read_source(spark, data_dir, name)
        for name in ("area_population", "crime_classes")
    }
    checks_toml = (
        resources.files("blotter.quality")
        .joinpath("example_checks.toml")
        .read_text(encoding="utf-8")
    )
    report = build_gated(
        Warehouse.scratch(spark, data_dir),
        own_checks=parse_checks(checks_toml, reference_tables),
    )
    results = {
        **dict.fromkeys(report.passed_checks, ("ok", 0)),
        **{check: ("failed", failures) for check, failures in report.failures.items()},
        **dict.fromkeys(report.skipped_checks, ("skipped", None)),
    }
    rows = [
        (c.model, c.check_name, c.column_name, isinstance(c, OwnCheck), *result)
        for c, result in results.items()
    ]
    schema = "model string, check_name string, column_name string, is_own boolean, status string, failures bigint"
    return create_literal_df(spark, rows, schema)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, then read the model and source column descriptions from the catalog."""
    warehouse = Warehouse.scratch(spark, data_dir, listed=True)
    write_models(warehouse)
    return dictionary.data_dictionary(warehouse)


def build_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, rebuild only the cumulative snapshot and its dependencies, and return each mart's row count."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    merge_feed(warehouse, read_source(spark, data_dir, "crime_updates"))
    report = build(warehouse, select_models([f"+{CUMULATIVE_FACT}"]))
    rows = [
        (mart, mart in report.written, count)
        for mart, count in _count_model_rows(warehouse, MARTS).items()
    ]
    return create_literal_df(
        spark, rows, "model string, rebuilt boolean, row_count bigint"
    )


def export_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files, build and check the marts, and return the monthly arrest rate per category."""
    warehouse = Warehouse.scratch(spark, listed=True)
    warehouse.create_landing()
    Archive.of(spark, data_dir).replay(warehouse)
    build(warehouse)
    return monthly_arrest_rates(StoredStarSchema(warehouse))


def landing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the stored landing table, including each row's source message id."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merge_feed(warehouse, read_source(spark, data_dir, "crime_updates"))
    return warehouse.read(LANDING_TABLE)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version that changed a record, with its validity interval."""
    warehouse = Warehouse.scratch(spark, data_dir)
    merge_into_history(warehouse, read_source(spark, data_dir, "crime_updates"))
    return read_history(warehouse)


def month_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh with the full feed and return the monthly snapshot with the affected months flagged."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    report = refresh(warehouse, read_source(spark, data_dir, "crime_updates"))
    return warehouse.read(MONTHLY_FACT).withColumn(
        "touched", F.col("month_key").isin(*report.touched_months)
    )


def dim_crime_type_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the stored crime type dimension and return the change type of each code."""
    warehouse = build_scratch_warehouse(spark, data_dir, "dim_crime_category")
    return relabel(warehouse, stg_crimes(_merged_landing(spark, data_dir)))


def area_snapshot_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly area counts that merging the feed would change."""
    group_cols = ["month_key", "community_area_key", "primary_type"]
    before_df, after_df = (
        aggregate(DerivedStar(landing_df), COUNT_COLUMNS, group_cols, coded_only=True)
        for landing_df in (
            read_source(spark, data_dir, "crimes"),
            _merged_landing(spark, data_dir),
        )
    )
    return diff_counts(before_df, after_df)


def compact_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the star schema to 16-byte keys and return the atomic fact's key columns."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    compact_keys(warehouse)
    return warehouse.read(ATOMIC_FACT).select("crime_id", *FOREIGN_KEYS[ATOMIC_FACT])


def _merged_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_merge(
        read_source(spark, data_dir, "crimes"),
        read_source(spark, data_dir, "crime_updates"),
    )


def _count_model_rows(warehouse: Warehouse, models: Sequence[str]) -> dict[str, int]:
    return count_table_rows({model: warehouse.read(model) for model in models})
