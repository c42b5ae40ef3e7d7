"""Ingestion jobs that run against a data directory's export archive and a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.ingest import records
from blotter.ingest.archive import Archive
from blotter.ingest.backfill import backfill
from blotter.ingest.loader import Mode
from blotter.models.graph import LANDING_TABLE
from blotter.schemas import LANDING_SCHEMA
from blotter.sources.tables import create_literal_df, read_source
from blotter.warehouse import Warehouse


def landing_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the landing table, rerun the create to show it is idempotent, and profile the columns."""
    warehouse = Warehouse.scratch(spark, listed=True)
    warehouse.create_landing()
    warehouse.overwrite(LANDING_TABLE, read_source(spark, data_dir, "crimes"))
    warehouse.reopened().create_landing()

    landing_df = spark.table(warehouse.catalog_name(LANDING_TABLE))
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("table_rows"),
            F.count(name).alias("filled_rows"),
        )
        for ordinal, (name, data_type) in enumerate(landing_df.dtypes, start=1)
    ]
    return landing_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of every export with a valid header into 21 string columns."""
    return records.with_raw_fields(
        _read_valid_export_lines(spark, data_dir), "line_text"
    ).select("export_id", "raw.*")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both timestamps as wall-clock times and flag malformed ones, for exports with a valid header."""
    timestamp_columns = ("crime_date", "updated_on")
    is_malformed = F.coalesce(*map(records.value_fault, timestamp_columns)).isNotNull()
    typed_df = records.with_typed_fields(
        _read_valid_export_lines(spark, data_dir), "line_text"
    )
    return typed_df.select(
        "line_id", *timestamp_columns, is_malformed.alias("is_malformed")
    )


def cast_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records to the landing schema and list invalid values in ``faults``, for exports with a valid header."""
    errors = records.format_errors(
        {column: records.value_fault(column) for column in LANDING_SCHEMA.names}
    )
    typed_df = records.with_typed_fields(
        _read_valid_export_lines(spark, data_dir), "line_text"
    )
    return typed_df.select("line_id", *LANDING_SCHEMA.names, errors.alias("faults"))


def export_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every field, across all exports, that would fail a load."""
    return records.build_error_report(read_source(spark, data_dir, "export_lines"))


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exports in replace mode and return the resulting landing table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    Archive.of(spark, data_dir).replay(warehouse, Mode.REPLACE)
    return warehouse.read(LANDING_TABLE)


def load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exports in append mode and return the resulting landing table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    Archive.of(spark, data_dir).replay(warehouse, Mode.APPEND)
    return warehouse.read(LANDING_TABLE)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each export in its configured mode and return one audit row per load."""
    results = Archive.of(spark, data_dir).replay(Warehouse.scratch(spark, data_dir))
    rows = [
        (export_id, r.load.mode, r.status, r.rows_loaded, r.table_rows)
        for export_id, r in results.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "export_id bigint, load_mode string, status string, rows_loaded bigint, table_rows bigint",
    )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from all exports, quarantining invalid lines, and return the resulting landing table."""
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, Archive.of(spark, data_dir))
    return warehouse.read(LANDING_TABLE)


def _read_valid_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive.of(spark, data_dir)
    return records.filter_valid_export_lines(archive.exports, archive.lines)
