"""Parse CSV records into landing rows and report validation errors.

Building the expressions for all 21 columns is slow, so they are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from blotter.functions.conversion import convert, is_blank
from blotter.functions.csv import count_header_fields, extract_first_field, split_record
from blotter.operators.combine import melt
from blotter.operators.lookup import lookup
from blotter.schemas import EXPORT_COLUMN_COUNT, LANDING_SCHEMA, MAX_TEXT_LENGTHS


def is_valid_header(header: Column) -> Column:
    """Check the header's field count. Names are ignored because fields are mapped by position."""
    return count_header_fields(header) == EXPORT_COLUMN_COUNT


def filter_valid_export_lines(exports_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the archived lines of exports that have a valid header."""
    valid_exports_df = exports_df.where(is_valid_header(F.col("header_line"))).select(
        "export_id"
    )
    return lookup(lines_df, valid_exports_df, ["export_id"], "left_semi")


def with_raw_fields(df: DataFrame, text: str) -> DataFrame:
    """Add a ``raw`` struct containing the record's 21 landing fields as strings."""
    return df.withColumn("raw", _parse_raw_fields(text))


def with_typed_fields(df: DataFrame, text: str) -> DataFrame:
    """Add ``raw`` and the 21 typed landing columns. Values that fail conversion are null."""
    return with_raw_fields(df, text).withColumns(
        {column: _convert_field(column) for column in LANDING_SCHEMA.names}
    )


@cache
def value_fault(column: str) -> Column:
    """Return the validation error for a ``with_typed_fields`` column: ``too_long``, ``malformed`` or null."""
    raw = F.col(f"raw.{column}")
    if column in MAX_TEXT_LENGTHS:
        max_length = MAX_TEXT_LENGTHS[column]
        return F.when(
            (F.octet_length(raw) > max_length) & (F.length(raw) > max_length),
            "too_long",
        )
    cast_failed = F.isnull(column) & raw.isNotNull()
    if LANDING_SCHEMA[column].dataType == TimestampNTZType():
        cast_failed &= ~is_blank(raw)
    return F.when(cast_failed, "malformed")


@cache
def first_fault() -> Column:
    """Return the first error in a ``with_typed_fields`` row in schema order, e.g. ``ward: malformed``, or null."""
    return F.coalesce(
        *_prefix_with_column_names(
            {column: value_fault(column) for column in LANDING_SCHEMA.names}
        )
    )


def format_errors(errors: dict[str, Column]) -> Column:
    """Join errors into one message, e.g. ``ward: malformed; block: too_long``, or return null if there are none."""
    return F.nullif(F.concat_ws("; ", *_prefix_with_column_names(errors)), F.lit(""))


def validate_lines(lines_df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return the archived lines with typed fields, plus an error expression per column that is null when valid.

    In addition to the usual value errors, an id can be ``missing``, or ``repeated`` within its export.
    Duplicates are detected in a lightweight pass over the ids, which avoids shuffling the full records.
    """
    record_id = convert(
        extract_first_field(F.col("line_text")), LANDING_SCHEMA["id"].dataType
    )
    lines_df = lines_df.withColumn("record_id", record_id)
    id_counts_df = lines_df.groupBy("export_id", "record_id").agg(
        F.count("record_id").alias("id_uses")
    )
    flagged_df = lookup(
        lines_df, id_counts_df.where(F.col("id_uses") > 1), ["export_id", "record_id"]
    )
    errors = {column: value_fault(column) for column in LANDING_SCHEMA.names}
    errors["id"] = (
        F.when(F.isnull("raw.id"), "missing")
        .when(F.isnotnull("id_uses"), "repeated")
        .otherwise(errors["id"])
    )
    return with_typed_fields(flagged_df, "line_text"), errors


def build_error_report(lines_df: DataFrame) -> DataFrame:
    """Return one row for each field in the archived lines that would fail a load."""
    typed_df, errors = validate_lines(lines_df)
    error_structs = {
        column: F.when(
            error.isNotNull(),
            F.struct(F.col(f"raw.{column}").alias("raw_value"), error.alias("fault")),
        )
        for column, error in errors.items()
    }
    id_columns = ["export_id", "line_id"]
    errors_df = melt(typed_df, id_columns, error_structs, "column_name", "field").where(
        F.isnotnull("field")
    )
    return errors_df.select(*id_columns, "column_name", "field.*")


@cache
def _parse_raw_fields(text: str) -> Column:
    return split_record(F.col(text), LANDING_SCHEMA.names)


@cache
def _convert_field(column: str) -> Column:
    return convert(F.col(f"raw.{column}"), LANDING_SCHEMA[column].dataType)


def _prefix_with_column_names(errors: dict[str, Column]) -> list[Column]:
    return [F.concat(F.lit(f"{column}: "), error) for column, error in errors.items()]
