"""Staging layer: the cleaned view of the landing table that every model reads."""

from pyspark.sql import DataFrame

from blotter.schemas import LANDING_SCHEMA, MAX_TEXT_LENGTHS

# Labels are case-insensitive; codes and addresses are case-sensitive.
UPPERCASE_COLUMNS = ("primary_type", "description", "location_description")


def _clean_column_sql(column: str) -> str:
    if column == "id":
        return "id AS crime_id"
    if column not in MAX_TEXT_LENGTHS:
        return column
    trimmed = f"nullif(trim({column}), '')"
    return (
        f"upper({trimmed}) AS {column}"
        if column in UPPERCASE_COLUMNS
        else f"{trimmed} AS {column}"
    )


# Defined as SQL strings so that the DataFrame and the catalog view share one definition.
_SELECT_EXPRS = [
    *map(_clean_column_sql, LANDING_SCHEMA.names),
    "(year(crime_date) * 100 + month(crime_date)) * 100 + dayofmonth(crime_date) AS date_key",
]
_INCIDENT_FILTER = "crime_date IS NOT NULL"


def stg_crimes(landing: DataFrame, *carried: str) -> DataFrame:
    """Return records that have a crime date, with spaces trimmed, blanks set to null and labels upper-cased.

    ``carried`` lists extra columns to pass through, such as the time the feed sent the record.
    """
    return landing.where(_INCIDENT_FILTER).selectExpr(*_SELECT_EXPRS, *carried)


def build_staging_query(landing_table: str) -> str:
    """Return the SQL equivalent of ``stg_crimes`` for a catalog table."""
    return f"SELECT {', '.join(_SELECT_EXPRS)} FROM {landing_table} WHERE {_INCIDENT_FILTER}"
