"""Builders for small test tables and CSV text. All records are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schemas import FEED_SCHEMA, LANDING_SCHEMA, SOURCE_TABLES

HEADER = ",".join([*LANDING_SCHEMA.names, "location"])

_DEFAULT_VALUES = {
    "crime_date": "2020-03-04 12:00",
    "block": "001XX N MAIN ST",
    "iucr": "0820",
    "primary_type": "THEFT",
    "description": "PETTY",
    "location_description": "STREET",
    "arrest": False,
    "domestic": False,
    "beat": "0111",
    "district": "001",
    "ward": 42,
    "community_area": 32,
    "fbi_code": "06",
    "x_coordinate": 1000,
    "y_coordinate": 2000,
    "year": 2020,
    "updated_on": "2020-04-01 00:00",
    "latitude": Decimal("41.500000"),
    "longitude": Decimal("-87.500000"),
}
_TIMESTAMP_COLUMNS = ("crime_date", "updated_on", "sent_at")


def record(record_id: int, **values) -> dict:
    """Build a landing row from the defaults, overridden by ``values``. Timestamps may be ISO 8601 strings."""
    row = {"id": record_id, "case_number": f"C{record_id}", **_DEFAULT_VALUES, **values}
    return row | {
        name: datetime.fromisoformat(row[name])
        for name in _TIMESTAMP_COLUMNS
        if isinstance(row.get(name), str)
    }


def make_feed_row(update_id: int, record_id: int, **values) -> dict:
    """Build a change feed row that, unless overridden, is newer than the default landing row."""
    return record(
        record_id,
        **{
            "update_id": update_id,
            "sent_at": "2020-05-02",
            "updated_on": "2020-05-01",
            **values,
        },
    )


def csv_line(row: Mapping, **texts: str) -> str:
    """Serialize a landing row as a CSV export line, overriding fields with the raw strings in ``texts``."""

    def format_value(value) -> str:
        if isinstance(value, datetime):
            return value.strftime("%m/%d/%Y %I:%M:%S %p")
        return "" if value is None else str(value)

    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        [
            *(
                texts.get(name, format_value(row[name]))
                for name in LANDING_SCHEMA.names
            ),
            "(1, 2)",
        ]
    )
    return buffer.getvalue().removesuffix("\r\n")


def write_export(path: Path, lines: Iterable[str | int], header: str = HEADER) -> str:
    """Write a CSV file, expanding each integer in ``lines`` to the default record with that ID."""
    csv_lines = [
        csv_line(record(line)) if isinstance(line, int) else line for line in lines
    ]
    path.write_bytes("".join(f"{text}\n" for text in [header, *csv_lines]).encode())
    return str(path)


def arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema. Missing values become null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"id bigint, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        arrow_table([dict(zip(schema.names, row)) for row in rows], schema), schema
    )


def landing(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a landing DataFrame from rows built by ``record``."""
    return spark.createDataFrame(arrow_table(rows, LANDING_SCHEMA), LANDING_SCHEMA)


def feed(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a change feed DataFrame from rows built by ``make_feed_row``."""
    return spark.createDataFrame(arrow_table(rows, FEED_SCHEMA), FEED_SCHEMA)


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)
