"""Readers for the source tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

import json
import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schemas import SOURCE_TABLES
from blotter.sources.files import HadoopFileSystem


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table by name, with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(source_path(data_dir, name))


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all tables in a data directory with inferred schemas, keyed by table name."""
    paths = HadoopFileSystem(spark, data_dir).matching(source_path(data_dir, "*"))
    return {
        posixpath.basename(path).removesuffix(".parquet"): spark.read.parquet(path)
        for path in paths
    }


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, that can be evaluated without Python workers.

    ``schema`` is a DDL string with simple types only, like ``"model string, row_count bigint"``.
    """
    column_names = [column.split()[0] for column in schema.split(",")]
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
