"""Synthetic corpus builders and pure-Python reference versions of the shared text helpers."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.definitions import build_definition_sql
from tests.support.compare import assert_same_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Synthetic texts covering null, blank, non-ASCII, very long and repetitive input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ÉCOLE école İ ß \U0001f600 a\u00a0b c\u2003d e\x1cf g\x85h nul\x00nul",
    "x" * 70_000,
    "ha " * 3_000,
    "\n\n a \r\nb\n",
]
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "block",
    "group",
    "key",
    "keys",
    "point",
    "rank",
    "row",
    "stratum",
    "found",
    "count",
    "_carried_0",
    "a.b`c",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "aeioubdklmnprst"
) -> str:
    """Generate random words grouped into sentences and lines."""
    parts, starts_sentence = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(alphabet, k=rng.randint(2, 10)))
        parts.append(word.capitalize() if starts_sentence else word)
        starts_sentence = rng.random() < 0.1
        parts.append(rng.choice([". ", ". ", ".\n"]) if starts_sentence else " ")
    return "".join(parts).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    parts = words(text)
    for index in rng.sample(range(len(parts)), num_edits):
        parts[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(parts)


def arrow_documents(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples; lang and source are optional."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(arrow_documents(rows)).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]],
    )


def assert_conflicting_columns_preserved(result: DataFrame | pa.Table) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(
        table[name].unique().to_pylist() == [name] for name in CONFLICTING_COLUMNS
    )


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_query_matches_reference(
    spark: SparkSession, query, data_dir: str, table_name: str
) -> None:
    """Assert that the query returns the same rows as the reference SQL of the same name, run in DuckDB."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        assert_same_rows(
            query(spark, data_dir),
            connection.sql(build_definition_sql(query.__name__)).to_arrow_table(),
        )
