"""Pipeline from raw documents to training sequences: filter, deduplicate lines and documents, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last returns the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.jaccard import drop_near_duplicates
from blotter.llm.lines import drop_duplicate_lines
from blotter.llm.mixing import mix_sources
from blotter.llm.packing import pack_by_hilbert_order, tokenizer_path
from blotter.llm.quality import drop_low_quality
from blotter.llm.queries import EOS_TOKEN_ID, SOURCE_WEIGHTS, TOKENIZER
from blotter.sources.scratch import spill
from blotter.sources.tables import source_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in an earlier document and recompute ``n_chars``. Documents left empty are kept."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Documents without words form singleton clusters."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its ID, so that every source meets its target word share."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per segment with its token IDs."""
    return pack_by_hilbert_order(
        docs, tokenizer_path(TOKENIZER), EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
