"""Queries that run each corpus operator on its full input table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.jaccard import near_duplicate_groups
from blotter.llm.language import identify_language, train_language_model
from blotter.llm.lines import deduplicate_lines
from blotter.llm.mixing import plan_mix
from blotter.llm.neighbours import nearest_neighbours
from blotter.llm.packing import pack_by_hilbert_order, tokenizer_path
from blotter.llm.quality import evaluate_quality
from blotter.llm.substrings import deduplicate_substrings
from blotter.llm.toxicity import score_toxicity, train_toxicity_model
from blotter.llm.warc import archive_pages, read_pages
from blotter.sources.scratch import create_scratch_dir
from blotter.sources.tables import source_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it fails a base rule, and whether it passes the quality filter."""
    evaluated_df = evaluate_quality(
        _read(spark, data_dir, "documents", "doc_id", "text", "lang", "source")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    plan_df = plan_mix(
        _read(spark, data_dir, "documents", "doc_id", "text", "source"), SOURCE_WEIGHTS
    )
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with one third of the documents held out from training."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text").withColumn(
        "held_out", _is_in_fold(1, folds=3)
    )
    model = train_toxicity_model(
        docs.where("NOT held_out"), _read(spark, data_dir, "labels", "doc_id", "toxic")
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using context trees, with one quarter held out from training."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _is_in_fold(2, folds=4)
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    chunks_df = pack_by_hilbert_order(
        _read(spark, data_dir, "documents", "doc_id", "text"),
        tokenizer_path(TOKENIZER),
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a hash of the remaining words."""
    deduplicated_df = deduplicate_substrings(
        _read(spark, data_dir, "documents", "doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(_read(spark, data_dir, "documents", "doc_id", "text"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose ID is a multiple of 20."""
    vectors = _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = create_scratch_dir(spark)
    archive_pages(
        _read(spark, data_dir, "pages", "page_id", "url", "html"), archive_dir
    )
    pages = read_pages(
        spark,
        archive_dir,
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's dropped count and a hash of the remaining text."""
    deduplicated_df = deduplicate_lines(
        _read(spark, data_dir, "documents", "doc_id", "text")
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, table)).select(*columns)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold, or false if it is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)
