"""Pack tokenised documents into training sequences in Hilbert curve order.

Documents are range-sorted by a Hilbert key computed from their words, so adjacent documents in a sequence tend to be
similar. Their tokens are concatenated into one stream and split every ``capacity`` tokens, so only the last sequence
needs padding. The text is read once, and the sort shuffles only each document's key and token count.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import integer_divide
from blotter.llm.arrays import from_binary
from blotter.llm.hilbert import compute_hilbert_keys
from blotter.llm.text import iter_slices
from blotter.llm.tokens import TOKEN_DTYPE, Encoder
from blotter.operators.counting import with_prefix_sums
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill_with_metrics

_ENCODED_SCHEMA = (
    "doc_id long, digest long, curve_key long, doc_tokens long, ids binary"
)


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_by_hilbert_order(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per segment (the part of a document within one sequence).

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver. Each document is encoded as its token IDs followed
    by ``end_id``. The output columns are ``doc_id``, ``curve_key``, ``doc_tokens``, ``start`` (token offset within the
    document), ``length``, ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian unsigned 32-bit
    integers). Other input columns are ignored.

    Ties on the key are broken by ``doc_id`` (nulls first) and then by a hash of the text, so the result is independent
    of partitioning and large groups of duplicates spread across range partitions. Null or empty text is encoded as
    just ``end_id``. Long documents span multiple sequences. Duplicate rows are packed separately. Empty input gives
    empty output.
    """
    encoder = Encoder(Path(tokenizer).read_text(encoding="utf-8"), end_id)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    encoded = texts.mapInArrow(
        lambda batches: _encode_documents(batches, encoder, dimensions), _ENCODED_SCHEMA
    )
    # Row IDs distinguish duplicate rows. Materialising them keeps them stable across downstream reads.
    encoded, metrics = spill_with_metrics(
        encoded.withColumn("row", F.monotonically_increasing_id()), rows=F.count("*")
    )

    sort_keys = ["curve_key", "doc_id", "digest", "row"]
    positions = with_prefix_sums(
        encoded.drop("ids"), [], sort_keys, position=F.col("doc_tokens")
    ).select("row", "position")
    return _split_at_sequence_boundaries(
        Lookup(positions, metrics["rows"]).join(
            encoded, ["row"], "inner", skewed=False
        ),
        capacity,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate segments into one row per sequence.

    Returns ``sequence_id``, the unpadded ``length``, the segments' ``doc_ids`` and ``offsets``, and ``ids``. The token
    IDs are padded to ``capacity`` unless ``length`` is a power of two.
    """
    sorted_segments = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_segments.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    pad_token = F.lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(ids, padded_bytes.cast("int"), pad_token).alias("ids"),
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Compute each document's token IDs and Hilbert key."""
    for batch in batches:
        for ids in encoder.encode(batch["text"]):
            docs, batch = batch[: len(ids)], batch[len(ids) :]
            keys = [
                compute_hilbert_keys(docs["text"][chunk], dimensions)
                for chunk in iter_slices(docs["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "digest": docs["digest"],
                    "curve_key": pa.concat_arrays(keys),
                    "doc_tokens": np.diff(from_binary(ids, TOKEN_DTYPE)[1]),
                    "ids": ids,
                }
            )


def _split_at_sequence_boundaries(docs: DataFrame, capacity: int) -> DataFrame:
    """Split each document at sequence boundaries, based on its ``position`` in the global token stream."""
    doc_start = F.col("position")
    doc_end = doc_start + F.col("doc_tokens")

    def build_segment(ids: Column, seq_id: Column) -> Column:
        segment_start = F.greatest(seq_id * capacity, doc_start)
        start = segment_start - doc_start
        length = F.least((seq_id + 1) * capacity, doc_end) - segment_start
        tokens = ids.substr(
            (start * TOKEN_DTYPE.itemsize + 1).cast("int"),
            (length * TOKEN_DTYPE.itemsize).cast("int"),
        )
        fields = {
            "start": start,
            "length": length,
            "sequence_id": seq_id,
            "offset": segment_start % capacity,
            "ids": tokens,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    seq_ids = F.sequence(
        integer_divide(doc_start, capacity), integer_divide(doc_end - 1, capacity)
    )
    # Bind the token IDs to a lambda variable so they are read from the row once rather than once per segment.
    segments = F.transform(
        F.array("ids"),
        lambda ids: F.transform(seq_ids, lambda seq_id: build_segment(ids, seq_id)),
    )
    return docs.select("doc_id", "curve_key", "doc_tokens", F.inline(segments[0]))
