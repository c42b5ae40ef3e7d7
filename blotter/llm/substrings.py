"""Substring deduplication, with a count-min sketch prefilter that skips exact comparison for most word windows.

The first pass builds a sketch of each block's windows and merges the sketches. The second groups windows by a 128-bit
fingerprint, but only those with an estimated count above one. The sketch never undercounts, so no duplicate is missed.

Each window is represented in the sketch by its anchor (minimizer): the half-width sub-window with the lowest hash.
Adjacent windows usually share an anchor, which is counted once for all of them, making the sketches about six times
smaller. A window that occurs twice always has an anchor that occurs twice, so there are still no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from blotter.llm.arrays import (
    offsets_from_lengths,
    count_true,
    window_coverage_mask,
    from_binary,
    from_varints,
    group_offsets,
    is_group_start,
    to_binary,
    to_varints,
    find_true_runs,
)
from blotter.llm.blocks import BLOCK_BYTES, Blocks
from blotter.llm.countmin import (
    PARTITION_SKETCH_SCHEMA,
    SHARD_WIDTH,
    CountMinSketch,
    merge_sketches,
)
from blotter.llm.frames import PassthroughColumns
from blotter.llm.text import Words

_FINGERPRINT_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
# Candidate windows, one row per block and shard. ``starts`` holds word offsets within the document; ``places`` and
# ``late`` (confirmed duplicates) hold word offsets within the block.
_CANDIDATE_SCHEMA = "shard long, block long, fingerprints binary, doc_ids binary, starts binary, places binary, late binary"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start long, length long>>"
)


def deduplicate_substrings(
    docs: DataFrame,
    width: int = 20,
    depth: int = 2,
    shard_width: int = SHARD_WIDTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``width`` words that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by word offset, and are all compared on the original input. Each removed
    word is dropped with its trailing whitespace; other formatting is preserved. Returns every row, adding ``n_words``
    (before removal), ``n_removed`` and ``removed`` (the removed spans, measured in words). These overwrite columns with
    the same names. The sketch has ``depth`` rows, and ``shard_width`` columns per ``block_bytes`` of text; none of
    these three parameters affects the result.

    A null text stays null and has no words. A null ``doc_id`` sorts last. Duplicate rows tie in the ordering, so they
    get the same result. Empty input produces empty output. Memory usage scales with the larger of ``block_bytes`` and
    the longest text.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    blocks = Blocks.deal(passthrough.rows, block_bytes)
    sketch = CountMinSketch(blocks.count, depth, shard_width)
    counts_df = merge_sketches(
        blocks.apply(partial(_sketch_anchors, sketch, width), PARTITION_SKETCH_SCHEMA)
    )
    candidates_df = blocks.apply_with(
        counts_df, partial(_find_candidate_windows, sketch, width), _CANDIDATE_SCHEMA
    )
    duplicates_df = candidates_df.groupBy("shard").applyInArrow(
        _find_shard_duplicates, "block long, late binary"
    )
    schema = StructType(
        [*passthrough.rows.schema, *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
    )
    return passthrough.restore(
        blocks.apply_with(
            duplicates_df, partial(_remove_duplicate_spans, width), schema
        ),
        "n_words",
        "n_removed",
        "removed",
    )


def _compute_anchors(
    words: Words, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each anchor occurrence and, for each given window, the index of its anchor."""
    anchor_width = (width + 1) // 2
    positions = np.arange(max(len(words.starts) - anchor_width + 1, 0))
    hashes = words.hashes(positions, anchor_width)
    # Pack the position into the low 32 bits so that the sliding minimum also yields the argmin.
    sliding_min = hashes >> np.uint64(32) << np.uint64(32) | positions.view(np.uint64)
    span, target_span = 1, width - anchor_width + 1
    while span < target_span:
        step = min(span, target_span - span)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        span = span + step
    anchor_positions = sliding_min[window_starts].astype(np.uint32)
    is_new_anchor = is_group_start(anchor_positions)
    return hashes[anchor_positions[is_new_anchor]], np.cumsum(is_new_anchor) - 1


def _sketch_anchors(
    sketch: CountMinSketch, width: int, block: int, rows: pa.Table
) -> pa.Table:
    words = Words.of(rows["text"])
    anchors, _ = _compute_anchors(words, words.windows(width)[1], width)
    return sketch.partition_sketch(block, anchors)


def _find_candidate_windows(
    sketch: CountMinSketch, width: int, block: int, rows: pa.Table, counts: pa.Table
) -> pa.Table:
    """Return candidate duplicate windows by shard. For duplicates confirmed within the block, emit only the position."""
    words = Words.of(rows["text"])
    text_indices, positions = words.windows(width)
    anchors, anchor_indices = _compute_anchors(words, positions, width)
    is_candidate = (sketch.estimates(anchors, counts) > 1)[anchor_indices]
    text_indices = text_indices[is_candidate]
    positions = positions[is_candidate]

    fingerprints = np.empty(len(positions), _FINGERPRINT_DTYPE)
    fingerprints["high"], fingerprints["low"] = words.hashes(
        positions, width, 1
    ), words.hashes(positions, width, 2)
    doc_ids = (
        rows["doc_id"]
        .cast(pa.int64())
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()[text_indices]
    )
    starts = positions - words.bounds[text_indices]
    is_duplicate = _is_duplicate_window(fingerprints, doc_ids, starts)

    shards = (fingerprints["low"] % np.uint64(sketch.shards)).view(np.int64)
    order = np.argsort(shards, kind="stable")
    shard_offsets = group_offsets(shards[order])
    duplicates = order[is_duplicate[order]]
    unresolved = order[~is_duplicate[order]]
    duplicate_offsets = offsets_from_lengths(
        count_true(is_duplicate[order], shard_offsets)
    )
    unresolved_offsets = shard_offsets - duplicate_offsets
    return pa.table(
        {
            "shard": shards[order[shard_offsets[:-1]]],
            "block": np.full(len(shard_offsets) - 1, block),
            "fingerprints": to_binary(fingerprints[unresolved], unresolved_offsets),
            "doc_ids": to_binary(doc_ids[unresolved], unresolved_offsets),
            "starts": to_varints(starts[unresolved], unresolved_offsets),
            "places": to_varints(positions[unresolved], unresolved_offsets),
            "late": to_varints(positions[duplicates], duplicate_offsets),
        }
    )


def _is_duplicate_window(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that have the same fingerprint as an earlier window."""
    group_ids = (
        to_binary(fingerprints, np.arange(len(fingerprints) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_first = np.ones(len(group_ids), bool)
    for sort_key in (doc_ids, starts):
        group_min = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_first], sort_key[is_first])
        is_first &= sort_key == group_min[group_ids]
    return ~is_first


def _find_shard_duplicates(suspects: pa.Table) -> pa.Table:
    fingerprints, offsets = from_binary(suspects["fingerprints"], _FINGERPRINT_DTYPE)
    doc_ids, _ = from_binary(suspects["doc_ids"], np.int64)
    is_duplicate = _is_duplicate_window(
        fingerprints, doc_ids, from_varints(suspects["starts"])[0]
    )
    positions, _ = from_varints(suspects["places"])
    cross_block_duplicates = to_varints(
        positions[is_duplicate], offsets_from_lengths(count_true(is_duplicate, offsets))
    )
    all_duplicates = pc.binary_join_element_wise(
        suspects["late"].cast(pa.binary()), cross_block_duplicates, b""
    )
    return pa.table({"block": suspects["block"], "late": all_duplicates})


def _remove_duplicate_spans(
    width: int, block: int, rows: pa.Table, late: pa.Table
) -> pa.Table:
    words = Words.of(rows["text"])
    is_removed = window_coverage_mask(
        from_varints(late["late"])[0], width, len(words.starts)
    )
    span_starts, span_ends = find_true_runs(is_removed, words.bounds)
    span_offsets = np.searchsorted(span_starts, words.bounds)
    text_indices = np.repeat(np.arange(len(rows)), np.diff(span_offsets))

    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.byte_bounds[text_indices + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cleaned_texts = to_binary(
        retained_bytes,
        words.byte_bounds - offsets_from_lengths(byte_ends - byte_starts)[span_offsets],
    ).view(pa.string())
    cleaned_texts = pc.if_else(rows["text"].is_valid(), cleaned_texts, None)

    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[text_indices], span_ends - span_starts],
        ["start", "length"],
    )
    return (
        rows.set_column(rows.schema.get_field_index("text"), "text", cleaned_texts)
        .drop_columns("block")
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(count_true(is_removed, words.bounds)))
        .append_column(
            "removed", pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        )
    )
