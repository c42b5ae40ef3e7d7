"""An exact Jaccard similarity self-join on word shingles, as a blocked sparse product of the document-shingle matrix.

Each cell of the product is the overlap of two documents. Size-based bounds prune most cells without computing them:

- A shingle that occurs in only one document adds to no overlap, so its column is dropped, as is any row left with
  too few columns.
- Prefix filtering: with columns ordered rarest first, two similar rows share a column in their prefixes, whose
  lengths depend on the row sizes. The number of entries after that column bounds the size of any possible match.
- Identical rows are deduplicated first. The rest are partitioned into size-bounded blocks, co-locating similar rows.
  A row is sent to a tile (a pair of blocks) only if one of its prefix columns has a candidate match there.

A document's shingle set holds its distinct shingles of ``width`` words with A-Z lower-cased, or its whole word
sequence if that is shorter. Shingles are compared by 64-bit hash and whole sets by 128-bit hash. A text that is null
or has no words has an empty set and matches nothing. A row with a null ``doc_id`` also matches nothing. Rows that
share a ``doc_id`` are compared individually but represent one document. Empty input produces empty output.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numeric import integer_divide
from blotter.llm.arrays import (
    offsets_from_lengths,
    count_true,
    from_binary,
    members,
    is_group_start,
)
from blotter.llm.blocks import BLOCK_BYTES, Blocks
from blotter.llm.countmin import PARTITION_SKETCH_SCHEMA, CountMinSketch, merge_sketches
from blotter.llm.frames import PassthroughColumns
from blotter.llm.overlaps import label_connected_components, overlap_counts
from blotter.llm.text import Words
from blotter.operators.components import find_connected_components
from blotter.operators.lookup import Lookup
from blotter.sources.scratch import spill, spill_with_metrics

BLOCK_ENTRIES = 1 << 19
# Fixed per-row overhead added to a row's entry count, which limits a block to about a thousand rows.
_ROW_ENTRIES = 512
_FINGERPRINT_BYTES = 16
_MATRIX_ROW_SCHEMA = "row long, doc_id long, size long, fingerprint binary, locality long, prefix array<long>, entries binary"


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents share an edge if their Jaccard similarity is at least ``threshold``. The cost is linear in the size
    of a near-duplicate group: the first pass compares each row with its own block and with the shortest row of each
    prefix column, and the second compares only rows that share such a column but are not yet connected. Each tile
    returns a spanning forest rather than all pairs. See the module docstring for nulls, empty texts and duplicate ids.
    """
    matrix = _Matrix.of(docs, width, threshold, block_entries)
    sizes = matrix.rows.select(
        F.col("doc_id").alias("node"), F.col("size").alias("n_shingles")
    )
    labelled = matrix.components().join(sizes, ["node"], skewed=False)
    return labelled.selectExpr(
        "node AS doc_id", "n_shingles", "coalesce(root, node) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by the lowest text. All rows with a null ``doc_id``
    are kept.
    """
    groups = near_duplicate_groups(docs, width, threshold).where("doc_id IS NOT NULL")
    root_counts = groups.groupBy("doc_id").agg(
        F.count_if(F.col("doc_id") == F.col("component_id")).alias("leading")
    )
    dup_ids, metrics = spill_with_metrics(
        root_counts.where("leading <> 1"), ids=F.count("*"), repeats=F.sum("leading")
    )
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    deduplicated = Lookup(dup_ids, metrics["ids"]).join(
        passthrough.rows, ["doc_id"], "left_anti", skewed=False
    )
    if metrics["repeats"]:
        tied_rows = Lookup(dup_ids.where("leading > 1"), metrics["ids"]).join(
            passthrough.rows, ["doc_id"], "left_semi"
        )
        first_rows = tied_rows.groupBy("doc_id").agg(
            F.min_by(F.struct("*"), F.struct("text")).alias("first")
        )
        deduplicated = deduplicated.unionByName(first_rows.select("first.*"))
    return passthrough.restore(deduplicated)


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents whose set is an exact duplicate.

    The first DataFrame has ``doc_id`` and ``other_id``, each the smallest id with its set, plus their ``overlap`` and
    ``similarity``. The second maps the ``doc_id`` of every other document with the same set to its ``representative``.
    """
    matrix = _Matrix.of(docs, width, threshold, block_entries)
    assignments = matrix.own_blocks().union(
        _assign_candidate_tiles(matrix.crossing, matrix.crossing)
    )
    schema = "doc_id long, other_id long, overlap long, similarity double"
    return matrix.multiply(assignments, _tile_pairs, schema), matrix.copies


@dataclass(frozen=True)
class _Matrix:
    """The document-shingle incidence matrix, backed by materialized tables."""

    threshold: Fraction
    rows: DataFrame
    copies: DataFrame
    # The block assignment of each distinct candidate row, and the prefix entries whose column spans multiple blocks.
    blocked: DataFrame
    crossing: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, threshold: float, block_entries: int
    ) -> "_Matrix":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        blocks = Blocks.deal(
            docs.select(F.col("doc_id").cast("long"), "text"), BLOCK_BYTES
        )
        sketch = CountMinSketch(blocks.count, depth=1)
        counts = merge_sketches(
            blocks.apply(
                partial(_sketch_shingles, sketch, width), PARTITION_SKETCH_SCHEMA
            )
        )
        rows = spill(
            blocks.apply_with(
                counts,
                partial(_build_matrix_rows, sketch, width, ratio),
                _MATRIX_ROW_SCHEMA,
            )
        )

        candidates = rows.where("fingerprint IS NOT NULL")
        first_row = F.min(F.struct("doc_id", "row", "size", "locality")).alias("first")
        weight = F.col("size") + _ROW_ENTRIES
        distinct = (
            candidates.groupBy("fingerprint")
            .agg(first_row)
            .select("fingerprint", "first.*")
        )
        distinct, metrics = spill_with_metrics(
            distinct, rows=F.count("*"), weight=F.zeroifnull(F.sum(weight))
        )
        representatives = distinct.selectExpr("fingerprint", "doc_id AS representative")
        representatives = Lookup(
            representatives, metrics["rows"], _FINGERPRINT_BYTES * metrics["rows"]
        )
        duplicates = representatives.join(
            candidates.select("fingerprint", "doc_id"), ["fingerprint"], "inner"
        )

        # Bucket rows by their minimum shingle hash, and split oversized buckets into several blocks.
        num_buckets = math.ceil(2 * metrics["weight"] / block_entries) + 1
        bucketed = distinct.withColumn("bucket", F.pmod("locality", F.lit(num_buckets)))
        splits = bucketed.groupBy("bucket").agg(
            F.ceil(F.sum(weight) / block_entries).alias("parts")
        )
        block = F.col("bucket") + num_buckets * F.pmod(
            F.xxhash64("fingerprint"), "parts"
        )
        blocked = (
            Lookup(splits, num_buckets)
            .join(bucketed, ["bucket"], "inner")
            .select("row", block.alias("block"))
        )
        blocked = Lookup(spill(blocked), metrics["rows"])
        prefixes = blocked.join(
            rows.select("row", "doc_id", "size", "prefix"),
            ["row"],
            "inner",
            skewed=False,
        )
        duplicates = duplicates.where("doc_id <> representative").drop("fingerprint")
        return cls(
            ratio,
            rows,
            duplicates,
            blocked.table,
            _cross_block_prefix_entries(prefixes, ratio),
        )

    def own_blocks(self) -> DataFrame:
        """Assign each row to the diagonal tile that pairs its block with itself."""
        return self.blocked.selectExpr("row", "block", "block AS other")

    def multiply(self, assignments: DataFrame, func, schema: str) -> DataFrame:
        """Shuffle each ``row`` to its assigned (``block``, ``other``) tile and apply ``func`` to each tile."""
        entries = self.rows.where("fingerprint IS NOT NULL").select(
            "row", "doc_id", "size", "entries"
        )
        assigned_rows = Lookup.write(assignments.distinct()).join(
            entries, ["row"], "inner", skewed=False
        )
        tiles = assigned_rows.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        threshold = self.threshold
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: func(tile, threshold), schema
        )

    def components(self) -> Lookup:
        """Map each connected document (``node``) to the smallest id in its component (``root``), omitting the roots."""
        pair = "struct(row, block, pivot_block AS other), struct(pivot AS row, pivot_block AS block, block AS other)"
        pivot_assignments = self.crossing.where("block <> pivot_block").selectExpr(
            f"inline(array({pair}))"
        )
        edges = self.multiply(
            self.own_blocks().union(pivot_assignments),
            _tile_components,
            "node long, root long",
        )
        first_pass = find_connected_components(edges.union(self.copies))

        labelled = first_pass.join(
            self.crossing.withColumnRenamed("doc_id", "node"), ["node"], skewed=False
        )
        labelled = labelled.withColumn("root", F.coalesce("root", "node"))
        multi_component_shingles = Lookup.write(
            labelled.groupBy("shingle", "root")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct("count", "root"))["root"].alias("largest"),
                F.count("*").alias("components"),
            )
            .where("components > 1")
        )
        if not multi_component_shingles.rows:
            return first_pass
        unresolved = spill(
            multi_component_shingles.join(labelled, ["shingle"], "inner")
        )
        minority = unresolved.where("root <> largest")
        assignments = _assign_candidate_tiles(unresolved, minority).union(
            _assign_candidate_tiles(minority, unresolved)
        )
        return find_connected_components(
            self.multiply(assignments, _tile_components, "node long, root long").union(
                first_pass.table
            )
        )


def _cross_block_prefix_entries(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix entry that may match in another block, with the column's shortest row as ``pivot``.

    A match requires an overlap of t / (1 + t) times the sum of the two sizes. If this is the first column that two
    rows share, only the entries from it onward can overlap. That gives ``reach``, the maximum size of the other row.
    """
    numerator, denominator = threshold.as_integer_ratio()
    entries = prefixes.select(
        "row",
        "doc_id",
        "block",
        "size",
        F.posexplode("prefix").alias("place", "shingle"),
    )
    remaining = integer_divide(
        F.col("size") * numerator + denominator - 1, denominator
    ) + F.col("place")
    entries = entries.withColumn(
        "reach",
        integer_divide(remaining * (numerator + denominator), numerator)
        - F.col("size"),
    )
    shortest_row = F.expr(
        "min(struct(size AS least, row AS pivot, block AS pivot_block)) AS shortest"
    )
    shingle_stats = (
        entries.groupBy("shingle")
        .agg(
            shortest_row,
            F.max("reach").alias("most"),
            (F.min("block") < F.max("block")).alias("crosses"),
        )
        .where("crosses AND shortest.least <= most")
        .select("shingle", "most", "shortest.*")
    )
    candidates = (
        Lookup.write(shingle_stats)
        .join(entries, ["shingle"], "inner")
        .where("least <= reach AND size <= most")
    )
    return spill(candidates.drop("place", "least", "most"))


def _assign_candidate_tiles(entries: DataFrame, other_entries: DataFrame) -> DataFrame:
    """Assign each row of ``entries`` to a tile with every other block where ``other_entries`` has a candidate match."""
    size_bounds = other_entries.groupBy("shingle", F.col("block").alias("other"))
    size_bounds = size_bounds.agg(
        F.min("size").alias("least"), F.max("reach").alias("most")
    )
    joined = Lookup.write(size_bounds).join(entries, ["shingle"], "inner")
    return joined.where("block <> other AND least <= reach AND size <= most").select(
        "row", "block", "other"
    )


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and row offsets."""
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    doc_indices, positions = members(counts)
    shingles = words.hashes(
        words.bounds[doc_indices] + positions,
        np.minimum(words.counts, width)[doc_indices],
    )
    for doc_shingles in np.split(shingles, offsets_from_lengths(counts)[1:-1]):
        doc_shingles.sort()
    is_first = is_group_start(doc_indices, shingles)
    return shingles[is_first], offsets_from_lengths(
        count_true(is_first, offsets_from_lengths(counts))
    )


def _sketch_shingles(
    sketch: CountMinSketch, width: int, block: int, docs: pa.Table
) -> pa.Table:
    return sketch.partition_sketch(block, _hash_shingles(docs["text"], width)[0])


def _build_matrix_rows(
    sketch: CountMinSketch,
    width: int,
    threshold: Fraction,
    block: int,
    docs: pa.Table,
    counts: pa.Table,
):
    """Return each document's set size and, if it can match, its shared shingles and prefix (most frequent first).

    The sketch may overestimate counts, which only weakens pruning: every block sees the same estimates, so the column
    order stays consistent.
    """
    shingles, offsets = _hash_shingles(docs["text"], width)
    doc_freqs = sketch.estimates(shingles, counts)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    slack = count_true(doc_freqs > 1, offsets) - min_overlap
    fingerprints, locality_keys, prefixes, entries = (
        [None] * len(docs) for _ in range(4)
    )
    for i in np.flatnonzero(
        (slack >= 0) & (sizes > 0) & docs["doc_id"].is_valid().to_numpy()
    ):
        hashes = shingles[offsets[i] : offsets[i + 1]].view(np.int64)
        freqs = doc_freqs[offsets[i] : offsets[i + 1]]
        shared = hashes[freqs > 1]
        fingerprints[i], locality_keys[i], entries[i] = (
            xxhash.xxh3_128_digest(hashes),
            shared[0],
            shared.tobytes(),
        )
        prefixes[i] = shared[
            np.argsort(freqs[freqs > 1], kind="stable")[slack[i] :: -1]
        ]
    return pa.table(
        {
            "row": np.arange(len(docs)) * sketch.shards + block,
            "doc_id": docs["doc_id"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "locality": pa.array(locality_keys, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "entries": pa.array(entries, pa.binary()),
        }
    )


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap of each unique pair in a tile that meets the similarity threshold."""
    blocks = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    overlaps = overlap_counts(*from_binary(tile["entries"], np.int64), left, right)
    numerator, denominator = threshold.as_integer_ratio()
    is_match = overlaps * (numerator + denominator) >= numerator * np.add.outer(
        sizes[left], sizes[right]
    )
    left_indices, right_indices = np.nonzero(
        np.triu(is_match, 1) if low == high else is_match
    )
    return (
        left[left_indices],
        right[right_indices],
        overlaps[left_indices, right_indices],
    )


def _tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    src, dst, _ = _find_tile_edges(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    roots = ids[label_connected_components(src, dst, len(tile))]
    return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})


def _tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    src, dst, overlaps = _find_tile_edges(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "doc_id": np.minimum(ids[src], ids[dst]),
            "other_id": np.maximum(ids[src], ids[dst]),
            "overlap": overlaps,
            "similarity": overlaps / (sizes[src] + sizes[dst] - overlaps),
        }
    )
