"""Exact top-k inner product search, implemented as a block matrix join over int8-quantised vectors.

Each pair of a query block and a candidate block forms one tile. The product of their int8 codes, together with a bound
on the quantisation error, prunes most pairs. The rest are rescored in double precision, and each query's per-tile
top-k lists are combined with a heap merge. The error bound is conservative, so no neighbour is missed.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.arrays import offsets_from_lengths, members
from blotter.sources.scratch import spill_with_metrics

BLOCK_VALUES = 1 << 21
# Number of score matrix cells, or vector components of unpruned pairs, held in memory at once.
_CHUNK_VALUES = 1 << 20
# Allowance for double-precision rounding error, relative to the vector norm.
_ROUNDING_TOLERANCE = 1e-9
_TOP_K_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Candidates with the same ID as the query
    are excluded, and ties are broken by the smaller ID. Each block holds about ``block_values`` vector components.

    Rows are skipped if the ID is null, or the vector is null, empty, all zeros or has a null or non-finite component.
    Duplicate IDs are deduplicated by keeping the lexicographically greatest vector. Vectors of different dimensions
    are never compared. A query with no candidates produces no rows.
    """
    queries, query_values = _materialize_valid_vectors(queries)
    candidates, candidate_values = _materialize_valid_vectors(candidates)
    query_blocks = max(math.ceil(query_values / block_values), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        math.ceil(candidate_values / block_values),
        math.ceil(parallelism / query_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        tile_cols = {
            "length": F.size("embedding"),
            block_col: F.pmod(F.hash("vec_id"), F.lit(num_blocks)),
            other_block_col: F.explode(
                F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
            ),
        }
        return df.withColumns(tile_cols).groupBy(
            "length", "query_block", "candidate_block"
        )

    top_k = (
        group_by_tile(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            )
        )
        .applyInArrow(
            lambda query_rows, candidate_rows: _search_tile(
                query_rows, candidate_rows, k
            ),
            _TOP_K_SCHEMA,
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_top_k(batches, k), _TOP_K_SCHEMA)
    )
    exploded = top_k.select(
        "query_id",
        F.posexplode(F.arrays_zip("vec_ids", "scores")).alias("place", "found"),
    )
    return exploded.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "found.vec_ids AS vec_id",
        "found.scores AS score",
    )


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the valid, deduplicated vectors and return them with their total number of components."""
    valid = df.where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('infinity'))"
    )
    vectors = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    vectors, metrics = spill_with_metrics(
        vectors, values=F.zeroifnull(F.sum(F.size("embedding")))
    )
    return vectors, metrics["values"]


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as ``scales * codes``, with bounds on the norms of the approximation and the residual."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise each vector by scaling its largest absolute component to 127 and rounding to integers."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(codes, axis=1)
        errors = np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norms
        # NumPy matrix multiplication is only fast for floats. In float32, sums of int8 products are exact to 2 ** 24.
        exact_dtype = np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else np.float64
        scales = max_abs / 127
        return cls(codes.astype(exact_dtype), scales, norms * scales, errors * scales)

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of every pair of original vectors."""
        estimate = (self.codes @ other.codes.T) * np.outer(self.scales, other.scales)
        error = np.outer(self.lengths, other.errors) + np.outer(
            self.errors, other.lengths + other.errors
        )
        return estimate - error, estimate + error


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["embedding"])
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(table), -1)
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _TOP_K_ARROW_SCHEMA.empty_table()
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(candidates)
    quantised = Quantised.of(vectors)
    chunk_size = max(_CHUNK_VALUES // len(ids), 1)
    kth = max(len(ids) - k, 0)
    results = []
    for start in range(0, len(queries), chunk_size):
        chunk = queries.slice(start, chunk_size)
        query_vectors = _to_embedding_matrix(chunk)
        not_self = chunk["vec_id"].to_numpy()[:, None] != ids
        lower, upper = Quantised.of(query_vectors).product_bounds(quantised)
        threshold = np.partition(np.where(not_self, lower, -np.inf), kth, axis=1)[
            :, [kth]
        ]
        query_idx, candidate_idx = np.nonzero(not_self & ~(upper < threshold))

        scores = _inner_products(query_vectors, query_idx, vectors, candidate_idx)
        candidate_counts = np.bincount(query_idx, minlength=len(chunk))
        top_k = np.lexsort((ids[candidate_idx], -scores, query_idx))[
            members(candidate_counts)[1] < k
        ]
        offsets = offsets_from_lengths(np.minimum(candidate_counts, k)).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids[candidate_idx[top_k]], scores[top_k])
        ]
        results.append(pa.table([chunk["vec_id"], *lists], schema=_TOP_K_ARROW_SCHEMA))
    return pa.concat_tables(results)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, summing sequentially so identical vectors tie exactly across tiles."""
    scores = np.empty(len(left_rows))
    chunk_size = max(_CHUNK_VALUES // left.shape[1], 1)
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.cumsum(
            left[left_rows[chunk]] * right[right_rows[chunk]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results in a streaming pass, keeping only its top ``k`` in memory."""

    def iter_merged_rows() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, tile_results in groupby(rows, itemgetter("query_id")):
            top_k = []
            for row in tile_results:
                candidates = zip((-score for score in row["scores"]), row["vec_ids"])
                top_k = list(islice(heapq.merge(top_k, candidates), k))
            yield {
                "query_id": query_id,
                "vec_ids": [vec_id for _, vec_id in top_k],
                "scores": [-neg for neg, _ in top_k],
            }

    results = iter_merged_rows()
    while chunk := list(islice(results, 4096)):
        yield pa.RecordBatch.from_pylist(chunk, _TOP_K_ARROW_SCHEMA)
