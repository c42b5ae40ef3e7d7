"""A distributed count-min sketch whose width scales with the corpus and which is never collected on one node.

The sketch is sharded by column. Each block of documents sends the non-zero cells of its local sketch to their
shards. Each shard sums the counts and returns to each block the totals for only the cells that the block sent.
Nothing is broadcast, and even a hot key that makes up a third of the corpus is shuffled only once per block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.arrays import from_varints, group_offsets, splitmix64, to_varints

SHARD_WIDTH = 1 << 24
PARTITION_SKETCH_SCHEMA = "shard long, block long, cells binary, counts binary"


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a count-min sketch: ``depth`` rows of ``shards * shard_width`` counters."""

    shards: int
    depth: int
    shard_width: int = SHARD_WIDTH

    def partition_sketch(self, block: int, keys: np.ndarray) -> pa.Table:
        """Sketch one block's 64-bit keys as one row per shard, with delta-encoded non-zero cells and their counts."""
        cells, counts = np.unique(self._cells(keys), return_counts=True)
        shard_ids, local_cells = np.divmod(cells, self.shard_width * self.depth)
        offsets = group_offsets(shard_ids)
        shard_starts = offsets[:-1]
        deltas = np.diff(local_cells, prepend=0)
        deltas[shard_starts] = local_cells[shard_starts]
        return pa.table(
            {
                "shard": shard_ids[shard_starts],
                "block": np.full(len(shard_starts), block),
                "cells": to_varints(deltas, offsets),
                "counts": to_varints(counts, offsets),
            }
        )

    def estimates(self, keys: np.ndarray, merged_sketch: pa.Table) -> np.ndarray:
        """Return upper bounds on the counts of the keys a block sketched, given its rows from ``merge_sketches``."""
        cells = self._cells(keys)
        counts, _ = from_varints(merged_sketch.sort_by("shard")["counts"])
        _, inverse = np.unique(cells, return_inverse=True)
        return counts[inverse].reshape(cells.shape).min(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        columns = splitmix64(keys ^ splitmix64(rows)) % np.uint64(
            self.shards * self.shard_width
        )
        return (columns * np.uint64(self.depth) + rows).view(np.int64)


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Sum the partition sketches by shard, returning the merged counts for each input row's cells."""
    return sketches.groupBy("shard").applyInArrow(
        _merge_shard, "shard long, block long, counts binary"
    )


def _merge_shard(sketches: pa.Table) -> pa.Table:
    deltas, offsets = from_varints(sketches["cells"])
    counts, _ = from_varints(sketches["counts"])
    prefix_sums = np.cumsum(deltas)
    cells = prefix_sums - np.repeat(
        (prefix_sums - deltas)[offsets[:-1]], np.diff(offsets)
    )
    _, inverse = np.unique(cells, return_inverse=True)
    merged_counts = np.bincount(inverse, counts).astype(np.int64)
    return sketches.select(["shard", "block"]).append_column(
        "counts", to_varints(merged_counts[inverse], offsets)
    )
