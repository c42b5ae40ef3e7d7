"""Hash partitioning of a corpus into size-bounded blocks, for operators that make several passes over the texts.

The texts are shuffled once and every pass reuses that shuffle output. Only compact arrays are exchanged between
passes, as rows keyed by block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.text import ROW_BYTES

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned by a ``block`` id column. Row order within a block is the same on every pass."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int) -> "Blocks":
        """Hash-partition documents into evenly sized blocks, regardless of source skew or duplicate texts."""
        total_bytes = (
            docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
            or 0
        )
        num_blocks = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            docs.withColumn(
                "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
            ),
            num_blocks,
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Run ``func(block, rows)`` on each block."""
        return self._grouped().applyInArrow(
            lambda key, rows: func(key[0].as_py(), _sort_documents(rows)), schema
        )

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``side_input`` on ``block`` and run ``func(block, rows, side_rows)`` on each block."""
        return (
            self._grouped()
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(
                lambda key, rows, side_rows: func(
                    key[0].as_py(), _sort_documents(rows), side_rows
                ),
                schema,
            )
        )

    def _grouped(self) -> GroupedData:
        """Group by block on a new Dataset, so that Spark does not treat two passes as an ambiguous self-join."""
        return self.rows.select("*").groupBy("block")


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
