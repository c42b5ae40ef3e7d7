"""Bloom filter that identifies, without a shuffle, rows that cannot match a table too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.sources.scratch import checkpoint

# This load factor gives a false positive rate of about 0.3%. The rate rises gradually once the filter reaches
# MAX_BLOCKS, which takes under 40 MB to broadcast. There are no false negatives.
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 19
_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")


@dataclass(frozen=True)
class Sieve:
    """A split block Bloom filter stored as a small DataFrame. Each key sets one bit in every word of its block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, on: Sequence[str], rows: int) -> "Sieve":
        """Build a Bloom filter over the join keys of ``df``, sized for the estimated row count ``rows``."""
        size = min(rows // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_index, masks = _position(on, size)
        blocks_df = df.groupBy(block_index.alias("_block")).agg(
            *[F.bit_or(mask).alias(word) for word, mask in masks.items()]
        )
        return cls(checkpoint(blocks_df), size)

    def split(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Key types must match the source table's."""
        block_index, masks = _position(on, self.size)
        probed_df = rows.join(
            F.broadcast(self.blocks), block_index == F.col("_block"), "left"
        )
        may_match = F.least(
            *[F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        )
        return probed_df.where(may_match).drop(
            "_block", *_WORD_COLUMNS
        ), probed_df.where(~may_match).drop("_block", *_WORD_COLUMNS)

    def passes(self, key: str) -> Column:
        """Return a predicate that is true for possible matches, to flag rows without splitting the DataFrame."""
        block_index, masks = _position([F.col(key).outer()], self.size)
        all_bits_set = F.least(
            *[F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        )
        return (
            F.broadcast(self.blocks)
            .where((block_index == F.col("_block")) & all_bits_set)
            .exists()
        )


def _position(
    on: Sequence[Column | str], size: int
) -> tuple[Column, dict[str, Column]]:
    """Return a key's block index and its bit mask for each word, taken from disjoint bits of a single hash."""
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    offsets = {
        word: F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_WORD_COLUMNS)
    }
    masks = {
        word: F.call_function("shiftleft", one, offset)
        for word, offset in offsets.items()
    }
    return F.shiftrightunsigned(key_hash, 6 * len(_WORD_COLUMNS)) % size, masks
