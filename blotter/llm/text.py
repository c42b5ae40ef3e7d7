"""Words and word windows of many texts at once, computed on Arrow's UTF-8 buffer.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. A null text has no words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    members,
    splitmix64,
    find_true_runs,
)

SLICE_BYTES = 1 << 20
# What a text counts for besides its bytes, which bounds the rows of a slice or block of very short ones.
ROW_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Any odd number with irregular bits serves as the base of the rolling hash.
_HASH_BASE = 0xD1342543DE82EF95


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into stretches of whole texts of about ``limit`` bytes, which bounds a task's work arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    cuts = np.flatnonzero(np.diff(offsets_from_lengths(sizes)[:-1] // limit)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)]):
        yield slice(int(start), int(stop))


def map_text(function: Callable[[pa.Array], pa.Array], kind: str) -> Column:
    """A column of that type, computed from ``text`` a slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(texts[part]) for part in iter_slices(texts)])

    # Without the mark, a filter on the result would be pushed below it and compute it a second time.
    return F.arrow_udf(apply, kind).asNondeterministic()("text")


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """The words of some texts. Word i is ``data[starts[i]:ends[i]]``; ``bounds`` says which belong to which text."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Find the words."""
        data, byte_bounds = from_binary(texts)
        starts, ends = find_true_runs(~is_space(data), byte_bounds)
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For every ``width`` consecutive words of one text: that text, and the index of the first word."""
        texts, places = members(np.maximum(self.counts - width + 1, 0))
        return texts, self.bounds[texts] + places

    def hashes(
        self, firsts: np.ndarray, widths: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """A 64-bit hash of each of these word sequences. Different seeds give independent hashes."""
        powers = np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64))
        inverses = np.cumprod(
            np.full(len(self.starts), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.word_hashes(seed) * powers, out=sums[1:])
        return splitmix64((sums[firsts + widths] - sums[firsts]) * inverses[firsts])

    def word_hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each whole word, summed over its bytes eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        keys = splitmix64(
            np.arange(lengths.max(initial=0) // 8 + 1, dtype=np.uint64)
            + np.uint64(seed << 32)
        )

        def hashed(
            starts: np.ndarray, remaining: np.ndarray, key: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                eights[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)] ^ key
            )

        hashes = hashed(self.starts, lengths, keys[0]) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        words, steps = members((lengths[long] - 1) // 8)
        words, steps = long[words], steps + 1
        np.add.at(
            hashes,
            words,
            hashed(
                self.starts[words] + 8 * steps, lengths[words] - 8 * steps, keys[steps]
            ),
        )
        return splitmix64(hashes)
