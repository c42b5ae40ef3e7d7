"""Hilbert curve sort keys for texts, such that texts with similar words tend to get nearby keys."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blotter.llm.arrays import splitmix64
from blotter.llm.text import Words

_NUM_FEATURES = 1024
_KEY_BITS = 60
_ENTRY_RANGE = 1024


def compute_hilbert_keys(texts: pa.Array, dimensions: int) -> pa.Array:
    """Feature-hash each text into a unit vector, randomly project it to ``dimensions`` and return its Hilbert index.

    Term frequencies are square-root scaled. The sums before the final division are over integer values, so a text
    gets the same key in any batch. A text without words maps to the centre of the grid.
    """
    words = Words.of(pc.ascii_lower(texts))
    features = (words.word_hashes() % np.uint64(_NUM_FEATURES)).view(np.int64)
    cells = np.repeat(np.arange(len(texts)) * _NUM_FEATURES, words.counts) + features
    vectors = np.rint(
        16 * np.sqrt(np.bincount(cells, minlength=len(texts) * _NUM_FEATURES))
    ).reshape(-1, _NUM_FEATURES)
    entries = splitmix64(
        np.arange(_NUM_FEATURES * dimensions, dtype=np.uint64)
    ) % np.uint64(2 * _ENTRY_RANGE + 1)
    projection = entries.reshape(_NUM_FEATURES, dimensions) - float(_ENTRY_RANGE)
    norms = np.sqrt(np.maximum((vectors * vectors).sum(axis=1, keepdims=True), 1))
    points = vectors @ projection / (norms * _ENTRY_RANGE / 2)
    bits_per_dim = _KEY_BITS // dimensions
    grid_points = (1 + points / (1 + np.abs(points))) * 2 ** (bits_per_dim - 1)
    return pa.array(hilbert_index(grid_points.astype(np.int64), bits_per_dim))


def hilbert_index(points: np.ndarray, bits_per_dim: int) -> np.ndarray:
    """Return the Hilbert index of each grid point in a hypercube of side ``2 ** bits_per_dim`` (Skilling, 2004)."""
    axes = points.T.copy()
    for level in range(bits_per_dim - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
    index, bit = np.zeros(len(points), np.int64), 0
    for level in range(bits_per_dim - 1, -1, -1):
        for axis in axes:
            bit = bit ^ (axis >> level & 1)
            index = index << 1 | bit
    return index
