"""NumPy kernels for one tile of a sparse matrix product, counting the columns shared by rows of two binary matrices."""

import numpy as np

from blotter.llm.arrays import offsets_from_lengths, members

# Use dense multiplication for a column that contributes to more than 1 / _DENSE_THRESHOLD of the output cells.
_DENSE_THRESHOLD = 400
_DENSE_BATCH_COLUMNS = 1024
_SPARSE_BATCH_PAIRS = 1 << 20


def overlap_counts(
    indices: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``A[left] @ A[right].T`` for a binary matrix ``A`` given in CSR form by ``indices`` and ``offsets``.

    Column indices must be distinct within each row. Sparse columns are counted by enumerating their row pairs, while
    columns shared by many rows use a dense product. Both paths run in batches, so memory usage scales with the size
    of the matrices rather than the number of pairs.
    """
    unique_columns, columns = np.unique(indices, return_inverse=True)
    left_rows, left_offsets = _transpose_rows(
        columns, offsets, left, len(unique_columns)
    )
    right_rows, right_offsets = _transpose_rows(
        columns, offsets, right, len(unique_columns)
    )
    right_counts = np.diff(right_offsets)
    num_pairs = np.diff(left_offsets) * right_counts
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = num_pairs * _DENSE_THRESHOLD > counts.size

    sparse = np.flatnonzero((num_pairs > 0) & ~is_dense)
    for batch in np.split(
        sparse,
        np.flatnonzero(np.diff(np.cumsum(num_pairs[sparse]) // _SPARSE_BATCH_PAIRS))
        + 1,
    ):
        column_idx, pair_idx = members(num_pairs[batch])
        column = batch[column_idx]
        left_idx, right_idx = np.divmod(pair_idx, right_counts[column])
        cells = (
            left_rows[left_offsets[column] + left_idx] * len(right)
            + right_rows[right_offsets[column] + right_idx]
        )
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)

    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), _DENSE_BATCH_COLUMNS):
        batch = dense[start : start + _DENSE_BATCH_COLUMNS]
        left_matrix = _densify(left_rows, left_offsets, batch, len(left))
        right_matrix = _densify(right_rows, right_offsets, batch, len(right))
        counts += (left_matrix.T @ right_matrix).astype(np.int64)
    return counts


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _transpose_rows(
    columns: np.ndarray, offsets: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the selected CSR rows to CSC form, returning row indices (positions in ``rows``) and column offsets."""
    row_idx, positions = members(np.diff(offsets)[rows])
    column_idx = columns[offsets[rows][row_idx] + positions]
    return row_idx[np.argsort(column_idx)], offsets_from_lengths(
        np.bincount(column_idx, minlength=width)
    )


def _densify(
    row_idx: np.ndarray, offsets: np.ndarray, columns: np.ndarray, num_rows: int
) -> np.ndarray:
    column_idx, positions = members(offsets[columns + 1] - offsets[columns])
    matrix = np.zeros((len(columns), num_rows), np.float32)
    matrix[column_idx, row_idx[offsets[columns][column_idx] + positions]] = 1
    return matrix
