"""Conversions between Arrow list columns and NumPy matrices, and grouping within a batch."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """View a list column as a matrix. Each list must have `dims` elements and no nulls."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), dims)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with its row indices, in ascending order."""
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts[1:]))


def distinct_rows(
    matrix: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a matrix and their weights, summed over duplicates."""
    order, is_first = _sort_rows(matrix, 1)
    return matrix[order[is_first]], np.bincount(is_first.cumsum() - 1, weights[order])


def first_occurrence_indices(matrix: np.ndarray, max_occurrences: int) -> np.ndarray:
    """Return the sorted indices of the first `max_occurrences` occurrences of each distinct row."""
    order, keep_mask = _sort_rows(matrix, max_occurrences)
    return np.sort(order[keep_mask])


def _sort_rows(
    matrix: np.ndarray, max_occurrences: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort(matrix.T[::-1])
    matrix, keep_mask = matrix[order], np.ones(len(matrix), bool)
    keep_mask[max_occurrences:] = (
        matrix[max_occurrences:] != matrix[:-max_occurrences]
    ).any(1)
    return order, keep_mask
