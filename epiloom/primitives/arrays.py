"""Conversions between Arrow columns and NumPy matrices for executor-side code. Arrow nulls map to NaN in NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def columns_to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack equal-length Arrow arrays as the columns of a matrix."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Every list must have ``width`` values."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    row_count, width = matrix.shape
    return split_into_lists(
        pa.array(matrix.ravel(), from_pandas=True), np.full(row_count, width)
    )


def split_into_lists(
    values: pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
