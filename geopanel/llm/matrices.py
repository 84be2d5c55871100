"""Conversions between Arrow list columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded or truncated to ``n_dimensions``."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=n_dimensions)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :n_dimensions]


def as_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, optionally keeping only entries selected by ``mask``."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    return pa.ListArray.from_arrays(np.r_[0, mask.sum(axis=1).cumsum()], matrix[mask])
