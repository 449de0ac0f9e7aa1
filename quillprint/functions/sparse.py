"""Turning a batch of sparse vectors into a NumPy matrix inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_dense_matrix(
    indices: pa.Array | pa.ChunkedArray, values: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """One row per vector, from the list columns that hold the vectors' feature numbers and scores."""
    matrix = np.zeros((len(indices), width))
    rows = pc.list_parent_indices(indices).to_numpy()
    columns = pc.list_flatten(indices).to_numpy()
    matrix[rows, columns] = pc.list_flatten(values).to_numpy()
    return matrix
