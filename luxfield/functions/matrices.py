"""Arrow and NumPy helpers that operate on a single bounded tile of sensors and frames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column, returning its sorted distinct values and each row's index into them."""
    values = pc.unique(column).sort()
    return values, pc.index_in(column, value_set=values).to_numpy()


def scatter(
    shape: tuple[int, ...], indexes: tuple[np.ndarray, ...], values: np.ndarray | float
) -> np.ndarray:
    """Build a dense array with ``values`` at ``indexes`` and zeros elsewhere."""
    dense = np.zeros(shape)
    dense[indexes] = values
    return dense


def iter_row_batches(indexes: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield batches of row positions, each covering ``batch_size`` consecutive values of ``indexes``."""
    order = np.argsort(indexes, kind="stable")
    batch_ids = indexes[order] // batch_size
    yield from np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the lowest index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = np.array([node]) if labels[node] < 0 else np.array([], dtype=int)
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
