"""Numpy distance helpers for points and bounding boxes, applied to one task's batch of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Distance matrices are computed in blocks of about this many elements to fit in the CPU cache.
MAX_BLOCK_ELEMENTS = 2**17


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def iter_row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split a `num_rows` x `num_columns` distance matrix into cache-sized row slices."""
    block_size = max(MAX_BLOCK_ELEMENTS // max(num_columns, 1), 16)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Accumulating one axis at a time gives exactly 0 for identical points on any platform.
    """
    distances = np.zeros((len(points), len(other_points)))
    for axis in range(points.shape[1]):
        difference = points[:, axis, None] - np.ascontiguousarray(other_points[:, axis])
        distances += np.square(difference, out=difference)
    return distances


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Uses a matrix product for speed, falling back to exact distances where rounding error could
    change the result.
    """
    shifted_points = points - centres[0]
    shifted_centres = centres - centres[0]
    squared_norms = np.square(shifted_centres).sum(axis=1)
    tolerance = 1e-12 * (np.square(shifted_points).sum(axis=1) + squared_norms.max())
    assignments = np.empty(len(points), dtype=np.intp)
    for block in iter_row_blocks(len(points), len(centres)):
        scores = shifted_points[block] @ (-2 * shifted_centres.T)
        scores += squared_norms
        nearest = scores.argmin(axis=1)
        rows = np.arange(len(scores))
        threshold = scores[rows, nearest] + tolerance[block]
        scores[rows, nearest] = np.inf
        near_tie = scores.min(axis=1) <= threshold
        if near_tie.any():
            nearest[near_tie] = squared_distances(
                points[block][near_tie], centres
            ).argmin(axis=1)
        assignments[block] = nearest
    return assignments


def box_gap(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the minimum distance between bounding boxes, with coordinates on the last axis.

    A point can be passed as a box with equal corners.
    """
    gaps = np.maximum(np.maximum(low - other_high, other_low - high), 0)
    return np.sqrt(np.einsum("...i,...i", gaps, gaps))


def box_span(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the maximum distance between bounding boxes, with coordinates on the last axis."""
    spans = np.maximum(high - other_low, other_high - low)
    return np.sqrt(np.einsum("...i,...i", spans, spans))


def split_on_widest_axis(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split points at the median of their widest axis and return the lower and upper indices."""
    middle = len(points) // 2
    order = np.argpartition(points[:, np.ptp(points, axis=0).argmax()], middle)
    return order[:middle], order[middle:]


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a `(label, indices)` pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))
