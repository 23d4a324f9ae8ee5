"""Task-local helpers for ragged arrays, stored as flat NumPy values and per-list counts."""

import numpy as np
import pyarrow as pa

_MAX_MATRIX_CELLS = 2**22


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[find_runs(values)[0]]


def build_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-list counts of a numeric Arrow list column."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by matrix multiplication. The diagonal is not valid."""
    order, n_sets = np.argsort(values), len(sizes)
    set_indices = counts_to_parent_indices(sizes)[order]
    starts, counts = find_runs(values[order])
    # Among near duplicates, most values occur in all sets or only one and need no matrix column.
    overlaps = np.full((n_sets, n_sets), (counts == n_sets).sum())
    (partially_shared,) = ((counts > 1) & (counts < n_sets)).nonzero()
    chunk_size = _MAX_MATRIX_CELLS // n_sets + 1
    for offset in range(0, len(partially_shared), chunk_size):
        columns = partially_shared[offset : offset + chunk_size]
        incidence = np.zeros((n_sets, len(columns)), np.float32)
        incidence[
            set_indices[concat_ranges(starts[columns], counts[columns])],
            counts_to_parent_indices(counts[columns]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
