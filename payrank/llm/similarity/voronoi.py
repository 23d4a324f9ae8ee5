"""Metric-space similarity join within one partition (based on Jacox and Samet, 2008).

Pivots split the sets into Voronoi regions. If x is within `reach` of y, and their nearest pivots
are p and q, the triangle inequality gives d(x, q) <= d(x, p) + 2 reach and
d(x, q) <= d(y, q) + reach. Sets that satisfy both bounds are replicated to the other region, and
each region is joined recursively with closer pivots, until it is small or too dense to split. Sets
are replicated only to later regions, and two replicas are never compared, so every pair is found
exactly once.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrank.llm.ragged import (
    flatten,
    intersection_sizes,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)

# Regions with at most this many sets are compared by brute force.
MAX_LEAF_SIZE = 16

# Top-level pivots are more than this far apart; each recursion level halves the spacing.
PIVOT_SPACING = 0.5

# Tolerance on the distance bounds, so rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-9


class Region(NamedTuple):
    """Indices of sets in the partition. Bit n of `visits` marks a set replicated n levels up."""

    members: np.ndarray
    visits: np.ndarray
    spacing: float


def find_similar_pairs(
    sets: pa.ListArray, seen_keys: pa.ListArray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all non-empty sets that meet the Jaccard threshold.

    Pairs whose `seen_keys` lists overlap are skipped.
    """
    stack = [Region(np.arange(len(sets)), np.zeros(len(sets), np.int64), PIVOT_SPACING)]
    while stack:
        region = stack.pop()
        region_sets = sets.take(region.members)
        subregions = (
            split(region, region_sets, float(1 - threshold))
            if len(region_sets) > MAX_LEAF_SIZE
            else [region]
        )
        if (
            4 * sum(len(subregion.members) ** 2 for subregion in subregions)
            <= 3 * len(region_sets) ** 2
        ):
            stack += [
                subregion for subregion in subregions if len(subregion.members) > 1
            ]
        else:
            left, right = _compare_all_pairs(
                region_sets, seen_keys.take(region.members), region.visits, threshold
            )
            yield region.members[left], region.members[right]


def split(region: Region, sets: pa.ListArray, reach: float) -> list[Region]:
    """Split a region into Voronoi subregions, each including replicas of nearby sets."""
    distances = _compute_pivot_distances(sets, region.spacing)
    nearest_pivots = distances.argmin(axis=0)
    min_distances = distances.min(axis=0)
    subregions = []
    for pivot, pivot_distances in enumerate(distances):
        is_assigned = nearest_pivots == pivot
        bound = np.minimum(
            min_distances + 2 * reach, pivot_distances[is_assigned].max() + reach
        )
        (indices,) = (
            is_assigned
            | (nearest_pivots < pivot) & (pivot_distances <= bound + _EPSILON)
        ).nonzero()
        replica_bits = region.visits[indices] << 1 | ~is_assigned[indices]
        subregions.append(
            Region(region.members[indices], replica_bits, region.spacing / 2)
        )
    return subregions


def _compute_pivot_distances(sets: pa.ListArray, spacing: float) -> np.ndarray:
    """Return the Jaccard distances from pivots (rows) to sets (columns).

    Pivots are selected farthest-first until every set is within `spacing` of one.
    """
    shingles, sizes = flatten(sets)
    sort_order = np.argsort(shingles)
    offsets = counts_to_offsets(sizes)
    postings = counts_to_parent_indices(sizes)[sort_order]
    starts, counts = find_runs(shingles[sort_order])
    shingle_ids = np.empty(len(shingles), np.int64)
    shingle_ids[sort_order] = counts_to_parent_indices(counts)

    distances = []
    min_distances = np.full(len(sets), np.inf)
    while min_distances[pivot := min_distances.argmax()] > spacing:
        pivot_shingles = shingle_ids[offsets[pivot] : offsets[pivot + 1]]
        overlaps = np.bincount(
            postings[concat_ranges(starts[pivot_shingles], counts[pivot_shingles])],
            minlength=len(sets),
        )
        distances.append(1 - overlaps / (sizes + sizes[pivot] - overlaps))
        min_distances = np.minimum(min_distances, distances[-1])
    return np.array(distances)


def _compare_all_pairs(
    sets: pa.ListArray,
    seen_keys: pa.ListArray,
    replica_bits: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = flatten(sets)
    overlaps = intersection_sizes(shingles, sizes)
    union_sizes = sizes[:, None] + sizes - overlaps
    meets_threshold = (
        threshold.denominator * overlaps >= threshold.numerator * union_sizes
    )
    is_new = (replica_bits[:, None] & replica_bits == 0) & (
        intersection_sizes(*flatten(seen_keys)) == 0
    )
    return np.triu(meets_threshold & is_new, 1).nonzero()
