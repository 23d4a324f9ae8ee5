"""Tiled distance computations that keep the work within a region roughly linear in its size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from payrank.functions.geometry import (
    box_gap,
    box_span,
    split_on_widest_axis,
    iter_row_blocks,
    squared_distances,
)

TILE_POINTS = 64

# Tolerance for bounding-box tests, so that rounding errors never prune a valid pair.
DISTANCE_EPSILON = 2e-9


def split_into_tiles(points: np.ndarray, size: int = TILE_POINTS) -> list[np.ndarray]:
    """Split point indices into compact tiles of at most `size` points by repeated bisection."""
    tiles = []
    pending = [np.arange(len(points))] if len(points) else []
    while pending:
        members = pending.pop()
        if len(members) <= size:
            tiles.append(members)
        else:
            pending += [members[half] for half in split_on_widest_axis(points[members])]
    return tiles


class Tiling(NamedTuple):
    """Tiles stored as matrix rows, so that numpy can vectorize over many pairs of tiles.

    `members` holds each tile's sorted point indices; short tiles are padded with repeats. The
    coordinates (`places`) and bounding-box corners (`low`, `high`) are indexed by axis first.
    """

    members: np.ndarray
    places: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, indices: np.ndarray) -> "Tiling":
        """Build a tiling of the points at `indices`, which must not be empty."""
        tiles = split_into_tiles(points[indices])
        width = max(map(len, tiles))
        members = np.sort(
            indices[np.array([np.resize(tile, width) for tile in tiles])], axis=1
        )
        coords = np.array([axis[members] for axis in points.T])
        return cls(members, coords, coords.min(axis=2), coords.max(axis=2))

    def gaps(
        self, low: np.ndarray, high: np.ndarray, tile_ids: np.ndarray
    ) -> np.ndarray:
        """Return the minimum distances from boxes (indexed by axis first) to the given tiles."""
        total = 0.0
        for lower, upper, tile_low, tile_high in zip(low, high, self.low, self.high):
            axis_gap = np.maximum(
                lower - tile_high[tile_ids], tile_low[tile_ids] - upper
            ).clip(0)
            total = total + np.square(axis_gap, out=axis_gap)
        return np.sqrt(total)

    def distances(self, points: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
        """Return each point's distances to its tile's members, summed as in `squared_distances`."""
        total = np.zeros((len(points), self.members.shape[1]))
        for point_coords, tile_coords in zip(points.T, self.places):
            difference = tile_coords[tile_ids]
            difference -= point_coords[:, None]
            total += np.square(difference, out=difference)
        return np.sqrt(total, out=total)


def iter_blocks_within_radius(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query indices, target indices, distances) blocks covering all pairs within `radii`."""
    query_tiles = split_into_tiles(queries)
    if not query_tiles:
        return
    low = np.array([queries[tile].min(axis=0) for tile in query_tiles])
    high = np.array([queries[tile].max(axis=0) for tile in query_tiles])
    max_radii = np.array([radii[tile].max() for tile in query_tiles])
    for columns in split_into_tiles(targets):
        points = targets[columns]
        box = points.min(axis=0), points.max(axis=0)
        nearby_tiles = np.flatnonzero(
            box_gap(low, high, *box) <= max_radii + DISTANCE_EPSILON
        )
        candidates = np.concatenate(
            [columns[:0], *(query_tiles[i] for i in nearby_tiles)]
        )
        coords = queries[candidates]
        rows = candidates[
            box_gap(coords, coords, *box) <= radii[candidates] + DISTANCE_EPSILON
        ]
        for block in iter_row_blocks(len(rows), len(columns)):
            yield rows[block], columns, np.sqrt(
                squared_distances(queries[rows[block]], points)
            )


def min_distance(points: np.ndarray, others: np.ndarray, known: float) -> float:
    """Return the minimum distance between the two sets, or `known` if that is smaller."""
    return _find_extreme_distance(points, others, known, sign=1)


def max_distance(points: np.ndarray, others: np.ndarray, known: float) -> float:
    """Return the maximum distance between the two sets, or `known` if that is larger."""
    return -_find_extreme_distance(points, others, -known, sign=-1)


def _find_extreme_distance(
    points: np.ndarray, others: np.ndarray, best: float, sign: int
) -> float:
    """Minimise `sign` * distance by branch and bound, pruning points that cannot beat `best`."""
    bound = box_gap if sign > 0 else box_span

    def prune(candidates: np.ndarray, targets: np.ndarray) -> np.ndarray:
        if not len(targets):
            return targets
        return candidates[
            sign
            * bound(candidates, candidates, targets.min(axis=0), targets.max(axis=0))
            < best
        ]

    pending = [(points, others)]
    while pending:
        left, right = pending.pop()
        left = prune(left, right)
        right = prune(right, left)
        if len(left) * len(right) > (2 * TILE_POINTS) ** 2:
            smaller, larger = sorted((left, right), key=len)
            pending += [
                (smaller, larger[half]) for half in split_on_widest_axis(larger)
            ]
        elif len(right):
            best = min(
                best, float((sign * np.sqrt(squared_distances(left, right))).min())
            )
    return best
