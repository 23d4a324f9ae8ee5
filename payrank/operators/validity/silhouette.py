"""Mean silhouette widths (Rousseeuw, 1987) of all customers in linear time, with bounded error.

A customer's mean distance to a cell of a cluster's sketch is at least the distance d to its
centroid and at most sqrt(d**2 + variance). This gives a lower and an upper bound on every width.
Sketches are refined until the error is within the tolerance, and the midpoint is reported.
"""

from collections.abc import Iterable, Mapping
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

from payrank.functions.geometry import iter_row_blocks
from payrank.functions.sums import grouped_sums
from payrank.operators.spatial.sites import (
    Batch,
    ClusterKey,
    Sites,
    filter_by_segmentation,
)
from payrank.operators.spatial.sketch import (
    Sketch,
    sample_anchors,
    build_cluster_sketches,
)

TOLERANCE = 0.0199

# Anchors sampled per cluster and pass: for the initial sketches, then for each later refinement.
FIRST_DRAWS = ((24, 72), (288,))
LATER_DRAWS = (1_000,)

# Estimates are rounded well below their error, so that identical segmentations tie exactly.
DECIMALS = 8


class Widths(NamedTuple):
    """A customer count, with lower and upper bounds on the sum of their silhouette widths."""

    customers: int
    lowest: float
    highest: float

    @classmethod
    def combined(cls, parts: Iterable["Widths"]) -> "Widths":
        return cls(*map(sum, zip(*parts)))

    @property
    def mean(self) -> float | None:
        """The estimated mean width, or None if there is no other cluster to compare with."""
        midpoint = (self.lowest + self.highest) / (2 * self.customers)
        return None if np.isnan(midpoint) else round(float(midpoint), DECIMALS)

    @property
    def error(self) -> float:
        """The maximum absolute error of `mean` against the exact all-pairs value."""
        return (self.highest - self.lowest) / (2 * self.customers)


def measure_silhouettes(
    sites: Sites,
    num_segmentations: int,
    per_cluster: bool = False,
    tolerance: float = TOLERANCE,
) -> dict[ClusterKey, Widths]:
    """Compute silhouette width bounds for every non-empty cluster of every segmentation.

    The tolerance applies to each segmentation's overall mean or, with `per_cluster`, to each
    cluster's. It is always reached, because the bounds coincide once every site is its own cell.
    """
    widths, anchors = {}, {}
    unconverged = list(range(num_segmentations)) if sites.count else []
    sample_schedule = chain(FIRST_DRAWS, repeat(LATER_DRAWS))
    while unconverged:
        for sample_size in next(sample_schedule):
            anchors = sample_anchors(sites, unconverged, anchors, sample_size)
        widths |= _compute_cluster_width_bounds(
            sites, build_cluster_sketches(sites, anchors), unconverged
        )
        unconverged = [
            idx
            for idx in unconverged
            if _error_bound(widths, idx, per_cluster) > tolerance
        ]
    return widths


def _error_bound(
    widths: Mapping[ClusterKey, Widths], segmentation: int, per_cluster: bool
) -> float:
    clusters = filter_by_segmentation(widths, segmentation).values()
    return (
        max(cluster.error for cluster in clusters)
        if per_cluster
        else Widths.combined(clusters).error
    )


def _compute_cluster_width_bounds(
    sites: Sites, sketches: Mapping[ClusterKey, Sketch], segmentations: list[int]
) -> dict[ClusterKey, Widths]:
    cells = {cluster: Cells.of(sketch) for cluster, sketch in sketches.items()}
    clusters_by_segmentation = {
        idx: filter_by_segmentation(cells, idx) for idx in segmentations
    }

    def sum_width_bounds(batch: Batch) -> list[np.ndarray]:
        sums = []
        for idx, clusters in clusters_by_segmentation.items():
            bounds = compute_width_bounds(batch.points, batch.labels[:, idx], clusters)
            sums.append(
                grouped_sums(
                    bounds, batch.weights, batch.labels[:, idx], max(clusters) + 1
                )
            )
        return sums

    return {
        (idx, label): Widths(cluster.customers, *sums[label])
        for (idx, clusters), sums in zip(
            clusters_by_segmentation.items(), sites.total(sum_width_bounds)
        )
        for label, cluster in clusters.items()
    }


class Cells(NamedTuple):
    """A mean-centred cluster sketch, prepared for vectorized distance computations."""

    customers: int
    mean: np.ndarray
    variance: float
    shares: np.ndarray
    offsets: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, sketch: Sketch) -> "Cells":
        shares = sketch.weights / sketch.weights.sum()
        mean = shares @ sketch.centroids
        offsets = sketch.centroids - mean
        variance = shares @ (np.square(offsets).sum(axis=1) + sketch.variances)
        return cls(
            int(sketch.weights.sum()), mean, variance, shares, offsets, sketch.variances
        )

    def rough_bounds(self, points: np.ndarray) -> np.ndarray:
        """Return coarse bounds on each point's mean distance, treating the cluster as a single cell."""
        squared_distances = np.square(points - self.mean).sum(axis=1)
        return np.sqrt([squared_distances, squared_distances + self.variance])

    def bounds(self, points: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on each point's mean distance to the cluster's customers."""
        points = points - self.mean
        left = np.column_stack(
            [points, np.square(points).sum(axis=1), np.ones(len(points))]
        )
        squared_norms = np.square(self.offsets).sum(axis=1)
        right = np.vstack(
            [-2 * self.offsets.T, np.ones(len(squared_norms)), squared_norms]
        )
        bounds = np.empty((2, len(points)))
        for block in iter_row_blocks(len(points), len(squared_norms)):
            squared_distances = np.abs(left[block] @ right)
            bounds[0, block] = np.sqrt(squared_distances) @ self.shares
            squared_distances += self.variances
            bounds[1, block] = (
                np.sqrt(squared_distances, out=squared_distances) @ self.shares
            )
        return bounds


def compute_width_bounds(
    points: np.ndarray, labels: np.ndarray, clusters: Mapping[int, Cells]
) -> np.ndarray:
    """Return the lower and upper bound on each point's silhouette width, as two columns."""
    if len(clusters) < 2:
        return np.full((len(points), 2), np.nan)
    is_member = np.array([labels == label for label in clusters])
    coarse_bounds = np.array(
        [cells.rough_bounds(points) for cells in clusters.values()]
    )
    is_candidate = coarse_bounds[:, 0] <= np.where(
        is_member, np.inf, coarse_bounds[:, 1]
    ).min(axis=0)

    within = np.zeros((2, len(points)))
    between = np.full((2, len(points)), np.inf)
    is_singleton = np.zeros(len(points), dtype=bool)
    for cells, member_mask, neighbour_mask in zip(
        clusters.values(), is_member, is_candidate & ~is_member
    ):
        is_singleton[member_mask] = cells.customers == 1
        within[:, member_mask] = (
            cells.bounds(points[member_mask])
            * cells.customers
            / max(cells.customers - 1, 1)
        )
        between[:, neighbour_mask] = np.minimum(
            between[:, neighbour_mask], cells.bounds(points[neighbour_mask])
        )

    # The lower bound pairs the largest intra-cluster distance with the smallest inter-cluster one.
    denominator = np.maximum(between, within[::-1])
    is_defined = (denominator > 0) & ~is_singleton
    return np.divide(
        between - within[::-1],
        denominator,
        np.zeros_like(denominator),
        where=is_defined,
    ).T
