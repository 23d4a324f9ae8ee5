"""Fixed-size cluster summaries computed over all customers.

Anchors are sampled as in scalable k-means++ (Bahmani et al., 2012): first by weight, then by
squared distance from the existing anchors, which covers both dense areas and outliers. A final
pass aggregates every site into the Voronoi cell of its nearest anchor.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

import numpy as np

from payrank.conventions import DEFAULT_SEED
from payrank.functions.geometry import find_nearest_centres
from payrank.functions.sums import combine_limbs, grouped_sums, split_into_limbs
from payrank.operators.spatial.sites import (
    Batch,
    TopSites,
    ClusterKey,
    CandidateEntries,
    Sites,
)

# Anchors sampled per pass for the portfolio-wide sketch, which is used to initialize model fits.
PORTFOLIO_SAMPLE_SIZES = (256, 768)

# One weight, plus three limbs for each of the five offsets and for their squared norm.
SUMS_PER_CELL = 19


class Sketch(NamedTuple):
    """Per-cell anchor site, customer count, centroid and mean squared deviation."""

    anchors: TopSites
    weights: np.ndarray
    centroids: np.ndarray
    variances: np.ndarray


def build_portfolio_sketch(sites: Sites, seed: int = DEFAULT_SEED) -> Sketch:
    """Build the sketch of unlabelled, non-empty sites. Small inputs get one cell per site."""
    anchors = {}
    for sample_size in PORTFOLIO_SAMPLE_SIZES:
        anchors = sample_anchors(sites, [0], anchors, sample_size, seed)
        if len(anchors[0, 0].points) == sites.count:
            break
    return build_cluster_sketches(sites, anchors)[0, 0]


def sample_anchors(
    sites: Sites,
    segmentations: Collection[int],
    anchors: Mapping[ClusterKey, TopSites],
    sample_size: int,
    seed: int = DEFAULT_SEED,
) -> dict[ClusterKey, TopSites]:
    """Return the anchors of each cluster in `segmentations`, adding up to `sample_size` new ones."""
    anchors = {
        cluster: existing
        for cluster, existing in anchors.items()
        if cluster[0] in segmentations
    }
    anchor_points = {cluster: existing.points for cluster, existing in anchors.items()}

    def score_candidates(batch: Batch) -> CandidateEntries:
        for cluster, members in batch.clusters():
            if cluster[0] in segmentations:
                scores = batch.weights[members]
                if cluster in anchor_points:
                    _, offsets = _cells(batch.points[members], anchor_points[cluster])
                    scores = scores * np.square(offsets).sum(axis=1)
                yield cluster, members[scores > 0], scores[scores > 0]

    sampling_seed = (
        f"anchors after {max(map(len, anchor_points.values()), default=0)}/{seed}"
    )
    for cluster, sampled in sites.best(
        score_candidates, sample_size, sampling_seed
    ).items():
        existing = anchors.get(cluster, TopSites([], sampled.points[:0]))
        _, unique_indices = np.unique(sampled.points, axis=0, return_index=True)
        documents = existing.documents + [sampled.documents[i] for i in unique_indices]
        anchors[cluster] = TopSites(
            documents, np.vstack([existing.points, sampled.points[unique_indices]])
        )
    return anchors


def build_cluster_sketches(
    sites: Sites, anchors: Mapping[ClusterKey, TopSites]
) -> dict[ClusterKey, Sketch]:
    """Build a sketch for each cluster in `anchors` by aggregating its sites by nearest anchor."""
    anchor_points = {
        cluster: cluster_anchors.points for cluster, cluster_anchors in anchors.items()
    }

    def compute_cell_sums(batch: Batch) -> list[np.ndarray]:
        members_by_cluster = dict(batch.clusters())
        empty_indices = np.arange(0)
        sums = []
        for cluster, points in anchor_points.items():
            members = members_by_cluster.get(cluster, empty_indices)
            cells, offsets = _cells(batch.points[members], points)
            moments = split_into_limbs(
                np.column_stack([offsets, np.square(offsets).sum(axis=1)])
            )
            values = np.column_stack([np.ones(len(members)), moments])
            sums.append(
                grouped_sums(values, batch.weights[members], cells, len(points))
            )
        return sums

    totals = sites.total(
        compute_cell_sums, numbers=SUMS_PER_CELL * sum(map(len, anchor_points.values()))
    )
    sketches = {}
    for (cluster, cluster_anchors), sums in zip(anchors.items(), totals):
        # An anchor that is numerically indistinguishable from an earlier one has an empty cell.
        non_empty = np.flatnonzero(sums[:, 0])
        used_anchors = TopSites(
            [cluster_anchors.documents[i] for i in non_empty],
            cluster_anchors.points[non_empty],
        )
        weights = sums[non_empty, 0]
        means = combine_limbs(sums[non_empty, 1:]) / weights[:, None]
        mean_offsets = means[:, :-1]
        variances = np.maximum(means[:, -1] - np.square(mean_offsets).sum(axis=1), 0)
        sketches[cluster] = Sketch(
            used_anchors, weights, used_anchors.points + mean_offsets, variances
        )
    return sketches


def _cells(points: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest anchor and the point's offset from it."""
    cells = find_nearest_centres(points, anchors)
    return cells, points - anchors[cells]
