"""Divisive hierarchical clustering of all customers, cut into nested segmentations.

Each step splits the cluster with the largest sum of squares at the best threshold along its
principal direction (Boley, 1998). A single Spark pass over all sites computes the required moments
for every cluster at once, so ten clusters take about five passes.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.sums import (
    NUM_LIMBS,
    combine_limbs,
    grouped_sums,
    split_into_limbs,
)
from payrank.operators.clustering.labelling import (
    filter_feasible_sizes,
    assign_clusters_per_size,
)
from payrank.operators.spatial.sites import Batch, Sites

# A cluster can be split at any bin boundary. Bins are 1/16 of a standard deviation wide at the mean
# and widen towards the tails, to cover outliers more than a thousand standard deviations away.
NUM_BINS = 256
BINS_PER_STDDEV = 16


class _Axis(NamedTuple):
    """A cluster's mean and principal direction; `size` is the square root of its sum of squares."""

    sites: int
    mean: np.ndarray
    size: float
    direction: np.ndarray

    def offsets(self, points: np.ndarray) -> np.ndarray:
        return (points - self.mean) / self.size

    def slabs(self, points: np.ndarray) -> np.ndarray:
        z_scores = (self.offsets(points) * self.direction).sum(axis=1)
        bins = np.floor(np.arcsinh(z_scores) * BINS_PER_STDDEV) + NUM_BINS // 2
        return bins.clip(0, NUM_BINS - 1).astype(int)

    def of_part(self, stats: np.ndarray) -> "_Axis":
        """Compute a subset's axis from its site count, weight and moments relative to this axis."""
        (num_sites, weight), first_moment, second_moment = np.split(
            stats, [2, 2 + len(self.mean)]
        )
        scatter = (
            second_moment.reshape(len(first_moment), -1)
            - np.outer(first_moment, first_moment) / weight
        )
        # The epsilon absorbs rounding error, so even a very tight subset is measured on its own scale.
        sum_of_squares = max(scatter.trace(), 0) + 1e-14
        eigenvalues, eigenvectors = np.linalg.eigh(scatter)
        stddev = np.sqrt(
            max(eigenvalues[-1] / sum_of_squares, 1 / len(first_moment)) / weight
        )
        mean = self.mean + self.size * first_moment / weight
        return _Axis(
            int(num_sites),
            mean,
            self.size * np.sqrt(sum_of_squares),
            eigenvectors[:, -1] / stddev,
        )


class _Split(NamedTuple):
    """A split that moves the members of `cluster` in bins above `last_slab` to a new cluster."""

    cluster: int
    axis: _Axis
    last_slab: int


class DivisiveTree(NamedTuple):
    """The ordered splits, and the cluster counts at which to cut the tree."""

    splits: list[_Split]
    sizes: Sequence[int]

    def assign(self, points: np.ndarray) -> np.ndarray:
        levels = [np.zeros(len(points), int)]
        for new_cluster, (cluster, axis, split_bin) in enumerate(self.splits, start=1):
            (members,) = np.nonzero(levels[-1] == cluster)
            levels.append(levels[-1].copy())
            levels[-1][members[axis.slabs(points[members]) > split_bin]] = new_cluster
        return np.column_stack([levels[size - 1] for size in self.sizes])


def fit_tree(sites: Sites, sizes: Sequence[int]) -> DivisiveTree:
    """Split clusters until there are `max(sizes)` of them. All sizes must be feasible."""
    zeros = np.zeros(sites.dimensions)
    axes, splits, stats_by_cluster = [_Axis(sites.count, zeros, 1.0, zeros)], [], {}
    while len(axes) < max(sizes):
        divisible = [cluster for cluster, axis in enumerate(axes) if axis.sites > 1]
        cluster_to_split = max(divisible, key=lambda cluster: axes[cluster].size)
        if cluster_to_split not in stats_by_cluster:
            pending_axes = {
                cluster: axes[cluster]
                for cluster in divisible
                if cluster not in stats_by_cluster
            }
            stats_by_cluster |= _compute_bin_stats(
                sites, DivisiveTree(splits, [len(axes)]), pending_axes
            )
        axis, bin_stats = axes[cluster_to_split], stats_by_cluster.pop(cluster_to_split)
        split_bin = _find_best_split(bin_stats, sites.dimensions)
        axes[cluster_to_split] = axis.of_part(bin_stats[: split_bin + 1].sum(axis=0))
        # If all members fall in one bin there is no split, but the cluster's axis has been refined.
        if bin_stats[split_bin + 1 :].any():
            axes.append(axis.of_part(bin_stats[split_bin + 1 :].sum(axis=0)))
            splits.append(_Split(cluster_to_split, axis, split_bin))
    return DivisiveTree(splits, sizes)


def _compute_bin_stats(
    sites: Sites, tree: DivisiveTree, axes: dict[int, _Axis]
) -> dict[int, np.ndarray]:
    """Aggregate site counts, customer counts, and first and second offset moments per cluster and bin."""

    def aggregate_batch(batch: Batch) -> list[np.ndarray]:
        (clusters,), stats = tree.assign(batch.points).T, []
        for cluster, axis in axes.items():
            points, weights = (
                batch.points[clusters == cluster],
                batch.weights[clusters == cluster],
            )
            bins, offsets = axis.slabs(points), axis.offsets(points)
            products = (offsets * column[:, None] for column in offsets.T)
            limbs = split_into_limbs(np.hstack([offsets, *products]))
            moments = grouped_sums(limbs, weights, bins, NUM_BINS)
            counts = (
                np.bincount(bins, count_weights, NUM_BINS)
                for count_weights in (None, weights)
            )
            stats.append(np.column_stack([*counts, moments]).astype(float))
        return stats

    result_size = len(axes) * NUM_BINS * NUM_LIMBS * (sites.dimensions + 1) ** 2
    return {
        cluster: np.hstack([stats[:, :2], combine_limbs(stats[:, 2:])])
        for cluster, stats in zip(axes, sites.total(aggregate_batch, result_size))
    }


def _find_best_split(bin_stats: np.ndarray, dimensions: int) -> int:
    """Return the bin after which a split most reduces the sum of squares, or the only non-empty bin."""
    (nonempty_bins,) = np.nonzero(bin_stats[:, 0])
    if len(nonempty_bins) == 1:
        return int(nonempty_bins[0])
    *prefix_sums, total = bin_stats[nonempty_bins, 1 : 2 + dimensions].cumsum(axis=0)
    side_sums = np.array([prefix_sums, total - prefix_sums])
    gains = (np.square(side_sums[..., 1:]).sum(axis=-1) / side_sums[..., 0]).sum(axis=0)
    return int(nonempty_bins[gains.argmax()])


def segment_by_tree(customers: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Return each customer's `cluster` for every feasible `k`. Each `k` splits one cluster of `k - 1`."""
    sites = Sites.of(customers)
    sizes = filter_feasible_sizes(sizes, sites.count)
    trees = [fit_tree(sites, sizes)] if sizes else []
    return assign_clusters_per_size(customers, trees, sizes).select(
        DOCUMENT_COLUMN, "k", "cluster"
    )
