"""Distributed Lloyd's algorithm, shared by k-means, k-modes and k-prototypes.

Each iteration is one Spark pass over all sites that aggregates per-cluster sums. All unconverged
models share that pass, so fitting nine values of k takes about as many passes as fitting one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from payrank.functions.geometry import squared_distances
from payrank.functions.sums import (
    NUM_LIMBS,
    combine_limbs,
    grouped_sums,
    split_into_limbs,
)
from payrank.operators.spatial.sites import Batch, CandidateEntries, Sites

# Lloyd's algorithm always converges, so exceeding this limit indicates a bug.
MAX_ITERATIONS = 1_000

# Overshooting the mean by half a step still lowers the cost and saves a third of the passes.
OVERRELAXATION = 0.5

# Initializations are evaluated on a small summary of the data before using any Spark passes.
INIT_SAMPLE_SIZE = 512
INIT_RESTARTS = 5
INIT_ITERATIONS = 100


@dataclass(frozen=True)
class FeatureSpace:
    """Indices of the numeric features (compared by squared distance) and categorical features."""

    numbers: tuple[int, ...]
    categories: tuple[int, ...] = ()
    mismatch_cost: float = 1.0

    @property
    def tallies(self) -> int:
        """Number of sums aggregated per cluster."""
        return 1 + NUM_LIMBS * len(self.numbers)

    def costs(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return the cost matrix, with one row per centroid and one column per point."""
        costs = squared_distances(centroids[:, self.numbers], points[:, self.numbers])
        if self.categories:
            mismatches = (
                centroids[:, axis, None] != points[:, axis] for axis in self.categories
            )
            costs += float(self.mismatch_cost) * sum(mismatches, np.int16(0))
        return costs


class CentroidModel(NamedTuple):
    """Assigns each point to its lowest-cost centroid, breaking ties by lowest index."""

    space: FeatureSpace
    positions: np.ndarray

    def assign(self, points: np.ndarray) -> np.ndarray:
        return self.space.costs(points, self.positions).argmin(axis=0)

    def cost(self, points: np.ndarray) -> np.ndarray:
        return self.space.costs(points, self.positions).min(axis=0)


class FitResult(NamedTuple):
    """The `model` that defines the clusters, and the exact centroids of their members."""

    model: CentroidModel
    centres: np.ndarray


def _compute_cluster_sums(
    model: CentroidModel, points: np.ndarray, weights: np.ndarray, limbs: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and the weighted limb sums of its numeric features."""
    labels = model.assign(points)
    k = len(model.positions)
    columns = [np.bincount(labels, weights, k)]
    if model.space.numbers:
        columns.append(grouped_sums(limbs, weights, labels, k))
    return np.hstack([column.reshape(k, -1) for column in columns])


def _update_centroids(model: CentroidModel, cluster_sums: np.ndarray) -> CentroidModel:
    """Move centroids to their cluster means. Empty clusters and category codes are unchanged."""
    positions = model.positions.copy()
    (non_empty,) = np.nonzero(cluster_sums[:, 0])
    weights = cluster_sums[non_empty, :1]
    limb_sums = cluster_sums[non_empty, 1:]
    if model.space.numbers:
        positions[np.ix_(non_empty, model.space.numbers)] = (
            combine_limbs(limb_sums) / weights
        )
    return CentroidModel(model.space, positions)


def _aggregate_cluster_sums(
    sites: Sites, models: Sequence[CentroidModel]
) -> list[np.ndarray]:
    def compute_partial_sums(batch: Batch) -> list[np.ndarray]:
        spaces = {model.space for model in models}
        points = np.asfortranarray(batch.points)
        limbs = {space: split_into_limbs(points[:, space.numbers]) for space in spaces}
        return [
            _compute_cluster_sums(model, points, batch.weights, limbs[model.space])
            for model in models
        ]

    return sites.total(
        compute_partial_sums,
        sum(len(model.positions) * model.space.tallies for model in models),
    )


def run_lloyd(
    sites: Sites, initial_models: Sequence[CentroidModel], max_iterations: int
) -> list[CentroidModel]:
    """Update each model until its centroids stop changing or `max_iterations` is reached."""
    models = list(initial_models)
    active = [
        i for i, model in enumerate(models) if sites.count and len(model.positions)
    ]
    for _ in range(max_iterations):
        if not active:
            break
        previous = {i: models[i] for i in active}
        for i, cluster_sums in zip(
            active, _aggregate_cluster_sums(sites, list(previous.values()))
        ):
            models[i] = _update_centroids(models[i], cluster_sums)
        active = [
            i for i in active if (models[i].positions != previous[i].positions).any()
        ]
    return models


def run_until_converged(
    sites: Sites, initial_models: Sequence[CentroidModel], tolerance: float
) -> list[FitResult]:
    """Iterate until no cluster is empty and the two largest shifts sum to at most `tolerance`.

    No customer is then closer to another cluster's mean than to its own by more than `tolerance`.
    Requires at least as many sites as each model has centroids.
    """
    active, fits = dict(enumerate(initial_models)), {}
    for _ in range(MAX_ITERATIONS):
        if not active:
            return [fits[i] for i in range(len(initial_models))]
        sums_per_model = _aggregate_cluster_sums(sites, list(active.values()))
        for (i, model), cluster_sums in zip(list(active.items()), sums_per_model):
            active[i] = updated = _update_centroids(model, cluster_sums)
            shifts = updated.positions - model.positions
            if not cluster_sums[:, 0].all():
                updated.positions[cluster_sums[:, 0].argmin()] = (
                    _find_highest_cost_site(sites, updated)
                )
            elif np.sort(np.linalg.norm(shifts, axis=1))[-2:].sum() <= tolerance:
                fits[i] = FitResult(model, active.pop(i).positions)
            else:
                updated.positions[:, model.space.numbers] += (
                    OVERRELAXATION * shifts[:, model.space.numbers]
                )
    raise RuntimeError(f"clusters did not settle in {MAX_ITERATIONS} passes")


def _find_highest_cost_site(sites: Sites, model: CentroidModel) -> np.ndarray:
    def score_candidates(batch: Batch) -> CandidateEntries:
        return [((0,), np.arange(len(batch.points)), model.cost(batch.points))]

    return sites.best(score_candidates, keep=1)[(0,)].points[0]


def sample_init_points(sites: Sites, seed: int) -> np.ndarray:
    """Return a weighted sample of site vectors for evaluating initializations."""

    def score_candidates(batch: Batch) -> CandidateEntries:
        return [((0,), np.arange(len(batch.points)), batch.weights)]

    return sites.best(score_candidates, INIT_SAMPLE_SIZE, f"trial points/{seed}")[
        (0,)
    ].points


def build_coreset(
    sites: Sites, space: FeatureSpace, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids and weights of micro-clusters seeded by `sample_init_points`."""
    sample_model = CentroidModel(space, sample_init_points(sites, seed))
    (cluster_sums,) = _aggregate_cluster_sums(sites, [sample_model])
    return _update_centroids(sample_model, cluster_sums).positions, cluster_sums[:, 0]


def choose_initial_centroids(
    space: FeatureSpace, points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> CentroidModel:
    """Return the best of several k-means++ runs on a summary with at least `k` distinct points."""
    rng = np.random.default_rng([seed % 2**32, k])
    limbs = split_into_limbs(points[:, space.numbers])
    trials = []
    for _ in range(INIT_RESTARTS):
        model = _init_kmeans_plus_plus(space, points, weights, k, rng)
        for _ in range(INIT_ITERATIONS):
            model, previous = (
                _update_centroids(
                    model, _compute_cluster_sums(model, points, weights, limbs)
                ),
                model,
            )
            if space.categories:
                _update_modes(model, points, weights, previous.assign(points))
            if np.array_equal(model.positions, previous.positions):
                break
        trials.append(model)
    return min(trials, key=lambda model: (model.cost(points) * weights).sum())


def _update_modes(
    model: CentroidModel, points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> None:
    """Set each non-empty cluster's category codes to its members' most frequent ones, in place."""
    for axis in model.space.categories:
        codes, code_indices = np.unique(points[:, axis], return_inverse=True)
        counts = np.zeros((len(model.positions), len(codes)))
        np.add.at(counts, (labels, code_indices), weights)
        non_empty = counts.any(axis=1)
        model.positions[non_empty, axis] = codes[counts[non_empty].argmax(axis=1)]


def _init_kmeans_plus_plus(
    space: FeatureSpace,
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> CentroidModel:
    selected, sampling_weights = [], weights
    for _ in range(k):
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        selected.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * CentroidModel(space, points[selected]).cost(points)
    return CentroidModel(space, points[selected])
