"""K-medoids clustering, where each cluster centre is an actual customer.

Partitioning around medoids (PAM; Kaufman and Rousseeuw, 1990) compares all pairs, so it is only
used for initialization, on the portfolio sketch. Each refinement round then uses Spark to sample
candidates near each cluster's geometric median and far from all medoids, and to evaluate every swap
on all customers. The best update is applied each round until the total distance stops improving.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import group_indices_by_label, squared_distances
from payrank.functions.vectors import squared_distance_between
from payrank.operators.clustering.labelling import (
    filter_feasible_sizes,
    assign_clusters_per_size,
)
from payrank.operators.features import FEATURES
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Batch, CandidateEntries, Sites
from payrank.operators.spatial.sketch import Sketch, build_portfolio_sketch

MEDIAN_ITERATIONS = 20

# Each round samples this many customers near each median, and as many from each whole cluster.
NUM_CANDIDATES = 2

# Stop refining a model once a round reduces its total distance by less than this fraction.
MIN_RELATIVE_IMPROVEMENT = 0.002


class Medoids(NamedTuple):
    """Medoids sorted by ascending document, which is also the tie-breaking order."""

    documents: list[str]
    points: np.ndarray

    @classmethod
    def of(cls, documents: Sequence[str], points: Sequence[np.ndarray]) -> "Medoids":
        order = sorted(range(len(documents)), key=documents.__getitem__)
        return cls([documents[i] for i in order], np.array(points)[order])

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distances(self.points, points))

    def assign(self, points: np.ndarray) -> np.ndarray:
        return self.distances(points).argmin(axis=0)


class MedoidSearch(NamedTuple):
    """Medoid refinement state. Distances are quantized to whole `unit`s so their sums are exact."""

    medoids: Medoids
    medians: np.ndarray
    unit: float


def fit_medoids(
    sites: Sites, sizes: Sequence[int], seed: int, sketch: Sketch | None = None
) -> list[Medoids]:
    """Fit one set of medoids per feasible k."""
    if not sizes:
        return []
    sketch = sketch or build_portfolio_sketch(sites, seed)
    anchors = sketch.anchors
    # On average, a cell's customers are slightly farther from any point than their centroid is.
    sq_distances = (
        squared_distances(anchors.points, sketch.centroids) + sketch.variances / 2
    )
    costs = np.sqrt(sq_distances) * sketch.weights
    greedy_indices = _pam_build(costs, max(sizes))
    initial_models = [
        Medoids.of([anchors.documents[i] for i in selected], anchors.points[selected])
        for selected in (_pam_swap(costs, greedy_indices[:k]) for k in sizes)
    ]
    mean_costs = [
        costs[greedy_indices[:k]].min(axis=0).sum() / sketch.weights.sum()
        for k in sizes
    ]
    searches = [
        MedoidSearch(
            model,
            _compute_geometric_medians(sketch, model),
            unit=max(mean_cost, 1e-100) / 2**20,
        )
        for model, mean_cost in zip(initial_models, mean_costs)
    ]
    return refine_medoids(sites, searches, seed)


def _pam_build(costs: np.ndarray, k: int) -> list[int]:
    """Greedily select `k` candidates (rows) to minimize the total cost over cells (columns)."""
    selected = []
    min_costs = np.full(costs.shape[1], np.inf)
    for _ in range(k):
        totals = np.minimum(costs, min_costs).sum(axis=1)
        totals[selected] = np.inf
        selected.append(int(totals.argmin()))
        min_costs = np.minimum(min_costs, costs[selected[-1]])
    return selected


def _pam_swap(costs: np.ndarray, selected: list[int]) -> list[int]:
    """Repeatedly apply the best medoid-candidate swap until no swap lowers the cost."""
    while len(selected) > 1:
        membership = costs[selected].argmin(axis=0)[:, None] == np.arange(len(selected))
        nearest, second_nearest = np.sort(costs[selected], axis=0)[:2]
        costs_after_add = np.minimum(costs, nearest)
        removal_loss = (
            np.minimum(costs, second_nearest) - costs_after_add
        ) @ membership.astype(float)
        totals = costs_after_add.sum(axis=1, keepdims=True) + removal_loss
        totals[selected] = np.inf
        swap_in, swap_out = np.unravel_index(totals.argmin(), totals.shape)
        if totals[swap_in, swap_out] >= nearest.sum() * (1 - 1e-12):
            break
        selected[swap_out] = int(swap_in)
    return selected


def refine_medoids(
    sites: Sites, searches: Sequence[MedoidSearch], seed: int
) -> list[Medoids]:
    """Swap medoids until the cost converges. All models share each round's two Spark passes."""
    results = {}
    active = dict(enumerate(searches))
    round_num = 0
    while active:
        current = list(active.values())
        round_num = round_num + 1
        candidate_sets = _sample_candidates(
            sites, current, f"medoid round {round_num}/{seed}"
        )
        evaluations = zip(
            list(active),
            current,
            candidate_sets,
            _evaluate_candidates(sites, current, candidate_sets),
        )
        for i, search, candidates, (costs, medians) in evaluations:
            results[i], improvement = _apply_best_update(
                search.medoids, candidates, costs
            )
            active[i] = search._replace(medoids=results[i], medians=medians)
            if improvement < MIN_RELATIVE_IMPROVEMENT:
                del active[i]
    return [results[i] for i in range(len(searches))]


def _sample_candidates(
    sites: Sites, searches: Sequence[MedoidSearch], salt: str
) -> list[Medoids]:
    """Return each model's current medoids followed by the customers sampled as swap candidates."""

    def score_candidates(batch: Batch) -> CandidateEntries:
        for model_idx, (medoids, medians, unit) in enumerate(searches):
            distances = medoids.distances(batch.points)
            for cluster, members in group_indices_by_label(distances.argmin(axis=0)):
                yield (model_idx, cluster, 0), members, batch.weights[
                    members
                ] * distances[cluster, members]
            sq_distances = squared_distances(medians, batch.points) / unit**2
            for median_idx, neighbours in group_indices_by_label(
                sq_distances.argmin(axis=0)
            ):
                yield (model_idx, median_idx, 1), neighbours, (
                    1 + sq_distances[median_idx, neighbours]
                ) ** -8.0

    samples = sorted(sites.best(score_candidates, NUM_CANDIDATES, salt).items())
    candidate_sets = []
    for model_idx, search in enumerate(searches):
        model_samples = (
            sample for group_key, sample in samples if group_key[0] == model_idx
        )
        documents, points = zip(search.medoids, *model_samples)
        candidate_sets.append(Medoids(sum(documents, []), np.vstack(points)))
    return candidate_sets


def _evaluate_candidates(
    sites: Sites, searches: Sequence[MedoidSearch], candidate_sets: Sequence[Medoids]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each model's candidate costs and its medians after one Weiszfeld step.

    There are two costs per candidate and cluster. The first is the total distance from that
    cluster's members to the candidate. The second is the overall cost if the candidate replaces
    that cluster's medoid and every customer is reassigned to the nearest medoid.
    """

    def compute_partial_sums(batch: Batch) -> list[np.ndarray]:
        sums = []
        for (medoids, medians, unit), candidates in zip(searches, candidate_sets):
            distances = np.rint(candidates.distances(batch.points) / unit)
            k = len(medoids.points)
            membership = (
                np.eye(k)[distances[:k].argmin(axis=0)] * batch.weights[:, None]
            )
            nearest, second_nearest, *_ = *np.sort(distances[:k], axis=0), np.inf
            costs_after_add = np.minimum(distances, nearest)
            swap_costs = (
                costs_after_add @ batch.weights[:, None]
                + (np.minimum(distances, second_nearest) - costs_after_add) @ membership
            )
            median_distances = np.sqrt(squared_distances(medians, batch.points))
            weiszfeld_weights = (
                np.eye(k)[median_distances.argmin(axis=0)].T
                * batch.weights
                / (median_distances + unit)
            )
            sums += [
                np.vstack([distances @ membership, swap_costs]),
                weiszfeld_weights @ np.insert(batch.points, 0, 1, 1),
            ]
        return sums

    totals = sites.total(compute_partial_sums)
    return [
        (
            np.array(np.split(costs, 2)),
            weiszfeld_sums[:, 1:] / np.maximum(weiszfeld_sums[:, :1], 1e-100),
        )
        for costs, weiszfeld_sums in zip(totals[::2], totals[1::2])
    ]


def _apply_best_update(
    medoids: Medoids, candidates: Medoids, costs: np.ndarray
) -> tuple[Medoids, float]:
    """Recentre all clusters or swap one medoid; return the best result and its relative gain."""
    (cluster_costs, swap_costs), k = costs, len(medoids.points)
    selected, cost = np.arange(k), cluster_costs.trace()
    swap_in, swap_out = np.unravel_index(swap_costs.argmin(), swap_costs.shape)
    options = [
        (np.where(selected == swap_out, swap_in, selected), swap_costs.min()),
        (cluster_costs.argmin(axis=0), cluster_costs.min(axis=0).sum()),
    ]
    for option, new_cost in options:
        if new_cost < cost and len(np.unique(candidates.points[option], axis=0)) == k:
            selected, cost = option, new_cost
    documents = [candidates.documents[i] for i in selected]
    improvement = (cluster_costs.trace() - cost) / max(cost, 1)
    return Medoids.of(documents, candidates.points[selected]), improvement


def _compute_geometric_medians(sketch: Sketch, model: Medoids) -> np.ndarray:
    """Estimate each cluster's geometric median with Weiszfeld's algorithm on its sketch cells."""
    medians = model.points.copy()
    for cluster, cells in group_indices_by_label(model.assign(sketch.centroids)):
        centroids = sketch.centroids[cells]
        for _ in range(MEDIAN_ITERATIONS):
            sq_distances = np.square(centroids - medians[cluster]).sum(axis=1)
            weiszfeld_weights = sketch.weights[cells] / np.sqrt(
                sq_distances + sketch.variances[cells] / 2 + 1e-30
            )
            medians[cluster] = weiszfeld_weights @ centroids / weiszfeld_weights.sum()
    return medians


def segment_by_medoids(
    customers: DataFrame, sizes: Iterable[int], seed: int
) -> DataFrame:
    """Return the nearest medoid's document and the `distance` to it for each customer and `k`."""
    sites = Sites.of(customers)
    sizes = filter_feasible_sizes(sizes, sites.count)
    models = fit_medoids(sites, sizes, seed)
    medoid_rows = [
        (k, cluster, document, point.tolist())
        for k, model in zip(sizes, models)
        for cluster, (document, point) in enumerate(zip(*model), start=1)
    ]
    schema = "k int, cluster int, medoid_document string, medoid array<double>"
    medoids_df = create_literal_table(customers.sparkSession, medoid_rows, schema)
    distance = F.sqrt(squared_distance_between(FEATURES, "medoid", sites.dimensions))
    return (
        assign_clusters_per_size(customers, models, sizes)
        .join(F.broadcast(medoids_df), ["k", "cluster"])
        .select(DOCUMENT_COLUMN, "k", "medoid_document", distance.alias("distance"))
    )
