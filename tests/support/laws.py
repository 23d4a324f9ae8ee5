"""Invariant checks for results whose exact values depend on implementation choices."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from payrank.conventions import TIER_LABELS
from payrank.operators.indicators import INDICATORS
from tests.support import brute_force
from tests.support.comparing import (
    assert_same_rows,
    group_rows_by,
    select_columns,
    records,
)


def assert_valid_tiers(values, ranks, num_tiers, higher_is_better):
    """Assert that tiers are ordered intervals and each value is nearest to its own tier's mean."""
    values, ranks = np.array(values, dtype=float), np.array(ranks, dtype=int)
    expected_ranks = range(1, min(num_tiers, len(set(values))) + 1)
    assert set(ranks) == set(expected_ranks)
    if not len(values):
        return
    tiers = [values[ranks == rank] for rank in expected_ranks]
    for better, worse in pairwise(tiers):
        assert (
            better.min() > worse.max()
            if higher_is_better
            else better.max() < worse.min()
        )
    dist_to_means = np.abs(values[:, None] - [tier.mean() for tier in tiers])
    assert (
        dist_to_means[np.arange(len(values)), ranks - 1]
        <= dist_to_means.min(axis=1) + 1e-9
    ).all()


def assert_valid_score_card(rows, expected_scores, labels=TIER_LABELS):
    """Assert that the rows have the expected scores and valid tiers."""
    rows = records(rows)
    assert_same_rows(
        select_columns(rows, expected_scores.column_names), expected_scores
    )
    for indicator in INDICATORS:
        values = [row[indicator.column] for row in rows]
        ranks = [labels.index(row[indicator.tier]) + 1 for row in rows]
        assert_valid_tiers(values, ranks, len(labels), indicator.higher_is_better)


def assert_valid_partition(features, clusters, k):
    """Assert that cluster IDs are 1 to min(k, distinct rows) and identical rows share a cluster."""
    features = [tuple(row) for row in features]
    assert set(clusters) == set(range(1, min(k, len(set(features))) + 1))
    assert len(set(zip(features, clusters))) == len(set(features))


def assert_nearest_neighbours(rows, documents, points):
    """Assert that each point has distinct neighbours at the true top-10 distances, nearest first."""
    dist = brute_force.distances(points)
    index_by_doc = {doc: i for i, doc in enumerate(documents)}
    rows_by_doc = group_rows_by(
        sorted(records(rows), key=lambda row: row["position"]), "fiscaldocument"
    )
    assert rows_by_doc.keys() == index_by_doc.keys()
    for document, expected_indices in zip(
        documents, brute_force.nearest_neighbours(points)
    ):
        _, positions, neighbours, distances = zip(
            *(row.values() for row in rows_by_doc[document])
        )
        dist_from_doc = dist[index_by_doc[document]]
        assert positions == tuple(range(1, len(expected_indices) + 1))
        assert len(set(neighbours) - {document}) == len(expected_indices)
        assert (
            list(distances)
            == sorted(distances)
            == [dist_from_doc[index_by_doc[doc]] for doc in neighbours]
        )
        assert np.allclose(
            distances, dist_from_doc[expected_indices], rtol=0, atol=1e-9
        )


def assert_kmeans_converged(points, clusters, k):
    """Assert that k-means has converged and return each point's distance to its centroid."""
    assert_valid_partition(points, clusters, k)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)]
    )
    dist_to_centroids = brute_force.distances(points, centroids)
    assigned_dist = dist_to_centroids[np.arange(len(points)), clusters - 1]
    assert (assigned_dist <= dist_to_centroids.min(axis=1) + 0.001).all()
    return assigned_dist


def assert_valid_hierarchy(points, levels):
    """Assert that each level splits one cluster into two separated ones and the last is compact."""
    levels = {1: np.ones(len(points), dtype=int)} | levels
    for k, clusters in levels.items():
        assert_valid_partition(points, clusters, k)

    dist = brute_force.distances(points)
    for coarse, fine in pairwise(levels.values()):
        parents = dict(zip(fine, coarse))
        assert set(parents.items()) == set(zip(fine, coarse))
        ((split_cluster, _),) = Counter(parents.values()).most_common(1)
        left, right = (
            fine == child
            for child, parent in parents.items()
            if parent == split_cluster
        )
        within_dist_sum = sum(dist[mask][:, mask].sum() for mask in (left, right))
        num_pairs = sum(mask.sum() * (mask.sum() - 1) for mask in (left, right))
        assert dist[left][:, right].mean() * num_pairs >= within_dist_sum

    reference_labels = brute_force.average_linkage(points, max(levels))
    actual_sse = brute_force.sum_of_squares(points, levels[max(levels)])
    assert (
        actual_sse
        <= 1.25 * brute_force.sum_of_squares(points, reference_labels) + 1e-20
    )


def _assert_modes_are_most_frequent(categories, clusters, modes):
    for cluster in np.unique(clusters):
        (cluster_modes,) = np.unique(modes[clusters == cluster], axis=0)
        for values, mode in zip(categories[clusters == cluster].T, cluster_modes):
            assert Counter(values)[mode] == max(Counter(values).values())


def assert_kmodes_converged(categories, result):
    """Assert that k-modes (k=3) has correct modes and assigns each row to its nearest cluster."""
    centroids = np.unique(result["modes"], axis=0)
    assert_valid_partition(categories, result["cluster"], 3)
    _assert_modes_are_most_frequent(categories, result["cluster"], result["modes"])
    assert len(centroids) == result["cluster"].max()
    assert (result["mismatches"] == (categories != result["modes"]).sum(axis=1)).all()
    assert (
        result["mismatches"]
        == (categories[:, None] != centroids).sum(axis=2).min(axis=1)
    ).all()


def assert_kprototypes_converged(points, categories, result):
    """Assert that k-prototypes (k=3) has correct means and modes and minimum-cost assignments."""
    clusters = result["cluster"]
    assert_valid_partition(np.hstack([points, categories]), clusters, 3)
    _assert_modes_are_most_frequent(categories, clusters, result["modes"])
    for cluster in np.unique(clusters):
        is_member = clusters == cluster
        centroid = points[is_member].mean(axis=0)
        modes = result["modes"][is_member][0]
        costs = ((points - centroid) ** 2).sum(axis=1) + 0.05 * (
            categories != modes
        ).sum(axis=1)
        assert np.allclose(result["centre"][is_member], centroid, rtol=0, atol=1e-12)
        assert result["cost"][is_member] == pytest.approx(costs[is_member], abs=1e-12)
        assert (result["cost"] <= costs + 0.001).all()


def assert_validity_measures(metrics, points, labels):
    """Assert that connectivity, Dunn index and silhouette match their brute-force values."""
    widths, _ = brute_force.silhouettes(brute_force.distances(points), labels)
    assert metrics["connectivity"] == pytest.approx(
        brute_force.connectivity_penalties(points, labels).sum()
    )
    assert metrics["dunn"] == pytest.approx(brute_force.dunn(points, labels))
    assert metrics["silhouette"] == pytest.approx(widths.mean(), abs=0.02)
