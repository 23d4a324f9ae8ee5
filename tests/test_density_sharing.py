"""Tests that the density tree, DBSCAN and connectivity reuse results and compute per region."""

import numpy as np
import pytest

from payrank.operators.clustering import dbscan, density_tree
from payrank.operators.spatial import regions, spanning
from payrank.operators.validity import candidates, connectivity
from payrank.workspace import stored
from tests.support import brute_force
from tests.support.shapes import document, islands, lattice, create_points_df


def create_customers_df(spark, points):
    return create_points_df(spark, points, np.zeros((len(points), 1), int)).drop(
        "labels"
    )


def kruskal_mst(weights):
    """Return the minimum spanning tree's edges, breaking ties by lowest endpoint IDs."""
    components, edges = np.arange(len(weights)), []
    src, dst = np.triu_indices(len(weights), 1)
    for i in np.argsort(weights[src, dst], kind="stable"):
        if components[src[i]] != components[dst[i]]:
            components[components == components[dst[i]]] = components[src[i]]
            edges.append((document(src[i]), document(dst[i])))
    return sorted(edges)


def test_mst_resolves_most_edges_within_regions_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    component_counts = []
    original_search = spanning.nearest_strangers

    def search_spy(packed_regions, local_df):
        component_counts.append(local_df.select("party").distinct().count())
        return original_search(packed_regions, local_df)

    monkeypatch.setattr(spanning, "nearest_strangers", search_spy)
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 250)
    points = np.zeros((900, 5))
    points[:, :2] = np.transpose(
        np.divmod(np.random.default_rng(1).permutation(2_500)[:900], 50)
    )
    points_df = stored(
        create_customers_df(spark, points / 64).selectExpr("*", "1D / 32 AS floor")
    )

    edges = spanning.compute_minimum_spanning_tree(points_df, len(points)).collect()

    assert sorted(edge[:2] for edge in edges) == kruskal_mst(
        brute_force.distances(points).clip(2)
    )
    assert component_counts[0] < len(points) / 3


@pytest.mark.parametrize(("shape", "radius"), [(lattice, 1 / 32), (islands, 0.024)])
def test_dbscan_with_precomputed_core_radii_matches_brute_force(
    spark, monkeypatch, shape, radius
):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 200)
    points = shape(np.random.default_rng(3))
    customers_df = create_customers_df(spark, points)
    core_radii = density_tree.compute_core_radii(customers_df)

    result_df = dbscan.segment_by_density(customers_df, radius, core_radii=core_radii)

    assert sorted(map(tuple, result_df.collect())) == [
        (document(i), role, None if cluster_id is None else document(cluster_id))
        for i, (role, cluster_id) in enumerate(brute_force.dbscan(points, radius, 10))
    ]


def test_compare_methods_runs_one_neighbour_search_for_all_radii(spark, monkeypatch):
    calls = []

    def spy_on(func):
        return lambda *args: calls.append(func) or func(*args)

    monkeypatch.setattr(dbscan, "_find_cores", spy_on(dbscan._find_cores))
    monkeypatch.setattr(
        density_tree, "_with_core_radii", spy_on(density_tree._with_core_radii)
    )
    points = (
        np.random.default_rng(2).random((60, 5)) / 100 + np.arange(60)[:, None] % 3 / 3
    )

    comparison = candidates.compare_methods(
        create_customers_df(spark, points), ["dbscan"]
    )

    assert len(calls) == 1 and (3, "dbscan") in comparison.values


def test_connectivity_penalties_are_preaggregated_per_region(spark):
    rng = np.random.default_rng(5)
    points = rng.random((400, 5))
    labels = rng.integers(0, 2, (400, 11))

    partial_sums = connectivity._compute_penalties(
        create_points_df(spark, points, labels)
    ).collect()

    # One row per region (2), cluster (2) and segmentation (11).
    assert len(partial_sums) == 2 * 2 * 11
    for i, column in enumerate(labels.T):
        penalty = (
            sum(row.penalty for row in partial_sums if row.segmentation == i) / 2_520
        )
        assert penalty == pytest.approx(
            brute_force.connectivity_penalties(points, column).sum()
        )
