"""Test the density tree and the average-linkage dendrogram against brute-force references."""

import numpy as np
import pytest

from payrank.operators.clustering import density_tree
from payrank.operators.clustering.average_linkage import Dendrogram
from payrank.operators.clustering.density_tree import (
    DensityTree,
    DensityLevel,
    find_most_stable_radius,
)
from payrank.operators.spatial import regions, strangers
from payrank.workspace import stored
from tests.support import brute_force
from tests.support.comparing import records
from tests.support.plans import get_query_plan
from tests.support.shapes import document, islands, lattice, create_points_df


def stripes(random):
    """Generate realistic points with discrete counts, continuous amounts and many duplicates."""
    bill_counts = np.maximum(random.geometric(0.08, 900), 1)
    unpaid_counts = random.binomial(bill_counts, 0.2)
    amounts = [
        350 * n + random.normal(0, 144 * n**0.5)
        for n in (bill_counts - unpaid_counts, unpaid_counts)
    ]
    points = np.column_stack(
        [
            bill_counts,
            bill_counts - unpaid_counts,
            amounts[0],
            unpaid_counts,
            amounts[1],
        ]
    )
    points[::9] = points[0]
    return points / points.max(axis=0)


def two_specks(random):
    """Generate two tiny, well-separated clusters, so that most regions contain only one of them."""
    return random.random((900, 5)) * 1e-10 + random.integers(0, 2, (900, 1)) * 0.5


def create_customers_df(spark, points):
    return create_points_df(spark, points, np.zeros((len(points), 1), int)).drop(
        "labels"
    )


def positions(rows, documents):
    """Return (left document index, right document index, row) tuples, ordered by step."""
    rows, index_of = sorted(records(rows), key=lambda row: row["step"]), documents.index
    assert [row["step"] for row in rows] == list(range(1, len(rows) + 1))
    return [
        (index_of(row["left_document"]), index_of(row["right_document"]), row)
        for row in rows
    ]


def assert_minimum_spanning_tree(edges, documents, points):
    edges = positions(edges, documents)
    if len(points) < 10:
        assert not edges
        return
    core_radii = np.sort(brute_force.distances(points), axis=1)[:, 9]
    reachability = (
        brute_force.distances(points).clip(core_radii).clip(core_radii[:, None])
    )
    components = np.arange(len(points))
    for left, right, row in edges:
        assert left < right and components[left] != components[right]
        components[components == components[right]] = components[left]
        actual = [row["left_core_radius"], row["right_core_radius"], row["radius"]]
        assert actual == pytest.approx(
            [core_radii[left], core_radii[right], reachability[left, right]], abs=0
        )
    radii = [row["radius"] for *_, row in edges]
    assert radii == pytest.approx(
        brute_force.spanning_tree_weights(reachability), rel=1e-9, abs=0
    )


def assert_average_linkage(merges, documents, points):
    """Validate the merges by replaying them on the full average-linkage distance matrix."""
    merges = positions(merges, documents)
    max_relative_error = 0.0
    assert len(merges) == max(len(points) - 1, 0)
    distances = brute_force.distances(points)
    sizes = np.ones(len(points))
    np.fill_diagonal(distances, np.inf)
    for left, right, row in merges:
        exact_height = distances[left, right]
        assert left < right and row["customers"] == sizes[left] + sizes[right]
        assert exact_height <= 1.05 * distances.min() + 1e-15
        assert (
            row.get("least_height", 0) - 1e-15
            <= exact_height
            <= row.get("greatest_height", 9) + 1e-15
        )
        max_relative_error = max(
            max_relative_error,
            abs(row["height"] - exact_height) / max(exact_height, 1e-12),
        )
        merged_distances = np.average(
            distances[[left, right]], axis=0, weights=sizes[[left, right]]
        )
        distances[left] = distances[:, left] = merged_distances
        distances[right] = distances[:, right] = np.inf
        sizes[left] += sizes[right]
    assert max_relative_error < 0.02


@pytest.mark.parametrize("shape", [lattice, islands, two_specks])
def test_density_tree_cuts_match_dbscan_core_clusters(spark, monkeypatch, shape):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 100)
    monkeypatch.setattr(strangers, "LARGE_PARTY", 30)
    points = shape(np.random.default_rng(3))
    documents = list(map(document, range(len(points))))

    tree = DensityTree.of(create_customers_df(spark, points))

    assert_minimum_spanning_tree(tree.links, documents, points)
    levels = tree.levels()
    assert levels[-1][1:] == (len(points), 1) != levels[-2][1:]
    for radius, num_cores, num_clusters in levels[24:41:16]:
        assignments = enumerate(brute_force.dbscan(points, radius, 10))
        expected = {
            document(i): document(cluster_id)
            for i, (role, cluster_id) in assignments
            if role == "core"
        }
        assert dict(tree.cut(radius).collect()) == expected
        assert (num_cores, num_clusters) == (len(expected), len(set(expected.values())))


def test_finds_nearest_target_for_each_query_at_any_distance(spark, monkeypatch):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 50)
    monkeypatch.setattr(regions, "REGIONS_PER_TASK", 8)
    rng = np.random.default_rng(5)
    targets = rng.random((600, 5))
    queries = rng.random((1_200, 5)) * [6, 1, 1, 1, 3] - 1

    input_dfs = [
        stored(create_customers_df(spark, points)) for points in (queries, targets)
    ]
    result_df = strangers.find_nearest_targets(*input_dfs)

    nearest = brute_force.distances(queries, targets).argmin(axis=1)
    expected = [(document(i), document(target)) for i, target in enumerate(nearest)]
    assert sorted(row[:2] for row in result_df.collect()) == expected


@pytest.mark.parametrize(
    ("counts", "chosen"),
    [
        ([(1, 1), (4, 4), (4, 4), (4, 4), (6, 3), (8, 2), (9, 2), (9, 2), (10, 1)], 6),
        ([(0, 0), (5, 1), (9, 1), (10, 1)], 1),
        ([], None),
    ],
)
def test_selects_radius_with_enough_core_points_and_stable_clusters(counts, chosen):
    assert (
        find_most_stable_radius(
            [DensityLevel(i, *level_counts) for i, level_counts in enumerate(counts)]
        )
        == chosen
    )


@pytest.mark.parametrize("shape", [stripes, lattice, two_specks])
def test_multi_region_merges_approximate_exact_average_linkage(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(regions, "MIN_REGION_ROWS", 100)
    points = shape(np.random.default_rng(3))[:900]

    tree = Dendrogram.of(create_customers_df(spark, points), last_clusters=50)

    assert_average_linkage(tree.merges, list(map(document, range(len(points)))), points)


def test_trees_are_independent_of_partitioning(spark):
    customers_df = create_customers_df(spark, lattice(np.random.default_rng(3)))
    builders = (
        lambda df: Dendrogram.of(df, 400).merges,
        lambda df: DensityTree.of(df).links,
    )
    for build in builders:
        baseline_df = build(customers_df)
        repartitioned_df = build(customers_df.repartition(2))
        assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())


def test_core_radii_scale_task_count_with_neighbours_and_avoid_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(density_tree, "NEIGHBOURS_PER_TASK", 400)
    points = stripes(np.random.default_rng(4))

    sites_df = density_tree._with_core_radii(create_customers_df(spark, points), 10)

    assert "Broadcast" not in get_query_plan(sites_df)
    rows = sites_df.selectExpr(
        "int(fiscaldocument)", "floor", "spark_partition_id()"
    ).collect()
    indices, radii, partition_ids = map(list, zip(*rows))
    assert (
        len(rows) == len(np.unique(points, axis=0))
        and len(set(partition_ids)) == len(rows) // 40
    )
    assert radii == pytest.approx(
        np.sort(brute_force.distances(points), axis=1)[indices, 9]
    )
