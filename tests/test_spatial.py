"""Tests for spatial operators against brute force, on difficult shapes split into many regions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from payrank.functions.geometry import find_nearest_centres, squared_distances
from payrank.operators.clustering.dbscan import segment_by_density
from payrank.operators.clustering.kmeans import POINT_SPACE, segment_by_kmeans
from payrank.operators.clustering.lloyd import CentroidModel, run_until_converged
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial import components, regions, sites
from payrank.operators.spatial.neighbours import (
    find_nearest_customers,
    replicate_within_radius,
    select_representatives,
    with_tie_groups,
)
from payrank.operators.spatial.sites import Sites, filter_by_segmentation
from payrank.operators.spatial.sketch import (
    PORTFOLIO_SAMPLE_SIZES,
    build_portfolio_sketch,
)
from payrank.operators.validity import silhouette
from payrank.operators.validity.connectivity import measure_connectivity
from payrank.operators.validity.dunn import measure_extents
from tests.support import brute_force, laws
from tests.support.comparing import assert_same_rows
from tests.support.shapes import (
    NUM_POINTS,
    document,
    islands,
    lattice,
    sphere,
    create_points_df,
)


@pytest.fixture(params=[lattice, sphere, islands])
def points(request, monkeypatch):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 40)
    monkeypatch.setattr(regions, "REGIONS_PER_TASK", 8)
    return request.param(np.random.default_rng(3))


@pytest.fixture
def labels(points):
    """Return four segmentations: nearest centre, random, one outlier versus the rest, and a single cluster."""
    outlier_index = np.linalg.norm(points - points.mean(axis=0), axis=1).argmax()
    return np.column_stack(
        [
            brute_force.distances(points, points[[1, 101, 200, 400]]).argmin(axis=1),
            np.random.default_rng(4).integers(0, 3, NUM_POINTS),
            np.arange(NUM_POINTS) == outlier_index,
            np.zeros(NUM_POINTS, dtype=int),
        ]
    )


@pytest.fixture
def customers(spark, points, labels):
    return create_points_df(spark, points, labels)


def test_nearest_neighbours_match_brute_force(customers, points):
    documents = [document(i) for i in range(NUM_POINTS)]
    laws.assert_nearest_neighbours(
        find_nearest_customers(customers, 10), documents, points
    )


def test_connectivity_matches_brute_force(customers, points, labels):
    actual = measure_connectivity(customers)
    for i, column in enumerate(labels.T):
        penalties = brute_force.connectivity_penalties(points, column)
        for label in np.unique(column):
            boundary_count, penalty = actual.get((i, label), (0, 0))
            assert boundary_count == (penalties[column == label] > 0).sum()
            assert float(penalty) == pytest.approx(penalties[column == label].sum())


def test_diameters_and_separations_match_brute_force(customers, points, labels):
    actual = measure_extents(Sites.of(customers))
    for i, column in enumerate(labels.T):
        for label, expected in brute_force.diameters_and_separations(
            points, column
        ).items():
            assert tuple(actual[i, label]) == pytest.approx(expected, rel=1e-12)


def test_silhouette_error_bounds_contain_exact_widths(customers, points, labels):
    actual = silhouette.measure_silhouettes(Sites.of(customers), 3, per_cluster=True)
    for i, column in enumerate(labels.T[:3]):
        widths, _ = brute_force.silhouettes(brute_force.distances(points), column)
        for label, cluster in filter_by_segmentation(actual, i).items():
            assert cluster.error <= 0.02
            assert (
                abs(cluster.mean - widths[column == label].mean())
                <= cluster.error + 1e-6
            )


@pytest.mark.parametrize("points", [sphere], indirect=True)
def test_silhouette_is_refined_until_within_tolerance(
    customers, points, labels, monkeypatch
):
    monkeypatch.setattr(silhouette, "FIRST_DRAWS", [(2,)] * 4)
    monkeypatch.setattr(silhouette, "LATER_DRAWS", (300,))

    actual = silhouette.measure_silhouettes(Sites.of(customers), 1, tolerance=0)

    widths, _ = brute_force.silhouettes(brute_force.distances(points), labels[:, 0])
    assert silhouette.Widths.combined(actual.values()).mean == pytest.approx(
        widths.mean(), abs=1e-6
    )


def test_many_small_regions_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 12)
    monkeypatch.setattr(regions, "REGIONS_PER_TASK", 40)
    points = np.random.default_rng(6).random((3_000, 5)) ** 3
    labels = brute_force.distances(points, points[:3]).argmin(axis=1)
    customers_df = create_points_df(spark, points, labels[:, None])

    region_sizes = (
        regions.Regions.of(customers_df, len(points))
        .rows.groupBy("region")
        .count()
        .collect()
    )
    extents = measure_extents(Sites.of(customers_df))
    connectivity = measure_connectivity(customers_df)

    assert len(region_sizes) > 200 and max(size for _, size in region_sizes) <= 24
    for label, expected in brute_force.diameters_and_separations(
        points, labels
    ).items():
        assert tuple(extents[0, label]) == pytest.approx(expected, rel=1e-12)
    penalty = float(sum(cluster.penalty for cluster in connectivity.values()))
    assert penalty == pytest.approx(
        brute_force.connectivity_penalties(points, labels).sum()
    )


def test_near_duplicate_vectors_are_not_replicated_to_every_region(spark):
    rng = np.random.default_rng(7)
    points = rng.random((3_000, 5))
    points[500:] = 0.3 + points[500:] * 1e-10
    labels = rng.integers(0, 2, len(points))
    customers_df = create_points_df(spark, points, labels[:, None])

    representatives_df, row_count = select_representatives(
        with_tie_groups(customers_df, 10), 10
    )
    partitioned = regions.Regions.of(
        representatives_df.selectExpr("*", "weight > 0 AS seeks"), row_count
    )

    assert replicate_within_radius(partitioned, 10, np.inf).filter(
        "seeks"
    ).count() < len(points)
    connectivity = measure_connectivity(
        customers_df.filter(f"fiscaldocument >= '{document(500)}'")
    )
    penalty = float(sum(cluster.penalty for cluster in connectivity.values()))
    assert penalty == pytest.approx(
        brute_force.connectivity_penalties(points[500:], labels[500:]).sum()
    )


@pytest.mark.parametrize("apart", [0.6e-9, 0.01 + 0.6e-9])
def test_nearly_tied_vectors_keep_their_exact_neighbours(spark, apart):
    sizes = [11 if apart < 1e-9 else 4, 11, 50]
    points = np.full((sum(sizes), 5), 0.25)
    points[:, 0] += np.repeat([apart, 0, 0.19e-9], sizes)
    labels = np.repeat([[1, 1], [0, 0], [0, 0]], sizes, axis=0)
    customers_df = create_points_df(spark, points, labels)
    documents = list(map(document, range(len(points))))

    actual = filter_by_segmentation(measure_connectivity(customers_df), 0)

    expected = brute_force.connectivity_penalties(points, labels[:, 0]).sum()
    assert float(sum(cluster.penalty for cluster in actual.values())) == pytest.approx(
        expected
    )
    assert expected > 4
    neighbours_df = find_nearest_customers(customers_df, 10).filter(
        f"fiscaldocument = '{documents[0]}'"
    )
    expected_neighbours = {
        documents[i] for i in brute_force.nearest_neighbours(points)[0]
    }
    assert {
        row.neighbour_document for row in neighbours_df.collect()
    } == expected_neighbours


@pytest.mark.parametrize(("radius", "min_neighbours"), [(1 / 32, 10), (0.024, 3)])
def test_dbscan_matches_brute_force(customers, points, radius, min_neighbours):
    actual_df = segment_by_density(customers.drop("labels"), radius, min_neighbours)
    assert [tuple(row) for row in actual_df.orderBy("fiscaldocument").collect()] == [
        (document(i), role, None if root_index is None else document(root_index))
        for i, (role, root_index) in enumerate(
            brute_force.dbscan(points, radius, min_neighbours)
        )
    ]


def test_sketch_is_bounded_and_preserves_count_mean_and_variance(customers, points):
    sketch = build_portfolio_sketch(Sites.of(customers.drop("labels")))
    offsets = sketch.centroids - points.mean(axis=0)
    sum_of_squares = sketch.weights @ ((offsets**2).sum(axis=1) + sketch.variances)

    assert len(sketch.weights) == min(
        sum(PORTFOLIO_SAMPLE_SIZES), len(np.unique(points, axis=0))
    )
    assert sketch.weights.sum() == NUM_POINTS
    assert sketch.weights @ offsets == pytest.approx(np.zeros(5), abs=1e-10)
    assert sum_of_squares == pytest.approx(points.var(axis=0).sum() * NUM_POINTS)


@pytest.mark.parametrize("points", [sphere], indirect=True)
def test_kmeans_is_identical_under_any_partitioning(customers, configure, monkeypatch):
    baseline = segment_by_kmeans(customers.drop("labels"), [3], seed=1).toArrow()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    monkeypatch.setattr(sites, "MAX_DIRECT_NUMBERS", 0)
    monkeypatch.setattr(sites, "MIN_SITES_PER_TASK", 300)
    repartitioned = segment_by_kmeans(
        customers.drop("labels").repartition(17), [3], seed=1
    ).toArrow()
    assert baseline.sort_by("fiscaldocument").equals(
        repartitioned.sort_by("fiscaldocument")
    )


@pytest.mark.parametrize("points", [islands], indirect=True)
def test_empty_clusters_are_reseeded(customers, points):
    degenerate_model = CentroidModel(
        POINT_SPACE, np.array([[0.3] * 5, [0.3] * 5, [9.0] * 5])
    )
    (fit,) = run_until_converged(
        Sites.of(customers.drop("labels")), [degenerate_model], tolerance=0.001
    )
    assert set(fit.model.assign(points)) == {0, 1, 2}


@pytest.mark.parametrize("batch", [2, 10_000])
def test_connected_components_of_chain_star_and_self_loop(spark, configure, batch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    chain = np.random.default_rng(5).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 150) for leaf in range(100, 150)),
        (200, 200),
    ]
    roots = components.connected_components(
        create_literal_table(spark, edges, "node long, other long")
    )

    nodes = [(node // 100, node) for node in [*chain, *range(100, 151), 200]]
    resolved_df = components.replace_with_roots(
        create_literal_table(spark, nodes, "shape int, at long"), "at", roots
    )
    assert_same_rows(
        resolved_df.distinct().select("shape"), [{"shape": shape} for shape in range(3)]
    )
    assert resolved_df.select("at").distinct().count() == 3


COORDINATES = st.sampled_from([0.0, 1e-13, 0.25, 0.5, 0.5 + 1e-12, 0.75, 1.0])


@settings(deadline=None, database=None)
@given(
    arrays(float, (20, 3), elements=COORDINATES),
    arrays(float, (7, 3), elements=COORDINATES),
)
def test_fast_nearest_centre_matches_exact_distances_including_ties(vectors, centres):
    assert (
        find_nearest_centres(vectors, centres)
        == squared_distances(vectors, centres).argmin(axis=1)
    ).all()
