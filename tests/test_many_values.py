"""Tests for the clustering models on synthetic high-cardinality vectors and categories."""

import numpy as np
import pytest

from payrank.operators.clustering import medoids
from payrank.operators.clustering.factors import Correspondence
from payrank.operators.clustering.hierarchy import segment_by_tree
from payrank.operators.clustering.prototypes import (
    segment_by_modes,
    segment_by_prototypes,
)
from payrank.operators.features import CATEGORY_COLUMNS
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Sites
from payrank.operators.validity.candidates import compare_methods
from tests.support import brute_force, laws
from tests.support.comparing import columns_by_document, group_rows_by, records


def make_document_ids(rows):
    return [f"{i:05}" for i in range(len(rows))]


def create_customers_df(spark, points, categories=None):
    categories = np.full((len(points), 4), "") if categories is None else categories
    rows = zip(make_document_ids(points), points.tolist(), *categories.T.tolist())
    schema = "fiscaldocument string, features array<double>"
    schema += "".join(f", {name} string" for name in CATEGORY_COLUMNS)
    return create_literal_table(spark, rows, schema).repartition(4).checkpoint()


def group_by_cluster_count(result_df, points):
    levels = sorted(group_rows_by(result_df, "k").items())
    return {
        k: columns_by_document(rows, make_document_ids(points)) for k, rows in levels
    }


@pytest.fixture(scope="module")
def points():
    """Generate points whose variance grows with magnitude (like bill counts), plus outliers."""
    rng = np.random.default_rng(1)
    samples = rng.random((4_200, 1)) ** 2 * rng.normal(0.6, 0.1, (4_200, 5))
    samples[:8] = rng.random((8, 5))
    return samples


def test_hierarchical_clustering_satisfies_invariants(spark, points):
    levels = group_by_cluster_count(
        segment_by_tree(create_customers_df(spark, points), range(2, 11)), points
    )
    laws.assert_valid_hierarchy(
        points, {k: level["cluster"] for k, level in levels.items()}
    )


def test_hierarchical_clustering_separates_nearly_identical_vectors(spark):
    points = np.array(
        [[0.5] * 5, [np.nextafter(0.5, 1)] * 5, [0, 0, 0, 0, 1e-30], [0.0] * 5]
    )
    levels = group_by_cluster_count(
        segment_by_tree(create_customers_df(spark, points), [4]), points
    )
    assert sorted(levels[4]["cluster"]) == [1, 2, 3, 4]


def test_kmedoids_cost_is_close_to_full_pam_even_with_poor_initialization(
    spark, points
):
    customers_df = create_customers_df(spark, points)
    pam_cost = brute_force.pam_cost(points, 6)
    outliers = medoids.Medoids(make_document_ids(points)[:6], points[:6])
    poor_init = medoids.MedoidSearch(outliers, outliers.points, unit=1e-7)

    (result,) = group_by_cluster_count(
        medoids.segment_by_medoids(customers_df, [6], seed=1), points
    ).values()
    (refined,) = medoids.refine_medoids(Sites.of(customers_df), [poor_init], seed=1)

    assert result["distance"].sum() <= 1.02 * pam_cost
    assert refined.distances(points).min(axis=0).sum() <= 1.1 * pam_cost


def make_categories(num_states, num_debt_flags, num_rows):
    """Generate categories with one row per state and the remaining rows skewed to a few states."""
    rng = np.random.default_rng(2)
    state_codes = np.concatenate(
        [np.arange(num_states), rng.geometric(0.2, num_rows - num_states)]
    )
    other_codes = rng.integers(0, [3, 5, num_debt_flags], (num_rows, 3))
    return np.insert(other_codes, 2, state_codes, axis=1).astype(str)


def test_kmodes_and_kprototypes_converge_with_6000_states(spark, points):
    points = np.vstack([points, points])
    categories = make_categories(6_000, 3, 8_400)
    customers_df = create_customers_df(spark, points, categories)
    document_ids = make_document_ids(points)

    result = columns_by_document(segment_by_modes(customers_df, 3, 1), document_ids)
    laws.assert_kmodes_converged(categories, result)
    result = columns_by_document(
        segment_by_prototypes(customers_df, 3, 1), document_ids
    )
    laws.assert_kprototypes_converged(points, categories, result)


@pytest.mark.parametrize(
    ("states", "debt_flags", "size"), [(6_000, 3, 8_400), (90, 60, 400)]
)
def test_correspondence_finds_principal_axes_at_high_cardinality(
    spark, states, debt_flags, size
):
    categories = make_categories(states, debt_flags, size)
    customers_df = create_customers_df(spark, np.zeros((size, 1)), categories)

    analysis = Correspondence.of(customers_df)

    # States contribute only through their low-rank cross-tabulation with the other attributes.
    _, state_codes, counts = np.unique(
        categories[:, 2], return_inverse=True, return_counts=True
    )
    one_hot = np.hstack(
        [column[:, None] == np.unique(column) for column in categories.T[[0, 1, 3]]]
    )
    one_hot = one_hot / np.sqrt(one_hot.sum(axis=0))
    crosstab = np.array(
        [np.bincount(state_codes, column) for column in one_hot.T]
    ) / np.sqrt(counts)
    r_factor = np.linalg.qr(crosstab.T, mode="r")
    burt = (
        np.block([[one_hot.T @ one_hot, r_factor.T], [r_factor, np.eye(len(r_factor))]])
        / 4
    )
    assert analysis.inertias == pytest.approx(
        np.linalg.eigvalsh(burt)[[-2, -3]], abs=1e-10
    )

    coordinates = columns_by_document(
        analysis.place(customers_df, ["1", "2"]), make_document_ids(categories)
    )
    rows = records(analysis.table())
    assert len(rows) == 2 * (states + one_hot.shape[1])
    for row in rows[::20]:
        in_category = (
            categories[:, CATEGORY_COLUMNS.index(row["attribute"])] == row["category"]
        )
        expected = coordinates[str(row["dimension"])][in_category].mean() / np.sqrt(
            row["inertia"]
        )
        assert row["customers"] == in_category.sum()
        assert row["coordinate"] == pytest.approx(expected, abs=1e-9)


def test_dbscan_candidate_includes_all_twelve_clusters_and_noise(spark):
    corners = (np.arange(14)[:, None] >> np.arange(5) & 1) * 0.9
    true_labels = np.repeat(np.arange(14), [15] * 12 + [1, 1])
    points = (
        corners[true_labels]
        + np.random.default_rng(3).random((len(true_labels), 5)) * 0.01
    )

    comparison = compare_methods(create_customers_df(spark, points), ["dbscan"])

    assert list(comparison.values) == [(13, "dbscan")]
    clusters = columns_by_document(
        comparison.chosen_labels(), make_document_ids(points)
    )["cluster"]
    assert (clusters == np.minimum(true_labels + 1, 13)).all()


def test_distinct_dbscan_clusterings_with_same_k_are_all_candidates(spark):
    # The point at 0.05 is noise at the smallest radius and joins the first cluster at the other two.
    points = np.zeros((32, 5))
    points[:, 0] = [0.0] * 15 + [0.9] * 15 + [0.05, 0.5]

    comparison = compare_methods(create_customers_df(spark, points), ["dbscan"])

    assert list(comparison.values) == [(3, "dbscan"), (3, "dbscan_0.06")]
    assert comparison.chosen() == (3, "dbscan_0.06")
