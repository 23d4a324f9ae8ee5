"""Tests for rule-based cluster assignment by saved models, and drift. All data is synthetic."""

import math
from collections import Counter
from datetime import date
from functools import partial

import numpy as np
import pytest

from payrank.conventions import DOCUMENT_COLUMN
from payrank.ml.segmentation import SegmentationSelector, SegmentationModel
from payrank.operators.clustering.prototypes import MISMATCH_COST
from payrank.operators.clustering.rules import LABEL, RULES_BY_METHOD, DensityRule
from payrank.operators.features import CATEGORY_COLUMNS, FEATURES
from payrank.operators.scoring import SCORE
from payrank.operators.small_tables import create_literal_table
from payrank.operators.validity.drift import measure_cluster_drift
from payrank.plans.validation import stored_model_drift
from payrank.workspace import run_concurrently
from tests.support import brute_force

CATEGORIES_BY_CENTRE = {
    0.2: "F 0-29 SP SIM",
    0.5: "M 30-44 RJ NA",
    0.8: "NA 60+ MG NÃO",
}
FITTED, NEW = 93, 60


def make_synthetic_customers():
    """Generate training data (three dense clusters, three outliers), then increasingly distant new customers."""
    rng = np.random.default_rng(5)
    centres = np.resize(list(CATEGORIES_BY_CENTRE), FITTED + NEW)
    spreads = np.concatenate(
        [[0.004] * (FITTED - 3), [0.15] * 3, np.geomspace(0.002, 0.4, NEW)]
    )
    points = centres[:, None] + spreads[:, None] * rng.uniform(-1, 1, (len(centres), 5))
    values = np.array([CATEGORIES_BY_CENTRE[centre].split() for centre in centres])
    is_swapped = (
        rng.random(values.shape) < np.repeat([0.1, 0.5], [FITTED, NEW])[:, None]
    )
    values = np.where(is_swapped, rng.permuted(values, axis=0), values)
    values[FITTED::4, CATEGORY_COLUMNS.index("nm_uf")] = "XX"
    return points, values


POINTS, VALUES = make_synthetic_customers()


@pytest.fixture(scope="module")
def placed(spark, tmp_path_factory):
    """Map each method to its reloaded model and that model's cluster assignments for all customers."""
    rows = [
        (f"{i:03}", point, sum(point) / 5, *category_values)
        for i, (point, category_values) in enumerate(
            zip(POINTS.tolist(), VALUES.tolist())
        )
    ]
    category_ddl = ", ".join(f"{name} string" for name in CATEGORY_COLUMNS)
    ddl = f"{DOCUMENT_COLUMN} string, {FEATURES} array<double>, {SCORE} double, {category_ddl}"
    train_df, all_df = (
        create_literal_table(spark, subset, ddl) for subset in (rows[:FITTED], rows)
    )
    model_dir = tmp_path_factory.mktemp("models")

    def fit_and_assign(method):
        SegmentationSelector([method], [3]).fit(train_df).save(f"{model_dir}/{method}")
        model = SegmentationModel.load(f"{model_dir}/{method}")
        assignments = sorted(
            model.transform(all_df).select(DOCUMENT_COLUMN, "cluster").collect()
        )
        return model, np.array([cluster for _, cluster in assignments])

    return dict(
        zip(
            RULES_BY_METHOD,
            run_concurrently(
                spark, *(partial(fit_and_assign, method) for method in RULES_BY_METHOD)
            ),
        )
    )


def assert_min_cost_assignment(clusters, costs):
    """Assert that each customer is in a minimum-cost cluster (a 1-based column of `costs`)."""
    assigned_costs = costs[np.arange(len(clusters)), clusters - 1]
    assert assigned_costs == pytest.approx(costs.min(axis=1), abs=1e-3)
    assert set(clusters[FITTED:]) == {1, 2, 3}


def squared_distances_to_centroids(points, clusters):
    centroids = [
        points[:FITTED][clusters[:FITTED] == cluster_id].mean(axis=0)
        for cluster_id in (1, 2, 3)
    ]
    return brute_force.distances(points, np.array(centroids)) ** 2


def project_onto_principal_components(matrix):
    centred = matrix - matrix[:FITTED].mean(axis=0)
    return centred @ np.linalg.svd(centred[:FITTED]).Vh[:2].T


@pytest.mark.parametrize("method", RULES_BY_METHOD)
def test_loaded_model_preserves_training_assignments(placed, method):
    model, clusters = placed[method]
    members = sorted(model.tables.members.collect())
    assert list(clusters[:FITTED]) == [row.cluster for row in members]
    assert len(clusters) == FITTED + NEW


@pytest.mark.parametrize(
    ("method", "weights"), [("kmodes", (0, 1)), ("kprototypes", (1, MISMATCH_COST))]
)
def test_new_customers_are_assigned_to_min_cost_prototype(placed, method, weights):
    _, clusters = placed[method]
    members = [
        VALUES[:FITTED][clusters[:FITTED] == cluster_id] for cluster_id in (1, 2, 3)
    ]
    modes = [
        [Counter(column).most_common(1)[0][0] for column in cluster_values.T]
        for cluster_values in members
    ]
    mismatches = (VALUES[:, None] != np.array(modes)).sum(axis=2)
    assert_min_cost_assignment(
        clusters,
        np.dstack([squared_distances_to_centroids(POINTS, clusters), mismatches])
        @ weights,
    )


def test_new_customers_are_projected_onto_fitted_components(placed):
    _, clusters = placed["pca"]
    assert_min_cost_assignment(
        clusters,
        squared_distances_to_centroids(
            project_onto_principal_components(POINTS), clusters
        ),
    )


def test_unseen_category_is_imputed_with_attribute_mean(placed):
    _, clusters = placed["mca"]
    blocks = []
    for column in VALUES.T:
        one_hot = (column[:, None] == np.unique(column[:FITTED])).astype(float)
        frequencies = one_hot[:FITTED].mean(axis=0)
        one_hot[~one_hot.any(axis=1)] = frequencies
        blocks.append(one_hot / np.sqrt(frequencies * len(CATEGORY_COLUMNS)))
    assert_min_cost_assignment(
        clusters,
        squared_distances_to_centroids(
            project_onto_principal_components(np.hstack(blocks)), clusters
        ),
    )


def test_new_customers_are_assigned_to_nearest_core_within_radius_or_noise(placed):
    model, clusters = placed["dbscan"]
    radius = model.rule.radius
    distances = brute_force.distances(POINTS, POINTS[:FITTED])
    (core_indices,) = ((distances[:FITTED] <= radius).sum(axis=1) >= 10).nonzero()
    within_radius = distances[:, core_indices].min(axis=1) <= radius
    (noise_cluster,) = set(clusters[:FITTED][~within_radius[:FITTED]])
    nearest_clusters = clusters[core_indices[distances[:, core_indices].argmin(axis=1)]]
    assert (clusters == np.where(within_radius, nearest_clusters, noise_cluster)).all()
    assert 5 < within_radius[FITTED:].sum() < NEW - 5


def test_outlier_has_null_label_when_training_data_has_no_noise(spark):
    ddl = f"{DOCUMENT_COLUMN} string, {FEATURES} array<double>"
    core_df = create_literal_table(
        spark, [("a", [0.0] * 5, "core", 0)], f"{ddl}, role string, {LABEL} int"
    )
    new_df = create_literal_table(
        spark, [("a", [2.0] * 5), ("b", [0.5] + [0.0] * 4)], ddl
    )
    labelled_df = DensityRule(0.5, core_df).label(new_df)
    assert dict(labelled_df.select(DOCUMENT_COLUMN, LABEL).collect()) == {
        "a": None,
        "b": 0,
    }


def create_memberships_df(spark, clusters):
    return create_literal_table(
        spark, clusters.items(), f"{DOCUMENT_COLUMN} string, cluster int"
    )


def test_drift_matches_reference_counts(spark):
    before = {str(i): [1, 1, 2, 3, None][i % 5] for i in range(200)}
    after = {str(i): [1, 2, 2, 4, None, 1, 1][i % 7] for i in range(30, 260)}

    drift_rows = measure_cluster_drift(
        create_memberships_df(spark, before), create_memberships_df(spark, after)
    ).collect()

    assert {row.cluster for row in drift_rows} == {1, 2, 3, 4, None}
    for row in drift_rows:
        previous, current = (
            {key for key in snapshot if snapshot[key] == row.cluster}
            for snapshot in (before, after)
        )
        removed = previous - after.keys()
        added = current - before.keys()
        groups = (
            previous,
            previous & current,
            previous - current - removed,
            removed,
            current,
            current - previous - added,
            added,
        )
        p = max(len(previous), 0.5) / len(before)
        q = max(len(current), 0.5) / len(after)
        assert row[1:-2] == tuple(map(len, groups))
        assert row.drift == pytest.approx((q - p) * math.log(q / p))
        assert row.stability_index == pytest.approx(
            sum(drift_row.drift for drift_row in drift_rows)
        )


def test_drift_with_empty_snapshot_has_counts_but_null_index(spark):
    empty_df = create_memberships_df(spark, {})
    non_empty_df = create_memberships_df(spark, {"a": 1})
    assert measure_cluster_drift(empty_df, empty_df).isEmpty()
    assert measure_cluster_drift(empty_df, non_empty_df).collect() == [
        (1, 0, 0, 0, 0, 1, 0, 1, None, None)
    ]
