"""Tests for the clustering methods against their definitions."""

import numpy as np
import pytest

from payrank.operators.features import CATEGORY_COLUMNS
from payrank.plans import segments
from payrank.sources.tables import SEGMENT_PROFILES
from tests.support.comparing import columns_by_document, group_rows_by, records

PORTFOLIOS = ["sf0.01", "awkward", "stretched", "two_kinds", "identical"]
on_all_portfolios = pytest.mark.datasets(*PORTFOLIOS)


def group_by_cluster_count(result, data):
    """Return the segmentation columns for each k, asserting that exactly the expected k values occur."""
    rows_by_k = group_rows_by(result, "k")
    columns_by_k = {
        k: columns_by_document(rows, data.documents) for k, rows in rows_by_k.items()
    }
    assert sorted(columns_by_k) == list(
        range(2, min(10, len(np.unique(data.points, axis=0))) + 1)
    )
    return dict(sorted(columns_by_k.items()))


def get_category_matrix(data):
    return np.column_stack(
        [data.column("customer_categories", name) for name in CATEGORY_COLUMNS]
    )


@pytest.mark.datasets("identical")
def test_identical_customers_have_no_principal_components(spark, data):
    assert segments.pca_components(spark, data.path).collect() == []
    assert segments.pca_segments(spark, data.path).collect() == []


@pytest.mark.datasets("empty")
@pytest.mark.parametrize(
    "plan",
    [
        segments.kmeans_segments,
        segments.fitted_segment_profiles,
        segments.hierarchical_segments,
        segments.medoid_segments,
        segments.kmodes_segments,
        segments.kprototypes_segments,
        segments.dbscan_segments,
        segments.approx_customer_neighbours,
        segments.pca_components,
        segments.pca_segments,
        segments.mca_categories,
        segments.mca_segments,
    ],
)
def test_empty_input_returns_no_segments(spark, plan, data):
    assert plan(spark, data.path).collect() == []


@pytest.mark.datasets("empty")
def test_warm_start_keeps_centroids_of_empty_clusters(spark, data):
    refitted = {
        row[0]: row for row in segments.kmeans_warm_start(spark, data.path).collect()
    }
    assert tuple(refitted[4]) == (4, [0.6, 0.3, 0.2, 0.4, 0.5], 0, 0.0)
