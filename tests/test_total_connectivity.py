"""Test that a segmentation's total connectivity is computed without per-customer aggregation."""

import numpy as np
import pytest

from payrank.operators.spatial.sites import filter_by_segmentation
from payrank.operators.validity import connectivity
from tests.support.plans import get_query_plan
from tests.support.shapes import create_points_df


def test_totals_match_cluster_sums_without_grouping_by_customer(spark):
    rng = np.random.default_rng(1)
    labelled_df = create_points_df(
        spark, rng.random((80, 5)), rng.integers(0, 3, (80, 2))
    )

    totals = connectivity.total_connectivity(labelled_df)

    assert "Aggregate(keys=[fiscaldocument" not in get_query_plan(
        connectivity._compute_penalties(labelled_df)
    )
    clusters = connectivity.measure_connectivity(labelled_df)
    sums = [
        sum(cluster.penalty for cluster in filter_by_segmentation(clusters, i).values())
        for i in range(2)
    ]
    assert totals == pytest.approx(dict(enumerate(map(float, sums))))
