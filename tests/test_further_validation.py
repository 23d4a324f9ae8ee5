"""Tests for categorical silhouettes, the gap statistic, agreement and metrics at large k."""

from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial import regions
from payrank.operators.validity import selection
from payrank.operators.validity.agreement import measure_agreement
from payrank.operators.validity.categories import with_category_silhouette
from payrank.operators.validity.gap import measure_gaps
from payrank.operators.validity.matching import max_weight_matching
from tests.support import brute_force, laws
from tests.support.comparing import group_rows_by, records
from tests.support.shapes import create_points_df


def compute_mismatch_silhouettes(values, labels):
    distances = sum(
        (column[:, None] != column).astype(np.float32) for column in values.T
    )
    return brute_force.silhouettes(distances, labels)[0]


def test_category_silhouette_matches_brute_force_with_6000_states(spark):
    rng = np.random.default_rng(1)
    values = np.column_stack([rng.integers(0, 3, (6_600, 2)), np.arange(6_600) % 6_000])
    labels = (values[:, 0] + (rng.random(6_600) < 0.2)) % 3
    values[:4], labels[:4] = [[7, 7, 7_000]] * 3 + [[8, 8, 8_000]], [3, 3, 4, 5]
    values[4:6], labels[4:6] = [9, 9, 9_000], 6
    rows = [
        (
            i,
            method,
            int(label),
            *(str(value) if value else None for value in row_values),
        )
        for method, method_labels in [("fitted", labels), ("all in one", labels * 0)]
        for i, (label, row_values) in enumerate(zip(method_labels, values))
    ]
    schema = "at int, method string, cluster int, a string, b string, c string"
    df = create_literal_table(spark, rows, schema)

    actual = group_rows_by(
        with_category_silhouette(df, attributes="abc").orderBy("at"), "method"
    )

    expected = compute_mismatch_silhouettes(values, labels)
    assert [row["width"] for row in actual["fitted"]] == pytest.approx(
        expected, abs=1e-12
    )
    assert actual["fitted"][0]["category_silhouette"] == pytest.approx(
        expected.mean(), abs=1e-12
    )
    assert list(expected[:6]) == [0, 0, 0, 0, 1, 1]
    assert all(
        row["width"] is row["category_silhouette"] is None
        for row in actual["all in one"]
    )


def collect_gap_statistics(spark, points, **options):
    customers_df = create_points_df(spark, points, np.zeros((len(points), 1), int))
    return measure_gaps(customers_df, **options).collect()


@pytest.mark.parametrize("planted", [1, 4])
def test_gap_statistic_recovers_true_k_for_uniform_and_clustered_data(spark, planted):
    points = np.random.default_rng(2).random((2_000, 5))
    if planted > 1:
        points = 0.1 * points + np.eye(5)[np.arange(len(points)) % planted]
    assert {
        row.chosen_k for row in collect_gap_statistics(spark, points, max_clusters=6)
    } == {planted}


def test_reference_sum_of_squares_on_a_line_matches_equal_width_intervals(spark):
    points = np.zeros((6_000, 5))
    points[:, 2] = np.linspace(0, 1, len(points)) ** 3 * 1e-7

    for row in collect_gap_statistics(spark, points, reference_sets=3):
        assert row.reference_ss == pytest.approx(
            [6_000e-14 / 12 / row.k**2] * 3, rel=0.06, abs=0
        )


def max_matching_weight(weights):
    """Return the maximum bipartite matching weight by searching all column subsets."""
    weights = weights if weights.shape[0] >= weights.shape[1] else weights.T

    @cache
    def solve(row, free_cols):
        if row == len(weights):
            return 0
        totals = (
            weights[row, j] + solve(row + 1, free_cols - {j})
            for j in free_cols
            if weights[row, j]
        )
        return max([solve(row + 1, free_cols), *totals])

    return solve(0, frozenset(range(weights.shape[1])))


@settings(deadline=None, database=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=7),
        elements=st.integers(0, 6),
    )
)
def test_max_weight_matching_is_optimal(weights):
    sparse_rows = [
        {j: weight for j, weight in enumerate(row) if weight}
        for row in weights.tolist()
    ]
    matching = max_weight_matching(sparse_rows)
    assert len(set(matching.values())) == len(matching)
    assert sum(weights[cell] for cell in matching.items()) == max_matching_weight(
        weights
    )


def assert_agreement(summary_df, matching, labels):
    str_labels = {name: list(map(str, values)) for name, values in labels.items()}
    codes = {
        name: np.unique(values, return_inverse=True)[1]
        for name, values in str_labels.items()
    }
    rows = sorted(summary_df.collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(labels), 2))
    for row in rows:
        left, right = codes[row.left_name], codes[row.right_name]
        contingency = np.zeros((left.max() + 1, right.max() + 1), int)
        np.add.at(contingency, (left, right), 1)
        assert row[2:5] == (len(left), *contingency.shape)
        assert row.matched_customers == max_matching_weight(contingency)

        same_left, same_right = (
            (x[:, None] == x)[np.triu_indices(len(x), 1)] for x in (left, right)
        )
        chance_index = same_left.mean() * same_right.mean()
        denominator = (same_left.mean() + same_right.mean()) / 2 - chance_index
        expected_ari = (
            ((same_left & same_right).mean() - chance_index) / denominator
            if denominator
            else 1
        )
        assert row.adjusted_rand == pytest.approx(expected_ari, abs=1e-12)

        matched_pairs = [pair[2:] for pair in matching if pair[:2] == row[:2]]
        left_clusters, right_clusters, overlaps = zip(*matched_pairs)
        assert len({*left_clusters}) == len({*right_clusters}) == len(matched_pairs)
        assert sum(overlaps) == row.matched_customers


def test_agreement_matches_brute_force_adjusted_rand_and_optimal_matching(spark):
    rng = np.random.default_rng(4)
    base_labels = rng.integers(0, 6, 900)
    labels = {
        "few": [label or None for label in base_labels.tolist()],
        "renamed": [f"cluster {5 - label}" for label in base_labels],
        "blurred": (
            (base_labels + rng.choice(3, 900, p=[0.4, 0.35, 0.25])) % 7
        ).tolist(),
        "many": (rng.geometric(0.02, 900) * (base_labels > 1)).tolist(),
        "one": [0] * 900,
    }
    schema = "few int, renamed string, blurred int, many bigint, one int"

    summary_df, matching_df = measure_agreement(
        create_literal_table(spark, zip(*labels.values()), schema), labels
    )

    assert_agreement(summary_df, matching_df.collect(), labels)


def test_agreement_matches_thousands_of_clusters_per_side_in_blocks(spark):
    label_exprs = (
        "id DIV 4 AS one",
        "id DIV 8 * 2 + IF(id < 8000, id % 2, id DIV 4 % 2) AS other",
    )
    summary_df, _ = measure_agreement(
        spark.range(24_000).selectExpr(*label_exprs), ["one", "other"]
    )
    assert summary_df.drop("adjusted_rand").first() == (
        "one",
        "other",
        24_000,
        6_000,
        6_000,
        20_000,
    )


def test_thousands_of_dbscan_clusters_are_evaluated_without_collecting_to_driver(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "TARGET_REGION_ROWS", 300)
    monkeypatch.delattr(selection, "Sites")
    rng = np.random.default_rng(8)
    labels = np.repeat(np.arange(2_003), [2] * 2_000 + [500, 499, 1])
    std_devs = np.select([labels == 2_000, labels == 2_001], [0.05, 0.4], 0.01)
    offsets = rng.normal(0, std_devs[:, None], (len(labels), 5))
    points = rng.random((2_003, 5))[labels] + offsets
    candidate = selection.Candidate(2_003, "dbscan")

    comparison = selection.compare_candidates(
        create_points_df(spark, points, labels[:, None]), [candidate]
    )

    laws.assert_validity_measures(comparison.values[candidate], points, labels)
