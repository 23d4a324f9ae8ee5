"""Tests for stable density cluster extraction against a top-down recursive reference."""

import math
import re

import numpy as np
import pytest

from payrank import workspace
from payrank.operators.clustering.density_tree import DensityTree
from payrank.operators.clustering.stable_clusters import extract_stable_clusters
from payrank.operators.small_tables import create_literal_table
from payrank.plans import inputs, segments
from tests.support import brute_force
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_query_plan
from tests.support.shapes import document

COLUMNS = ["fiscaldocument", "cluster_document", "radius", "stability"]
LINKS_DDL = """left_document string, right_document string,
    left_core_radius double, right_core_radius double, radius double"""


def compute_reference_mst(points):
    """Yield the minimum spanning tree edges of the full mutual reachability matrix (Prim's algorithm)."""
    core_distances = np.sort(brute_force.distances(points), axis=1)[:, 9]
    reachability = (
        brute_force.distances(points).clip(core_distances).clip(core_distances[:, None])
    )
    indices = np.arange(len(points))
    nearest = np.zeros(len(points), int)
    is_unvisited = indices > 0
    while is_unvisited.any():
        costs = np.where(is_unvisited, reachability[nearest, indices], np.inf)
        dst, src = costs.argmin(), nearest[costs.argmin()]
        yield src, dst, core_distances[src], core_distances[dst], costs[dst]
        is_unvisited[dst] = False
        nearest[reachability[dst] < costs] = dst


def compute_reference_clusters(documents, points, min_share):
    """Compute the expected rows by clustering at every radius level."""
    edges = (
        sorted(compute_reference_mst(points), key=lambda edge: -edge[-1])
        if len(points) >= 10
        else []
    )
    min_size = max(10, math.ceil(min_share * len(points)))
    radii = []
    labels = {-1: np.arange(len(points))}
    while edges:
        radii.append(0.001 * 2 ** (len(radii) / 8))
        level_labels = labels[len(radii) - 1] = labels[len(radii) - 2].copy()
        while edges and edges[-1][-1] <= radii[-1]:
            src, dst, *_ = edges.pop()
            level_labels[level_labels == level_labels[dst]] = level_labels[src]

    def select_clusters(members, level, birth_lambda, is_selectable=True):
        remaining, stability = members, 0.0
        while True:
            child_labels = labels[level - 1][remaining]
            children = [remaining[child_labels == label] for label in set(child_labels)]
            large_children, lifetime = [
                child for child in children if len(child) >= min_size
            ], 1 / radii[level] - birth_lambda
            if len(large_children) != 1:
                break
            stability += (len(remaining) - len(large_children[0])) * lifetime
            remaining, level = large_children[0], level - 1
        stability += len(remaining) * lifetime
        descendants = [
            cluster
            for child in large_children
            for cluster in select_clusters(child, level - 1, 1 / radii[level])
        ]
        is_selected = (
            not descendants
            or is_selectable
            and stability >= sum(child_stability for _, child_stability in descendants)
        )
        return [(members, stability)] if is_selected else descendants

    rows = [(document_id, None, None, None) for document_id in documents]
    selected = (
        select_clusters(labels[-1], len(radii) - 1, 1 / radii[-1], is_selectable=False)
        if radii
        else []
    )
    for members, stability in selected:
        radius = next(r for i, r in enumerate(radii) if len({*labels[i][members]}) == 1)
        for member in members:
            rows[member] = (
                documents[member],
                documents[members.min()],
                radius,
                stability,
            )
    return [dict(zip(COLUMNS, row)) for row in rows]


def test_finds_varying_density_clusters_that_no_single_radius_separates(spark):
    rng = np.random.default_rng(2)
    blob_specs = [
        (0.1, 0.002, 150),
        (0.115, 0.002, 150),
        (0.7, 0.04, 200),
        (0.35, 0.0, 250),
    ]
    blobs = [rng.normal(centre, std, (size, 5)) for centre, std, size in blob_specs]
    points = rng.permutation(np.concatenate([*blobs, rng.random((30, 5))]))
    documents = list(map(document, range(len(points))))
    edges = [
        (document(src), document(dst), *rest)
        for src, dst, *rest in compute_reference_mst(points)
    ]
    tree = DensityTree(create_literal_table(spark, edges, LINKS_DDL))
    customers_df = create_literal_table(spark, zip(documents), "fiscaldocument string")

    actual = extract_stable_clusters(tree, customers_df, min_share=0.05).toArrow()

    assert_same_rows(
        actual, compute_reference_clusters(documents, points, 0.05), tolerance=1e-6
    )
    assert len(actual["cluster_document"].drop_null().unique()) == 4
    assert actual["cluster_document"].null_count > 0
    assert max(level.clusters for level in tree.levels() if level.cores > 600) < 4


@pytest.mark.datasets("sf0.01", "identical", "empty")
def test_job_matches_recursive_reference(spark, data):
    customers_df = inputs.vectors(spark, data.path)
    vectors = sorted(customers_df.select("fiscaldocument", "features").collect())
    documents = [row[0] for row in vectors]
    points = np.array([row[1] for row in vectors])

    actual_df = segments.stable_density_segments(spark, data.path)

    assert_same_rows(
        actual_df, compute_reference_clusters(documents, points, 0.01), tolerance=1e-6
    )


def test_rejects_min_share_that_leaves_cluster_count_unbounded(spark):
    with pytest.raises(ValueError, match="share"):
        extract_stable_clusters(
            DensityTree(create_literal_table(spark, [], LINKS_DDL)),
            spark.range(0),
            min_share=0,
        )


def test_tree_contraction_does_not_broadcast_distributed_tables(
    spark, configure, monkeypatch
):
    def record_plan_and_write(df, path, write=workspace._written):
        plans.append(get_query_plan(df))
        return write(df, path)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(workspace, "_written", record_plan_and_write)
    plans = []
    documents = list(map(document, range(4)))
    radii = [0.001, 0.001, 0.00105]
    edges = [
        (*endpoints, 0.0, 0.0, radius)
        for *endpoints, radius in zip(documents, documents[1:], radii)
    ]
    customers_df = create_literal_table(spark, zip(documents), "fiscaldocument string")

    actual_df = extract_stable_clusters(
        DensityTree(create_literal_table(spark, edges, LINKS_DDL)),
        customers_df,
        min_size=2,
    )

    join_plans = [
        plan
        for plan in plans
        if "Join" in plan and ("parent#" in plan or "key#" in plan)
    ]
    # Only the selected merges may be broadcast: there are few, and they originate on the driver.
    broadcast_tables = re.findall(r"BroadcastExchange.*\n(.*)", "".join(join_plans))
    assert join_plans and all(
        "LocalTableScan [rung#" in table for table in broadcast_tables
    )
    assert [row.cluster_document for row in actual_df.collect()] == [documents[0]] * 4
