"""Extract the density tree's most stable clusters, each at its own radius (Campello et al., 2013).

No single radius can both separate dense, adjacent clusters and detect a sparse one. Instead, each
large cluster is tracked across the tree's radius levels (the `rung` column) and selected if it has
more *excess of mass* than the child clusters it splits into.

Clusters at all levels are computed by recursively bisecting the level range: edges in each lower
half are contracted, and edges in the upper half are remapped to the contracted endpoints. For 128
levels this takes eight connected-components runs instead of 128. Only clusters with a minimum share
of the customers are collected to the driver, which bounds their count by levels / share.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.clustering.dbscan import MIN_NEIGHBOURS
from payrank.operators.clustering.density_tree import DensityTree, radius_level_index
from payrank.operators.joins import join_lookup, disable_broadcast
from payrank.operators.ordering import with_row_number
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.components import (
    connected_components,
    replace_with_roots,
)
from payrank.workspace import Store, scratch_tables, stored

DEFAULT_MIN_CLUSTER_SHARE = 0.01

# At this share, up to 10,000 clusters per level can be collected to the driver.
CLUSTER_SHARE_FLOOR = 0.0001

# Number of low bits in a key that hold the node id. The remaining bits hold the level range.
_NODE_BITS = 48
_EDGE_ENDPOINTS = ("left", "right")


@dataclass
class _Branch:
    """A large cluster, from the level where it forms to the last where it absorbs small clusters.

    `densities` is the sum over its members of 1 / (radius at which they joined). `merges` lists the
    level and minimum node id of every large merge inside it, ending with its own latest merge.
    """

    size: int = 0
    densities: float = 0.0
    stability: float = 0.0
    merges: list[tuple[int, int]] = field(default_factory=list)
    best_below: list["_Branch"] = field(default_factory=list)

    def close(self, radius: float) -> list["_Branch"]:
        """End the branch at `radius` and return it, or its best descendants if more stable."""
        self.stability = self.densities - self.size / radius
        descendant_stability = sum(branch.stability for branch in self.best_below)
        return (
            self.best_below
            if self.best_below and descendant_stability > self.stability
            else [self]
        )


def extract_stable_clusters(
    tree: DensityTree,
    customers: DataFrame,
    min_share: float = DEFAULT_MIN_CLUSTER_SHARE,
    min_size: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Label each of the tree's customers with its cluster's minimum document, `cluster_document`.

    A cluster has at least `min_size` customers and `min_share` of the total, and is a DBSCAN core
    cluster at its `radius`. Its `stability` is the sum over its members of the range of 1 / radius
    for which they belong to it. On a tie, a parent is preferred over its children. All three
    columns are null for noise.

    A portfolio that never splits into two such clusters forms a single cluster. If it is too small
    for that, or the tree has no edges, all customers are noise.
    """
    if not CLUSTER_SHARE_FLOOR <= min_share <= 1 or min_size < 2:
        raise ValueError(
            f"a cluster needs two customers and a share of {CLUSTER_SHARE_FLOOR} to 1"
        )
    spark = customers.sparkSession
    radii = [level.radius for level in tree.levels()]
    nodes = stored(
        with_row_number(customers.select(DOCUMENT_COLUMN), [DOCUMENT_COLUMN], "node")
    )
    size_threshold = max(min_size, math.ceil(min_share * nodes.count()))
    with scratch_tables(spark, "stable_clusters") as store:
        merges = _compute_merges_per_level(
            _index_edges(tree, nodes, radii), len(radii), store
        )
        large_children = F.expr(
            f"collect_list(part) FILTER (WHERE part_size >= {size_threshold})"
        )
        large_merges = (
            merges.filter(f"size >= {size_threshold}")
            .groupBy("rung", "root", "size")
            .agg(large_children)
        )
        selected_branches = _select_stable_branches(large_merges.collect(), radii)

        merge_keys = (merge for branch in selected_branches for merge in branch.merges)
        merge_keys_df = F.broadcast(
            create_literal_table(spark, merge_keys, "rung bigint, root bigint")
        )
        retained_merges = merges.filter(f"size < {size_threshold}").unionByName(
            merges.join(merge_keys_df, merge_keys_df.columns)
        )
        roots = connected_components(
            retained_merges.selectExpr("part AS node", "root AS other")
        )

    final_merges = [
        (*branch.merges[-1], branch.stability) for branch in selected_branches
    ]
    rows = [(root, radii[level], stability) for level, root, stability in final_merges]
    clusters = create_literal_table(
        spark, rows, "node bigint, radius double, stability double"
    )
    cluster_lookup = nodes.toDF("cluster_document", "node").join(
        F.broadcast(clusters), "node"
    )
    return join_lookup(
        replace_with_roots(nodes, "node", roots), cluster_lookup, "node"
    ).drop("node")


def _index_edges(tree: DensityTree, nodes: DataFrame, radii: list[float]) -> DataFrame:
    """Return each edge's level (`rung`) and the node id and customer count of both endpoints."""
    edges = tree.links.withColumn("rung", radius_level_index(radii).cast("bigint"))
    for side in _EDGE_ENDPOINTS:
        endpoints = nodes.selectExpr(
            f"{DOCUMENT_COLUMN} {side}_document", f"node {side}_node", f"1L {side}_size"
        )
        edges = edges.join(disable_broadcast(endpoints), f"{side}_document")
    return edges.select("rung", "left_node", "left_size", "right_node", "right_size")


def _compute_merges_per_level(
    edges: DataFrame, num_levels: int, store: Store
) -> DataFrame:
    """Return each `part` and `part_size` per level, with the `root` and `size` of its parent.

    A part is a cluster from the previous level. Clusters are identified by their minimum node id.
    """
    edges = store(edges)
    for bit in reversed(range(max(num_levels - 1, 0).bit_length())):
        keyed_edges = _with_level_range_keys(edges, bit + 1)
        is_upper = F.expr(f"getbit(rung, {bit}) = 1")
        contracted = _contract_edges(keyed_edges.filter(~is_upper), store)
        upper_edges = keyed_edges.filter(is_upper)
        for side in _EDGE_ENDPOINTS:
            root_lookup = disable_broadcast(
                contracted.selectExpr(f"key AS {side}_key", "root", "size")
            )
            replacements = {f"{side}_node": "root", f"{side}_size": "size"}
            updated_cols = {
                old: F.coalesce(new, old) for old, new in replacements.items()
            }
            upper_edges = (
                upper_edges.join(root_lookup, f"{side}_key", "left")
                .withColumns(updated_cols)
                .drop("root", "size")
            )
        edges = store(edges.filter(~is_upper).union(upper_edges.select(edges.columns)))
    return _contract_edges(_with_level_range_keys(edges, 0), store).withColumnRenamed(
        "stretch", "rung"
    )


def _with_level_range_keys(edges: DataFrame, bits: int) -> DataFrame:
    """Add endpoint keys that make each range of 2**bits levels a separate graph."""
    range_prefix = F.shiftleft(F.shiftright("rung", bits), _NODE_BITS)
    return edges.withColumns(
        {
            f"{side}_key": range_prefix + F.col(f"{side}_node")
            for side in _EDGE_ENDPOINTS
        }
    )


def _contract_edges(edges: DataFrame, store: Store) -> DataFrame:
    """Return each endpoint of the keyed edges with the `root` and `size` of its component."""
    roots = connected_components(
        edges.selectExpr("left_key AS node", "right_key AS other")
    )
    unpivot_expr = (
        "stack(2, left_key, left_size, right_key, right_size) AS (key, part_size)"
    )
    root_lookup = disable_broadcast(roots.toDF("key", "root"))
    endpoints = (
        edges.selectExpr(unpivot_expr).distinct().join(root_lookup, "key", "left")
    )
    endpoints = store(endpoints.withColumn("root", F.coalesce("root", "key")))
    component_sizes = store(
        endpoints.groupBy("root").agg(F.sum("part_size").alias("size"))
    )
    # Both sides are stored so Spark can split a skewed (very large) component across join tasks.
    return endpoints.join(disable_broadcast(component_sizes), "root").selectExpr(
        "key",
        f"shiftright(key, {_NODE_BITS}) AS stretch",
        f"key % {2**_NODE_BITS} AS part",
        "part_size",
        f"root % {2**_NODE_BITS} AS root",
        "size",
    )


def _select_stable_branches(
    large_merges: Iterable[Row], radii: list[float]
) -> list[_Branch]:
    """Traverse the levels bottom-up, keeping the more stable of each branch and its descendants."""
    open_branches: dict[int, _Branch] = {}
    for level, root, size, large_children in sorted(large_merges):
        children = [
            open_branches.pop(child_root) for child_root in sorted(large_children)
        ]
        if len(children) == 1:
            (branch,) = children
        else:
            branch = _Branch(
                merges=[merge for child in children for merge in child.merges],
                best_below=[
                    best for child in children for best in child.close(radii[level])
                ],
            )
        branch.densities += (size - branch.size) / radii[level]
        branch.size = size
        branch.merges.append((level, root))
        open_branches[root] = branch
    return [
        best
        for root_branch in open_branches.values()
        for best in root_branch.best_below or root_branch.close(radii[-1])
    ]
