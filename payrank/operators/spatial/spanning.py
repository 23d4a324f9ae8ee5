"""Exact minimum spanning tree (MST) over mutual reachability distance, computed by region.

Edges are ordered by weight (`reach`), then by their documents, so the MST is unique. An edge within
a region can only belong to it if it also belongs to that region's local MST, which is computed once.
Most local edges are lighter than any edge leaving the region and are confirmed immediately. The
resulting components are merged with Boruvka's algorithm: in every round each component selects its
minimum-weight outgoing edge, which at least halves the number of components.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import box_gap, to_matrix
from payrank.operators.features import FEATURES
from payrank.operators.joins import disable_broadcast
from payrank.operators.spatial.components import connected_components, union_sets
from payrank.operators.spatial.regions import (
    BOX_DDL,
    REGION,
    Regions,
    compute_bounding_box,
    iter_target_boxes,
)
from payrank.operators.spatial.strangers import (
    EDGES_DDL,
    FOREIGN_NEIGHBOUR,
    Pairs,
    select_best_edges,
    find_min_weight_pairs,
    nearest_strangers,
    lookup_by_component,
)
from payrank.operators.spatial.tiles import DISTANCE_EPSILON, Tiling
from payrank.workspace import materialize, stored

_MST_DDL = """left_document string, right_document string,
    left_floor double, right_floor double, reach double"""

# Columns that hold a packed region's local MST, one edge per row, in ascending weight order.
_LOCAL_MST_COLUMNS = ("link_left", "link_right", "link_reach")


def compute_minimum_spanning_tree(rows: DataFrame, count: int) -> DataFrame:
    """Return the MST edges over `count` stored rows that have a core distance (`floor`).

    Each edge has its `reach` and both endpoints' document and floor, with the lower document on the left.
    """
    regions = Regions.of(rows.select(DOCUMENT_COLUMN, FEATURES, "floor"), count).packed(
        _with_local_mst
    )
    boxes_df = materialize(regions.each(_summarize_region, f"{BOX_DDL}, reach double"))
    regions = regions.updated(
        regions.hosts(boxes_df, f"gap <= reach + {DISTANCE_EPSILON}"), _with_components
    )
    confirmed_df = stored(regions.each(_get_confirmed_edges, _MST_DDL))
    num_components = count - confirmed_df.count()
    edges_by_round = []
    while num_components > 1:
        local_edges_df = stored(regions.each(_find_local_min_edges, EDGES_DDL))
        edges_by_round.append(stored(nearest_strangers(regions, local_edges_df)))
        roots_df = connected_components(
            edges_by_round[-1].selectExpr("party AS node", "other_party AS other")
        )
        num_components -= roots_df.count()
        if num_components > 1:
            components_df = local_edges_df.selectExpr(REGION, "party AS node")
            mapping_df = components_df.join(disable_broadcast(roots_df), "node", "left")
            mapping_df = mapping_df.selectExpr(
                REGION, "node AS party", "ifnull(root, node) AS root"
            )
            regions = regions.updated(mapping_df, _with_merged_components)
    if not edges_by_round:
        return confirmed_df

    # Two components that select each other pick the same edge, so order endpoints and deduplicate.
    edges_df = reduce(DataFrame.union, edges_by_round).selectExpr(
        f"least({DOCUMENT_COLUMN}, {FOREIGN_NEIGHBOUR})",
        f"greatest({DOCUMENT_COLUMN}, {FOREIGN_NEIGHBOUR})",
        f"IF({DOCUMENT_COLUMN} < {FOREIGN_NEIGHBOUR}, floor, other_floor)",
        f"IF({DOCUMENT_COLUMN} < {FOREIGN_NEIGHBOUR}, other_floor, floor)",
        "reach",
    )
    return confirmed_df.union(edges_df.toDF(*confirmed_df.columns).distinct())


def _with_local_mst(residents: pa.Table) -> pa.Table:
    """Sort rows by document and append the local MST, padded to n edges with a self-loop on row 0."""
    residents = residents.sort_by(DOCUMENT_COLUMN)
    points = to_matrix(residents[FEATURES])
    core_distances = residents["floor"].to_numpy()
    roots = np.arange(len(points))
    tiling = Tiling.of(points, roots)
    edges = [([0], [0], [0.0])]
    while roots.any():
        # Skip the largest component: it is the costliest to search from, and the others reach it anyway.
        search_limits = np.full(len(roots), np.inf)
        search_limits[np.bincount(roots).argmax()] = -1
        src, dst, weights = find_min_weight_pairs(
            points, core_distances, roots, search_limits, tiling, tiling
        )
        edges.append((np.minimum(src, dst), np.maximum(src, dst), weights))
        union_sets(roots, src, dst)
    left, right, weights = map(np.concatenate, zip(*edges))
    _, unique_indices = np.unique(left * len(roots) + right, return_index=True)
    order = unique_indices[np.argsort(weights[unique_indices], kind="stable")]
    mst = Pairs(left, right, weights).at(order)
    return _with_columns(residents, **dict(zip(_LOCAL_MST_COLUMNS, mst)))


def _get_local_mst(residents: pa.Table) -> Pairs:
    return Pairs(*(residents[name].to_numpy() for name in _LOCAL_MST_COLUMNS))


def _summarize_region(residents: pa.Table) -> pa.Table:
    return compute_bounding_box(residents, reach=_get_local_mst(residents).reach[-1])


def _with_components(residents: pa.Table, hosts: pa.Table) -> pa.Table:
    """Add each row's component ID (`party`) and cross-region edge weight lower bound (`way_out`)."""
    points = to_matrix(residents[FEATURES])
    mst = _get_local_mst(residents)
    # Any region not in `hosts` is farther away than the maximum local MST edge weight.
    gaps = np.full(len(points), mst.reach[-1] + DISTANCE_EPSILON)
    for _, low, high in iter_target_boxes(hosts):
        gaps = np.minimum(gaps, box_gap(points, points, low, high))
    cross_region_bounds = np.maximum(
        gaps - DISTANCE_EPSILON / 2, residents["floor"].to_numpy()
    )
    roots = np.arange(len(points))
    is_safe = _is_safe_edge(mst, cross_region_bounds)
    union_sets(roots, mst.one[is_safe], mst.other[is_safe])
    component_ids = (residents[REGION][0].as_py() << 32) + roots
    all_true = np.full(len(points), True)
    return _with_columns(
        residents,
        party=component_ids,
        way_out=cross_region_bounds,
        seeks=all_true,
        is_target=all_true,
    )


def _is_safe_edge(mst: Pairs, cross_region_bounds: np.ndarray) -> np.ndarray:
    """Flag edges that are globally the lightest leaving a component formed by lighter edges."""
    parents = list(range(len(cross_region_bounds)))
    min_bounds = cross_region_bounds.tolist()
    is_safe = []

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst, weight in zip(*(column.tolist() for column in mst)):
        src, dst = find_root(src), find_root(dst)
        is_safe.append(weight < max(min_bounds[src], min_bounds[dst]))
        parents[dst], min_bounds[src] = src, min(min_bounds[src], min_bounds[dst])
    return np.array(is_safe)


def _get_confirmed_edges(residents: pa.Table) -> pa.Table:
    mst = _get_local_mst(residents)
    component_ids = residents["party"].to_numpy()
    left, right, weights = mst.at(
        (component_ids[mst.one] == component_ids[mst.other]) & (mst.other > 0)
    )
    documents = residents[DOCUMENT_COLUMN]
    core_distances = residents["floor"]
    return pa.table(
        {
            "left_document": documents.take(left),
            "right_document": documents.take(right),
            "left_floor": core_distances.take(left),
            "right_floor": core_distances.take(right),
            "reach": weights,
        }
    )


def _find_local_min_edges(residents: pa.Table) -> pa.Table:
    mst = _get_local_mst(residents)
    component_ids = residents["party"].to_numpy()
    left, right, weights = mst.at(component_ids[mst.one] != component_ids[mst.other])
    symmetric_edges = Pairs(
        np.r_[left, right], np.r_[right, left], np.r_[weights, weights]
    )
    return select_best_edges(residents, symmetric_edges.lightest(component_ids))


def _with_merged_components(residents: pa.Table, moves: pa.Table) -> pa.Table:
    roots = lookup_by_component(residents, moves)["root"]
    return residents.set_column(
        residents.schema.get_field_index("party"), "party", roots
    )


def _with_columns(rows: pa.Table, **columns: np.ndarray) -> pa.Table:
    for name, values in columns.items():
        rows = rows.append_column(name, pa.array(values))
    return rows
