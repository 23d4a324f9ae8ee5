"""Exact DBSCAN that avoids enumerating the neighbours of points in dense areas.

The number of pairs within the radius is quadratic in a dense area, so each step avoids listing them:

* Space is divided into grid cells whose diagonal is the radius. A dense cell contains only core
  points; any other site is classified using its few nearest neighbours.
* Core points in the same cell are always connected. Linking one representative per cell finds
  nearly all the remaining connections.
* Any missing edges join different components, so only the boundaries between those are searched.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import box_gap, to_matrix
from payrank.functions.numbers import sql_double
from payrank.operators.features import FEATURES
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import top_n_per_group
from payrank.operators.spatial.components import (
    connected_components,
    replace_with_roots,
    union_sets,
)
from payrank.operators.spatial.neighbours import NEIGHBOUR, find_nearest_per_region
from payrank.operators.spatial.regions import (
    BOX_DDL,
    Regions,
    compute_bounding_box,
    iter_target_boxes,
    with_replicas,
)
from payrank.operators.spatial.sites import deduplicate_into_sites
from payrank.operators.spatial.tiles import DISTANCE_EPSILON, iter_blocks_within_radius
from payrank.workspace import materialize, materialize_with_metrics

RADIUS = 0.03
MIN_NEIGHBOURS = 10

# With a smaller radius, the grid cell IDs for the unit cube would overflow 64 bits.
MIN_RADIUS = 0.001

_AXES = range(len(POINT_COLUMNS))


def segment_by_density(
    customers: DataFrame,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
    core_radii: DataFrame | None = None,
) -> DataFrame:
    """Return each customer's `role` (core, border or noise) and its cluster's minimum core document.

    A core point has at least `min_neighbours` customers within `radius`, including itself. A border
    point is assigned to the cluster of its nearest core point. Vectors must lie in the unit cube,
    as indicator points do.

    To avoid recounting neighbours when running at several radii, pass `core_radii` from
    `compute_core_radii`, computed for the same customers and `min_neighbours`.
    """
    if radius < MIN_RADIUS:
        raise ValueError(f"the radius must be at least {MIN_RADIUS}")
    if core_radii is None:
        sites, neighbours = _find_cores(customers, radius, min_neighbours)
    else:
        sites, neighbours = _find_cores_from_radii(core_radii, radius, min_neighbours)
    cores = _label_core_components(
        sites.filter("is_core").select(DOCUMENT_COLUMN, FEATURES, "cell"), radius
    )

    border_candidates = neighbours.join(
        sites.filter("NOT is_core"), DOCUMENT_COLUMN
    ).join(
        cores.selectExpr(f"{DOCUMENT_COLUMN} AS {NEIGHBOUR}", "cluster_document"),
        NEIGHBOUR,
    )
    borders = top_n_per_group(
        border_candidates, [DOCUMENT_COLUMN], ["distance", NEIGHBOUR], 1
    )
    clustered = cores.selectExpr(FEATURES, "'core' AS role", "cluster_document").union(
        borders.selectExpr(FEATURES, "'border' AS role", "cluster_document")
    )
    return join_lookup(
        customers.select(DOCUMENT_COLUMN, FEATURES), clustered, FEATURES
    ).selectExpr(DOCUMENT_COLUMN, "coalesce(role, 'noise') AS role", "cluster_document")


def _grid_cell_id(radius: float) -> Column:
    cell_width = radius / math.sqrt(len(_AXES)) * (1 - 1e-9)
    cells_per_axis = int(1 / cell_width) + 1
    terms = [
        f"floor({FEATURES}[{axis}] / {sql_double(cell_width)}) * {cells_per_axis**axis}L"
        for axis in _AXES
    ]
    return F.expr(" + ".join(terms))


def _find_cores(
    customers: DataFrame, radius: float, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sites with `cell` and `is_core`, and a neighbour table that is complete for non-core sites."""
    sites, num_sites, _ = deduplicate_into_sites(customers)
    gridded = sites.select(
        DOCUMENT_COLUMN, FEATURES, "weight", _grid_cell_id(radius).alias("cell")
    )
    cell_flags = gridded.groupBy("cell").agg(
        (F.sum("weight") >= min_neighbours).alias("in_full_cell")
    )
    flagged = materialize(join_lookup(gridded, cell_flags, "cell"))
    k = max(min_neighbours - 1, 1)
    in_sparse_cell = ~F.col("in_full_cell")
    neighbours = materialize(
        find_nearest_per_region(flagged, num_sites, k, radius, in_sparse_cell)
    )
    neighbour_weights = (
        neighbours.join(
            flagged.selectExpr(f"{DOCUMENT_COLUMN} AS {NEIGHBOUR}", "weight"), NEIGHBOUR
        )
        .groupBy(DOCUMENT_COLUMN)
        .agg(F.sum("weight").alias("around"))
    )
    is_core = (
        f"in_full_cell OR weight + coalesce(around, 0) >= {min_neighbours} AS is_core"
    )
    classified = flagged.join(neighbour_weights, DOCUMENT_COLUMN, "left").selectExpr(
        DOCUMENT_COLUMN, FEATURES, "cell", is_core
    )
    return materialize(classified), neighbours


def _find_cores_from_radii(
    core_radii: DataFrame, radius: float, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Like `_find_cores`, but use the precomputed core radii in the `floor` column."""
    derived_cols = _grid_cell_id(radius).alias("cell"), (
        F.col("floor") <= radius
    ).alias("is_core")
    sites = core_radii.select(DOCUMENT_COLUMN, FEATURES, *derived_cols)
    k = max(min_neighbours - 1, 1)
    return sites, find_nearest_per_region(
        sites, sites.count(), k, radius, ~F.col("is_core")
    )


def _label_core_components(cores: DataFrame, radius: float) -> DataFrame:
    """Label each core point with the minimum document in its connected component."""
    cores = cores.withColumnRenamed("cell", "component")
    cores = _merge_adjacent_components(
        cores, top_n_per_group(cores, ["component"], [DOCUMENT_COLUMN], 1), radius
    )
    cores = _merge_adjacent_components(cores, cores, radius)
    labels = cores.groupBy("component").agg(
        F.min(DOCUMENT_COLUMN).alias("cluster_document")
    )
    return materialize(join_lookup(cores, labels, "component"))


def _merge_adjacent_components(
    cores: DataFrame, candidates: DataFrame, radius: float
) -> DataFrame:
    """Merge the components of `cores` wherever two `candidates` are within `radius` of each other."""
    candidates, metrics = materialize_with_metrics(candidates, size=F.count("*"))
    if not metrics["size"]:
        return cores
    regions = Regions.of(
        candidates.select(DOCUMENT_COLUMN, FEATURES, "component"), metrics["size"]
    )
    regions = regions.packed()
    boxes = materialize(regions.each(_summarize_region, f"{BOX_DDL}, only bigint"))
    may_connect = f"gap <= {sql_double(radius + DISTANCE_EPSILON)} AND (only < 0 OR only <> host_only)"
    replicated = regions.send(
        regions.hosts(boxes, may_connect).filter("host_is_tighter"),
        lambda residents, target_boxes: _replicate_to_other_components(
            residents, target_boxes, radius
        ),
    )
    edges = regions.apply(
        replicated,
        lambda present: _find_component_edges(present, radius),
        "node bigint, other bigint",
    )
    return replace_with_roots(cores, "component", connected_components(edges))


def _summarize_region(residents: pa.Table) -> pa.Table:
    """Return a region's bounding box and its component ID, or -1 if it has several components."""
    components = residents["component"].to_numpy()
    return compute_bounding_box(
        residents, only=-1 if np.ptp(components) else components[0]
    )


def _replicate_to_other_components(
    residents: pa.Table, target_boxes: pa.Table, radius: float
) -> pa.Table:
    points = to_matrix(residents[FEATURES])
    components = residents["component"].to_numpy()
    replicas = []
    for region, low, high, target_component in iter_target_boxes(
        target_boxes, "host_only"
    ):
        (candidates,) = np.nonzero(components != target_component)
        distances = box_gap(points[candidates], points[candidates], low, high)
        replicas.append((region, candidates[distances <= radius + DISTANCE_EPSILON]))
    return with_replicas(residents, replicas)


def _find_component_edges(present: pa.Table, radius: float) -> pa.Table:
    """Return a spanning forest linking the components that are within `radius` among these rows."""
    points = to_matrix(present[FEATURES])
    nodes, node_indices = np.unique(
        present["component"].to_numpy(), return_inverse=True
    )
    # Every edge has an endpoint outside the largest component, so only those points are queried.
    (query_indices,) = np.nonzero(node_indices != np.bincount(node_indices).argmax())
    roots = np.arange(len(nodes))
    radii = np.full(len(query_indices), radius)
    for rows, columns, distances in iter_blocks_within_radius(
        points[query_indices], radii, points
    ):
        row_roots = roots[node_indices[query_indices[rows]]]
        column_roots = roots[node_indices[columns]]
        row, column = np.nonzero(
            (distances <= radius) & (row_roots[:, None] != column_roots)
        )
        union_sets(roots, row_roots[row], column_roots[column])
    return pa.table({"node": nodes, "other": nodes[roots]})
