"""Exact cluster diameters, separations and the Dunn index, without comparing all pairs.

Each step tightens the bounds used for pruning in the next:

1. The extreme sites of each cluster give initial bounds on its diameter and separation.
2. Each region refines the bounds locally and reports a bounding box for its part of each cluster.
3. A site is replicated only to regions whose bounding boxes could yield a closer or farther pair.
"""

from collections.abc import Iterable
from itertools import islice, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.geometry import box_gap, box_span, to_list_array
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.regions import (
    BOX_DDL,
    REGION,
    Regions,
    iter_target_boxes,
    with_replicas,
)
from payrank.operators.spatial.sites import Batch, ClusterKey, CandidateEntries, Sites
from payrank.operators.spatial.tiles import max_distance, min_distance
from payrank.workspace import materialize

# Maximum number of hypercube diagonals searched, in both directions, for extreme sites.
DIAGONALS = 16

_CLUSTER_KEY = ["segmentation", "label"]
_EXTENTS_DDL = "segmentation bigint, label bigint, diameter double, separation double"
_PARTIAL_EXTENTS_DDL = f"{BOX_DDL}, {_EXTENTS_DDL}"


class Extent(NamedTuple):
    """A cluster's maximum internal distance and minimum distance to another cluster (inf if none)."""

    diameter: float
    separation: float


def dunn_index(extents: Iterable[Extent]) -> float | None:
    """Return the minimum separation divided by the maximum diameter, or None if undefined."""
    diameters, separations = zip(*extents)
    if min(separations) == np.inf or max(diameters) == 0:
        return None
    return min(separations) / max(diameters)


def measure_extents(sites: Sites) -> dict[ClusterKey, Extent]:
    """Return the extent of every non-empty cluster in every segmentation."""
    if not sites.count:
        return {}
    initial_bounds = _estimate_extents_from_extremes(sites)
    regions = Regions.of(sites.rows, sites.count).packed()

    partial_extents_df = materialize(
        regions.each(
            lambda rows: _measure_partial_extents(rows, initial_bounds),
            _PARTIAL_EXTENTS_DDL,
        )
    )
    refined_bounds = _merge_extents(partial_extents_df)

    bounds = [(*cluster, *extent) for cluster, extent in refined_bounds.items()]
    bounds = create_literal_table(partial_extents_df.sparkSession, bounds, _EXTENTS_DDL)
    boxes_df = partial_extents_df.drop(*Extent._fields).join(
        F.broadcast(bounds), _CLUSTER_KEY
    )
    can_improve_bounds = "IF(label = host_label, span > diameter, gap < greatest(separation, host_separation))"
    hosts = regions.hosts(boxes_df, can_improve_bounds, alike=["segmentation"]).filter(
        "host_is_tighter"
    )
    replicated_df = regions.send(hosts, _replicate_to_candidate_regions)
    extents_df = regions.apply(
        replicated_df,
        lambda rows: _measure_partial_extents(rows, refined_bounds),
        _PARTIAL_EXTENTS_DDL,
    )
    return _merge_extents(extents_df)


def _estimate_extents_from_extremes(sites: Sites) -> dict[ClusterKey, Extent]:
    """Estimate extents from each cluster's extreme sites along the hypercube diagonals."""
    diagonals = np.array(
        list(islice(product((-1.0, 1.0), repeat=sites.dimensions), DIAGONALS))
    )
    directions = np.vstack([diagonals, -diagonals])

    def generate_candidates(batch: Batch) -> CandidateEntries:
        projections = batch.points @ directions.T
        for cluster, members in batch.clusters():
            for direction, farthest in enumerate(
                members[projections[members].argmax(axis=0), None]
            ):
                yield (*cluster, direction), farthest, projections[farthest, direction]

    extreme_points = {}
    for (*cluster, _), top_candidate in sites.best(generate_candidates, keep=1).items():
        extreme_points.setdefault(tuple(cluster), []).append(top_candidate.points[0])
    extents = {}
    for cluster, points in extreme_points.items():
        other_clusters = [
            other
            for other in extreme_points
            if other[0] == cluster[0] and other != cluster
        ]
        cluster_points = np.array(points)
        other_points = np.array(
            [p for other in other_clusters for p in extreme_points[other]]
        )
        separation = min_distance(cluster_points, other_points, known=np.inf)
        extents[cluster] = Extent(
            max_distance(cluster_points, cluster_points, known=0.0), separation
        )
    return extents


def _measure_partial_extents(
    rows: pa.Table, bounds: dict[ClusterKey, Extent]
) -> pa.Table:
    """Return the bounding box of each cluster in `rows`, and its extent where it improves on `bounds`."""
    batch, partial_extents = Batch.of(rows), []
    for cluster, members in batch.clusters():
        cluster_points = batch.points[members]
        other_points = np.delete(batch.points, members, axis=0)
        diameter = max_distance(
            cluster_points, cluster_points, bounds[cluster].diameter
        )
        separation = min_distance(
            cluster_points, other_points, bounds[cluster].separation
        )
        partial_extents.append(
            (
                *cluster,
                cluster_points.min(axis=0),
                cluster_points.max(axis=0),
                diameter,
                separation,
            )
        )
    segmentation, label, low, high, diameter, separation = map(
        np.array, zip(*partial_extents)
    )
    return pa.table(
        {
            REGION: pa.repeat(rows[REGION][0], len(partial_extents)),
            "low": to_list_array(low),
            "high": to_list_array(high),
            "segmentation": segmentation,
            "label": label,
            "diameter": diameter,
            "separation": separation,
        }
    )


def _merge_extents(partial_extents_df: DataFrame) -> dict[ClusterKey, Extent]:
    merged_df = partial_extents_df.groupBy(_CLUSTER_KEY).agg(
        F.max("diameter"), F.min("separation")
    )
    return {row[:2]: Extent(*row[2:]) for row in merged_df.collect()}


def _replicate_to_candidate_regions(residents: pa.Table, hosts: pa.Table) -> pa.Table:
    batch, replicas = Batch.of(residents), []
    members_by_cluster = dict(batch.clusters())
    columns = *_CLUSTER_KEY, "host_label", "diameter", "separation", "host_separation"
    for (
        region,
        low,
        high,
        segmentation,
        label,
        host_label,
        diameter,
        *separations,
    ) in iter_target_boxes(hosts, *columns):
        members = members_by_cluster[segmentation, label]
        points = batch.points[members]
        if label == host_label:
            replicas.append(
                (region, members[box_span(points, points, low, high) > diameter])
            )
        else:
            replicas.append(
                (region, members[box_gap(points, points, low, high) < max(separations)])
            )
    return with_replicas(residents, replicas)
