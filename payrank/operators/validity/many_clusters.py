"""Dunn index and silhouette of a segmentation with any number of clusters, such as DBSCAN's.

The metrics and their accuracy match `dunn` and `silhouette`. Here, however, per-cluster statistics
stay in a DataFrame, and each task receives only the clusters relevant to its region.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import (
    box_gap,
    box_span,
    group_indices_by_label,
    squared_distances,
    to_matrix,
)
from payrank.functions.numbers import sql_double
from payrank.functions.vectors import squared_distance_between, squared_distance_to
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.spatial.regions import (
    REGION,
    Regions,
    iter_target_boxes,
    with_replicas,
)
from payrank.operators.spatial.sites import LABELS, deduplicate_into_sites
from payrank.operators.spatial.sketch import Sketch
from payrank.operators.spatial.strangers import nearest_strangers
from payrank.operators.spatial.tiles import (
    DISTANCE_EPSILON,
    max_distance,
    split_into_tiles,
)
from payrank.operators.validity.silhouette import (
    TOLERANCE,
    Cells,
    Widths,
    compute_width_bounds,
)
from payrank.workspace import materialize, stored

_TILE_POINTS = 256

# At least one of any two clusters is not the point's own, so clusters beyond the second nearest
# bounding box cannot be its neighbouring cluster.
_DISTANCE_UPPER_BOUND = "IF(host_is_centre, hypot(span, host_floor), double('inf'))"
_IS_NEIGHBOUR_CANDIDATE = f"""NOT is_centre AND host_is_centre AND gap - {DISTANCE_EPSILON} <= ifnull(
    nth_value({_DISTANCE_UPPER_BOUND}, 2) OVER (
        PARTITION BY {REGION}, is_centre ORDER BY {_DISTANCE_UPPER_BOUND}
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING),
    double('inf'))"""


@dataclass(frozen=True)
class ManyClusters:
    """Holds `count` sites, each joined to its row of `clusters` on the cluster label `party`."""

    sites: DataFrame
    clusters: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(cls, customers: DataFrame, label: Column) -> "ManyClusters":
        """Build from customers with feature vectors, in two or more clusters numbered from 0."""
        labelled = customers.select(
            DOCUMENT_COLUMN, FEATURES, F.array(label).alias(LABELS)
        )
        sites, site_count, dimensions = deduplicate_into_sites(labelled)
        sites = sites.selectExpr(
            DOCUMENT_COLUMN, FEATURES, "weight", f"bigint({LABELS}[0]) AS party"
        )
        centroids = sites.groupBy("party").agg(
            _weighted_mean_vector(FEATURES, dimensions).alias("centre")
        )
        with_centroids = join_lookup(sites, centroids, "party")
        squared_distance = squared_distance_between(FEATURES, "centre", dimensions)
        clusters = with_centroids.groupBy("party", "centre").agg(
            F.sqrt(_weighted_mean(squared_distance)).alias("spread"),
            F.sqrt(F.max(squared_distance)).alias("radius"),
            F.max_by(FEATURES, squared_distance).alias("outermost"),
        )
        clusters = stored(clusters)
        return cls(
            stored(sites.join(clusters, "party")), clusters, site_count, dimensions
        )

    def dunn(self) -> float | None:
        """Return the minimum inter-cluster distance over the maximum diameter, or None if that is 0."""
        search_exprs = "0D AS floor", "true AS seeks", "true AS is_target"
        regions = Regions.of(
            self.sites.selectExpr(DOCUMENT_COLUMN, FEATURES, "party", *search_exprs),
            self.count,
        )
        separation = nearest_strangers(regions).agg(F.min("reach")).first()[0]
        diameter = self._greatest_diameter()
        return separation / diameter if diameter else None

    def silhouette(self, tolerance: float = TOLERANCE) -> Widths:
        """Bound the sum of silhouette widths, refining the grid until the error is within `tolerance`."""
        centroid_exprs = "string(party)", "centre", "0", "party", "spread", "true"
        centroids = self.clusters.selectExpr(*centroid_exprs)
        site_exprs = (
            DOCUMENT_COLUMN,
            FEATURES,
            "weight",
            "party",
            "0D AS floor",
            "false AS is_centre",
        )
        sites_and_centroids = self.sites.selectExpr(*site_exprs).union(centroids)
        regions = Regions.of(sites_and_centroids, self.count + centroids.count())
        boxes = materialize(
            regions.boxes(regions.rows.drop(DOCUMENT_COLUMN, "weight", "party"))
        )
        region_pairs = regions.hosts(boxes, _IS_NEIGHBOUR_CANDIDATE).select(
            REGION, f"host_{REGION}"
        )
        region_pairs = region_pairs.union(
            boxes.filter("NOT is_centre").select(REGION, REGION)
        )
        region_centroids = regions.rows.filter("is_centre").withColumnRenamed(
            REGION, f"host_{REGION}"
        )
        candidates = region_pairs.join(region_centroids, f"host_{REGION}")
        required = stored(
            regions.apply_with(
                candidates, _find_required_clusters, f"{REGION} int, party long"
            )
        )

        for level in count(1):
            cells = required.join(self._cells(2**level), "party")
            ddl = "customers bigint, lowest double, highest double"
            sums = regions.apply_with(cells, _compute_width_bounds, ddl).groupBy().sum()
            if (widths := Widths(*sums.first())).error <= tolerance:
                return widths

    def _greatest_diameter(self) -> float:
        """Return the maximum cluster diameter.

        Distances to each cluster's outermost site give a lower bound that prunes most pairs.
        """

        def distance_to(column: str) -> Column:
            return F.sqrt(squared_distance_between(FEATURES, column, self.dimensions))

        lower_bound = self.sites.agg(F.max(distance_to("outermost"))).first()[0]
        candidates = self.sites.filter(
            distance_to("centre") + F.col("radius") + DISTANCE_EPSILON > lower_bound
        )
        endpoints = stored(candidates.select(DOCUMENT_COLUMN, FEATURES, "party"))
        regions = Regions.of(endpoints, endpoints.count())
        boxes = materialize(regions.boxes(regions.rows.drop(DOCUMENT_COLUMN)))
        join_condition = f"party = host_party AND span > {sql_double(lower_bound)}"
        target_boxes = regions.hosts(boxes, join_condition, alike=["party"]).filter(
            "host_is_tighter"
        )

        def replicate_endpoints(
            residents: pa.Table, target_boxes: pa.Table
        ) -> pa.Table:
            points = to_matrix(residents[FEATURES])
            replicas = []
            indices_by_label = dict(
                group_indices_by_label(residents["party"].to_numpy())
            )
            for region, low, high, label in iter_target_boxes(target_boxes, "party"):
                members = points[indices_by_label[label]]
                replicas.append(
                    (
                        region,
                        indices_by_label[label][
                            box_span(members, members, low, high) > lower_bound
                        ],
                    )
                )
            return with_replicas(residents, replicas)

        def compute_max_diameter(region_rows: pa.Table) -> pa.Table:
            points = to_matrix(region_rows[FEATURES])
            diameter = lower_bound
            for _, indices in group_indices_by_label(region_rows["party"].to_numpy()):
                diameter = max_distance(points[indices], points[indices], diameter)
            return pa.table({"diameter": [diameter]})

        diameters = regions.apply(
            regions.send(target_boxes, replicate_endpoints),
            compute_max_diameter,
            "diameter double",
        )
        return diameters.agg(F.max("diameter")).first()[0]

    def _cells(self, cells_per_spread: int) -> DataFrame:
        """Aggregate each cluster into grid cells.

        The resolution is `cells_per_spread` at the centroid and decreases with distance from it.
        """
        offset = F.zip_with(FEATURES, "centre", lambda x, y: x - y)
        offsets = self.sites.withColumn("offset", offset)
        cell_key = f"transform(offset, x -> rint(asinh(try_divide(x, spread)) * {cells_per_spread}))"
        squared_norms = [
            squared_distance_to(column, [0.0] * self.dimensions)
            for column in ("offset", "shift")
        ]
        cells = offsets.groupBy("party", "centre", F.expr(cell_key)).agg(
            F.count("*").alias("sites"),
            F.sum("weight").alias("customers"),
            _weighted_mean_vector("offset", self.dimensions).alias("shift"),
            _weighted_mean(squared_norms[0]).alias("square"),
        )
        variance = F.when(
            F.col("sites") > 1, F.abs(F.col("square") - squared_norms[1])
        ).otherwise(0)
        centroid = F.zip_with("centre", "shift", lambda x, y: x + y)
        cell_stats = centroid.alias("centroid"), variance.alias("variance")
        return cells.select("party", "customers", *cell_stats)


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _weighted_mean_vector(column: str, dimensions: int) -> Column:
    return F.array(*(_weighted_mean(F.col(column)[axis]) for axis in range(dimensions)))


def _iter_tiles_with_candidates(
    points: np.ndarray, centroids: np.ndarray, spreads: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile of points with the clusters that may be among the two nearest to any of them."""

    def find_candidates(
        lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> np.ndarray:
        second_smallest = np.sort(upper_bounds, axis=1)[:, :2].max(
            axis=1, keepdims=True
        )
        return np.flatnonzero(
            (lower_bounds <= second_smallest + DISTANCE_EPSILON).any(axis=0)
        )

    for tile in split_into_tiles(points, _TILE_POINTS):
        boxes = centroids, centroids, points[tile].min(axis=0), points[tile].max(axis=0)
        candidates = find_candidates(
            box_gap(*boxes)[None], np.hypot(box_span(*boxes), spreads)[None]
        )
        distances = np.sqrt(squared_distances(points[tile], centroids[candidates]))
        yield tile, candidates[
            find_candidates(distances, np.hypot(distances, spreads[candidates]))
        ]


def _find_required_clusters(residents: pa.Table, offered: pa.Table) -> pa.Table:
    sites = residents.filter(~residents["is_centre"].to_numpy())
    label_arrays = [sites["party"].to_numpy()]
    if len(sites):
        coordinates = to_matrix(sites[FEATURES]), to_matrix(offered[FEATURES])
        tiles = _iter_tiles_with_candidates(*coordinates, offered["floor"].to_numpy())
        label_arrays += [
            offered["party"].to_numpy()[candidates] for _, candidates in tiles
        ]
    required = np.unique(np.concatenate(label_arrays))
    return pa.table(
        {REGION: pa.repeat(residents[REGION][0], len(required)), "party": required}
    )


def _compute_width_bounds(residents: pa.Table, cells: pa.Table) -> pa.Table:
    sites = residents.filter(~residents["is_centre"].to_numpy())
    sums = np.zeros(2)
    weights = sites["weight"].to_numpy()
    labels = sites["party"].to_numpy()
    if len(sites):
        cell_sizes = cells["customers"].to_numpy()
        cell_variances = cells["variance"].to_numpy()
        columns = cell_sizes, to_matrix(cells["centroid"]), cell_variances
        clusters = {
            label: Cells.of(Sketch(None, *(column[indices] for column in columns)))
            for label, indices in group_indices_by_label(cells["party"].to_numpy())
        }
        cluster_labels = np.array(list(clusters))
        points = to_matrix(sites[FEATURES])
        centroids, variances = zip(
            *((cluster.mean, cluster.variance) for cluster in clusters.values())
        )
        for tile, candidates in _iter_tiles_with_candidates(
            points, np.array(centroids), np.sqrt(variances)
        ):
            tile_clusters = {
                label: clusters[label]
                for label in np.union1d(cluster_labels[candidates], labels[tile])
            }
            sums += weights[tile] @ compute_width_bounds(
                points[tile], labels[tile], tile_clusters
            )
    return pa.table(
        {"customers": [weights.sum()], "lowest": sums[:1], "highest": sums[1:]}
    )
