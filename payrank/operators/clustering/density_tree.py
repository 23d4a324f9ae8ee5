"""The DBSCAN cluster hierarchy over all radii, as a minimum spanning tree (Campello et al., 2013).

A customer's *core radius* is the smallest radius at which it is a core point. Two customers become
neighbouring core points at their *mutual reachability distance*: the maximum of their distance and
their core radii. In a minimum spanning tree under that distance, the edges up to a given radius
therefore connect exactly the DBSCAN clusters at that radius.

Identical vectors are deduplicated into a single site.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.clustering.dbscan import MIN_NEIGHBOURS, MIN_RADIUS
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup, disable_broadcast
from payrank.operators.ordering import with_row_number
from payrank.operators.spatial.components import label_document_components
from payrank.operators.spatial.neighbours import compute_distances_per_region
from payrank.operators.spatial.sites import deduplicate_into_sites
from payrank.operators.spatial.spanning import compute_minimum_spanning_tree
from payrank.workspace import get_parallelism, materialize, stored

# Candidate radii grow geometrically from `MIN_RADIUS`, doubling after this many steps.
STEPS_PER_DOUBLING = 8

# A radius is only eligible if at least this fraction of the customers are core points.
MIN_CORE_SHARE = 0.5

# Approximate number of neighbours each task sorts when computing core radii.
NEIGHBOURS_PER_TASK = 200_000


class DensityLevel(NamedTuple):
    """The number of DBSCAN core points and clusters at a given radius."""

    radius: float
    cores: int
    clusters: int


@dataclass(frozen=True)
class DensityTree:
    """A minimum spanning tree over the customers.

    `links` holds the edges, numbered by `step` in ascending `radius` order, with each endpoint's
    document and core radius.
    """

    links: DataFrame

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        min_neighbours: int = MIN_NEIGHBOURS,
        core_radii: DataFrame | None = None,
    ) -> "DensityTree":
        """Build the exact tree. It has no edges if there are fewer than `min_neighbours` customers.

        Pass `core_radii` to reuse the output of `compute_core_radii` for these customers.
        """
        customers = customers.select(DOCUMENT_COLUMN, FEATURES)
        sites = core_radii
        if sites is None:
            sites = compute_core_radii(customers, min_neighbours)

        # An edge to a duplicate vector has the smallest mutual reachability distance a customer can have.
        shared_sites = sites.filter("weight > 1").selectExpr(
            FEATURES, f"{DOCUMENT_COLUMN} AS first", "floor"
        )
        duplicates = join_lookup(customers, shared_sites, FEATURES, "inner").filter(
            f"{DOCUMENT_COLUMN} > first"
        )
        edges = duplicates.selectExpr(
            "first AS left_document",
            f"{DOCUMENT_COLUMN} AS right_document",
            *(
                f"floor AS {name}"
                for name in ("left_core_radius", "right_core_radius", "radius")
            ),
        )
        if (num_sites := sites.count()) > 1:
            edges = edges.union(compute_minimum_spanning_tree(sites, num_sites))
        sort_cols = ["radius", "left_document", "right_document"]
        return cls(
            with_row_number(materialize(edges), sort_cols, "step").select(
                "step", *edges.columns
            )
        )

    def core_radii(self) -> DataFrame:
        """Return each customer's `core_radius`."""
        endpoints = "stack(2, left_document, left_core_radius, right_document, right_core_radius)"
        return self.links.selectExpr(
            f"{endpoints} AS ({DOCUMENT_COLUMN}, core_radius)"
        ).distinct()

    def cut(self, radius: float) -> DataFrame:
        """Return the core points at `radius`, with each cluster's minimum document as `cluster_document`."""
        cores = self.core_radii().filter(F.col("core_radius") <= radius)
        return label_document_components(
            cores, self.links.filter(F.col("radius") <= radius)
        )

    def levels(self) -> list[DensityLevel]:
        """Count core points and clusters at increasing radii, until all customers form one cluster.

        Each core point adds a cluster and each edge removes one, so cumulative counts are enough.
        """
        max_radius = self.links.agg(F.max("radius")).first()[0]
        radii = [] if max_radius is None else [MIN_RADIUS]
        while radii and radii[-1] < max_radius:
            radii.append(MIN_RADIUS * 2 ** (len(radii) / STEPS_PER_DOUBLING))
        core_events = self.core_radii().selectExpr(
            "core_radius radius", "1 AS cores", "1 AS clusters"
        )
        events = core_events.union(self.links.selectExpr("radius", "0", "-1"))
        level_sums = events.groupBy(radius_level_index(radii)).sum("cores", "clusters")
        deltas = {i: sums for i, *sums in level_sums.collect()}
        levels, num_cores, num_clusters = [], 0, 0
        for i, radius in enumerate(radii):
            core_delta, cluster_delta = deltas.get(i, (0, 0))
            num_cores = num_cores + core_delta
            num_clusters = num_clusters + cluster_delta
            levels.append(DensityLevel(radius, num_cores, num_clusters))
        return levels


def radius_level_index(radii: list[float]) -> Column:
    """Return the index of the first value in the ascending `radii` that is >= the row's `radius`."""
    radii_array = F.lit(radii).cast("array<double>")
    return F.size(F.filter(radii_array, lambda radius: radius < F.col("radius")))


def find_most_stable_radius(
    levels: list[DensityLevel], min_core_share: float = MIN_CORE_SHARE
) -> float | None:
    """Return the middle radius of the longest run of levels with the same cluster count (two or more).

    Only levels that meet `min_core_share` are eligible, and ties go to the first run. If no eligible
    level has multiple clusters, return the smallest eligible radius. Return None if `levels` is empty.
    """
    eligible = [
        level for level in levels if level.cores >= min_core_share * levels[-1].cores
    ]
    runs = [
        list(run)
        for num_clusters, run in groupby(eligible, lambda level: level.clusters)
        if num_clusters > 1
    ]
    longest_run = max(runs, key=len, default=eligible[:1])
    return longest_run[len(longest_run) // 2].radius if longest_run else None


def compute_core_radii(
    customers: DataFrame, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Compute and store the core radius of each distinct vector, for reuse by the tree and DBSCAN."""
    return stored(
        _with_core_radii(customers.select(DOCUMENT_COLUMN, FEATURES), min_neighbours)
    )


def _with_core_radii(customers: DataFrame, min_neighbours: int) -> DataFrame:
    """Return the sites with their core radius as `floor`, or no rows if there are too few customers."""
    sites, num_sites, _ = deduplicate_into_sites(customers)
    k = max(min_neighbours, 1)
    num_partitions = max(get_parallelism(sites), num_sites * k // NEIGHBOURS_PER_TASK)
    distances = compute_distances_per_region(sites, num_sites, k).repartition(
        num_partitions, DOCUMENT_COLUMN
    )
    kth_distance = F.sort_array(F.flatten(F.collect_list("distances")))[k - 1]
    radii = (
        distances.groupBy(DOCUMENT_COLUMN)
        .agg(kth_distance.alias("floor"))
        .filter("floor < double('inf')")
    )
    return sites.select(DOCUMENT_COLUMN, FEATURES, "weight").join(
        disable_broadcast(radii), DOCUMENT_COLUMN
    )
