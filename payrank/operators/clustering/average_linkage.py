"""Distributed bottom-up average-linkage clustering that builds the full dendrogram without a distance matrix.

All reciprocal nearest neighbours can be merged at once (Sumengen et al., 2021). Each round
partitions the clusters into regions, and each region performs the merges that no outside cluster
could affect. The space is rotated between rounds so that the region boundaries move. Only the last
`FINAL_ROUND_CLUSTERS` clusters, each summarized by a few cells, are processed in a single task.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.geometry import box_gap, to_list_array, to_matrix
from payrank.operators.clustering.agglomeration import Agglomeration, Merge
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import with_row_number
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.components import label_document_components
from payrank.operators.spatial.regions import REGION, TARGET_REGION_ROWS, Regions
from payrank.operators.spatial.sites import deduplicate_into_sites
from payrank.workspace import materialize, materialize_with_metrics, stored

FINAL_ROUND_CLUSTERS = 1_000

# Initial minimum region count. It is independent of the core count so that ties break the same way
# on any machine, and is halved whenever a round leaves more than `SLOW_ROUND_RATIO` of the clusters.
INITIAL_REGIONS = 8
SLOW_ROUND_RATIO = 0.7

# This many consecutive rounds without a merge means that every cluster is near a region boundary.
MAX_IDLE_ROUNDS = 20

HEIGHT_COLUMNS = ["height", "least_height", "greatest_height"]

# A round outputs two row types: clusters (`cells` is set) and merges (`right_document` is set).
_ROUND_SCHEMA = pa.schema(
    {
        DOCUMENT_COLUMN: pa.string(),
        "level": pa.float64(),
        FEATURES: pa.list_(pa.float64()),
        "spread": pa.float64(),
        "cells": pa.list_(pa.float64()),
        "right_document": pa.string(),
        "customers": pa.int64(),
        **dict.fromkeys(HEIGHT_COLUMNS, pa.float64()),
    }
)
_CLUSTER_COLUMNS = _ROUND_SCHEMA.names[:5]

# Maps a region's clusters and the bounding boxes of nearby regions to its output for the round.
_MergeTask = Callable[[pa.Table, pa.Table | None], pa.Table]


@dataclass(frozen=True)
class Dendrogram:
    """The `merges`, numbered by `step`, and the number of `distinct` vectors clustered.

    Each merge records the minimum document of each side, the number of `customers` in the merged
    cluster, and the `height`: the estimated mean distance between the sides. The exact value is
    bounded by `least_height` and `greatest_height`. All three are equal while the sides contain
    few distinct vectors.
    """

    merges: DataFrame
    distinct: int

    @classmethod
    def of(
        cls, customers: DataFrame, last_clusters: int = FINAL_ROUND_CLUSTERS
    ) -> "Dendrogram":
        """Build the dendrogram, merging duplicate vectors first, one at a time.

        Fewer than two customers produce no merges.
        """
        customers = customers.select(DOCUMENT_COLUMN, FEATURES)
        sites, num_sites, dimensions = deduplicate_into_sites(customers)
        round_merges = _run_merge_rounds(sites, num_sites, dimensions, last_clusters)
        merges = materialize(
            reduce(
                DataFrame.unionByName,
                round_merges,
                _merge_duplicate_vectors(customers, sites),
            )
        )
        numbered = with_row_number(
            merges, ["level", "customers", "right_document"], "step"
        )
        document_cols = f"{DOCUMENT_COLUMN} AS left_document", "right_document"
        return cls(
            numbered.selectExpr("step", *document_cols, "customers", *HEIGHT_COLUMNS),
            num_sites,
        )

    def cut(self, customers: DataFrame, sizes: Iterable[int]) -> DataFrame:
        """Return each customer's `cluster` for every feasible `k`, numbering clusters by minimum document."""
        sizes = {size for size in sizes if 1 <= size <= self.distinct}
        top_merges = (
            self.merges.orderBy(F.desc("step"))
            .limit(max(sizes, default=1) - 1)
            .collect()
        )
        documents = [customers.agg(F.min(DOCUMENT_COLUMN)).first()[0]]
        parents = {}
        labels = []
        for merge in top_merges:
            documents.append(merge.right_document)
            parents[merge.right_document] = merge.left_document
        for size in sizes:
            cluster_ids = {
                doc: cluster_id
                for cluster_id, doc in enumerate(sorted(documents[:size]), start=1)
            }
            for doc in documents[size:]:
                cluster_ids[doc] = cluster_ids[parents[doc]]
            labels += [
                (doc, size, cluster_id) for doc, cluster_id in cluster_ids.items()
            ]

        lower_merges = (
            self.merges.where(F.col("step") < top_merges[-1].step)
            if top_merges
            else self.merges
        )
        ddl = "cluster_document string, k int, cluster int"
        label_lookup = F.broadcast(
            create_literal_table(customers.sparkSession, labels, ddl)
        )
        labelled = label_document_components(customers, lower_merges).join(
            label_lookup, "cluster_document"
        )
        return labelled.select(DOCUMENT_COLUMN, "k", "cluster")


def _merge_duplicate_vectors(customers: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the merges that attach each duplicate to the minimum document with the same vector."""
    shared_sites = sites.where("weight > 1").selectExpr(
        FEATURES, f"{DOCUMENT_COLUMN} AS first"
    )
    duplicates = join_lookup(customers, shared_sites, FEATURES, "inner").where(
        f"{DOCUMENT_COLUMN} > first"
    )
    numbered = with_row_number(
        materialize(duplicates.drop(FEATURES)), ["first", DOCUMENT_COLUMN], "position"
    )
    group_starts = numbered.groupBy("first").agg(F.min("position").alias("front"))
    return join_lookup(numbered, group_starts, "first").selectExpr(
        f"first AS {DOCUMENT_COLUMN}",
        "-1D AS level",
        f"{DOCUMENT_COLUMN} AS right_document",
        "position - front + 2 AS customers",
        *(f"0D AS {name}" for name in HEIGHT_COLUMNS),
    )


def _run_merge_rounds(
    sites: DataFrame, num_clusters: int, dimensions: int, last_clusters: int
) -> list[DataFrame]:
    """Merge the sites until one cluster remains, and return the merges from each round."""
    cells_expr = f"concat(array(double(weight), 0D), {FEATURES}) AS cells"
    clusters = sites.selectExpr(
        DOCUMENT_COLUMN, "0D AS level", FEATURES, "0D AS spread", cells_expr
    )
    round_merges = []
    rotation = np.eye(dimensions)
    min_regions = INITIAL_REGIONS
    idle_rounds = 0
    for round_index in count():
        if num_clusters <= 1:
            return round_merges
        if idle_rounds == MAX_IDLE_ROUNDS:
            raise RuntimeError(
                f"{dimensions} dimensions leave no cluster clear of the borders"
            )
        next_rotation = np.linalg.qr(
            np.random.default_rng(round_index).normal(size=rotation.shape)
        ).Q
        task = _make_region_task(rotation, next_rotation)
        if (
            num_clusters <= last_clusters
            or min_regions == 1
            and num_clusters <= TARGET_REGION_ROWS
        ):
            result = _run_global_round(clusters, task)
        else:
            result = _run_partitioned_round(
                Regions.of(clusters, num_clusters, min_regions), task
            )
        result, metrics = materialize_with_metrics(
            result, stored, left=F.count("cells")
        )
        round_merges.append(
            result.where("cells IS NULL").drop(FEATURES, "spread", "cells")
        )
        clusters = result.where("cells IS NOT NULL").select(_CLUSTER_COLUMNS)
        rotation = next_rotation
        if metrics["left"] > SLOW_ROUND_RATIO * num_clusters:
            min_regions = max(min_regions // 2, 1)
        num_clusters, idle_rounds = metrics["left"], (idle_rounds + 1) * (
            metrics["left"] == num_clusters
        )


def _make_region_task(rotation: np.ndarray, next_rotation: np.ndarray) -> _MergeTask:
    return lambda rows, nearby_boxes: _merge_in_region(
        rotation, next_rotation, rows, nearby_boxes
    )


def _run_global_round(clusters: DataFrame, task: _MergeTask) -> DataFrame:
    single_group = clusters.groupBy(F.lit("all"))
    return single_group.applyInArrow(
        lambda rows: task(rows, None), from_arrow_schema(_ROUND_SCHEMA)
    )


def _run_partitioned_round(regions: Regions, task: _MergeTask) -> DataFrame:
    """Run one merge round in each region.

    Linkage distances within a region are bounded by its diagonal plus twice the maximum spread.
    """
    boxes = regions.boxes(
        regions.rows.selectExpr(REGION, FEATURES, "2 * spread AS reach")
    )
    squared_sides = "zip_with(high, low, (high, low) -> pow(high - low, 2))"
    diagonal = F.expr(
        f"sqrt(aggregate({squared_sides}, 0D, (sum, square) -> sum + square))"
    )
    boxes = materialize(boxes.withColumn("reach", F.col("reach") + diagonal))
    nearby_boxes = regions.hosts(boxes, "gap <= reach")
    return regions.apply_with(nearby_boxes, task, from_arrow_schema(_ROUND_SCHEMA))


def _merge_in_region(
    rotation: np.ndarray,
    next_rotation: np.ndarray,
    rows: pa.Table,
    nearby_boxes: pa.Table | None,
) -> pa.Table:
    """Return a region's merges and remaining clusters, with centroids rotated for the next round."""
    rows = rows.sort_by(DOCUMENT_COLUMN)
    cells = [
        flat_cells.reshape(-1, 2 + len(rotation))
        for flat_cells in rows["cells"].to_numpy()
    ]
    corners = (
        [to_matrix(nearby_boxes[corner]) for corner in ("host_low", "host_high")]
        if nearby_boxes
        else []
    )

    def distance_to_nearest_box(centroid: np.ndarray) -> float:
        return (
            box_gap(*[centroid @ rotation] * 2, *corners).min() if corners else np.inf
        )

    agglomeration = Agglomeration(cells, rows["level"].to_pylist())
    agglomeration.join_mutual_nearest(distance_to_nearest_box)

    remaining = agglomeration.remaining()
    clusters = {
        DOCUMENT_COLUMN: rows[DOCUMENT_COLUMN].take(remaining),
        "level": np.take(agglomeration.levels, remaining),
        FEATURES: to_list_array(
            np.ascontiguousarray(agglomeration.means[remaining] @ next_rotation)
        ),
        "spread": np.sqrt(agglomeration.variances[remaining]),
        "cells": [agglomeration.cells[i].ravel() for i in remaining],
    }
    tables = [_ROUND_SCHEMA.empty_table(), pa.table(clusters)]
    if merges := dict(zip(Merge._fields, map(list, zip(*agglomeration.merges)))):
        left, right = (
            rows[DOCUMENT_COLUMN].take(merges.pop(side)) for side in ("left", "right")
        )
        tables.append(
            pa.table({DOCUMENT_COLUMN: left, "right_document": right, **merges})
        )
    return pa.concat_tables(tables, promote_options="default")
