"""Connected components of a graph with integer node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.joins import join_lookup, disable_broadcast
from payrank.operators.ordering import with_row_number
from payrank.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_tables,
    stored,
)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def connected_components(edges: DataFrame) -> DataFrame:
    """Convert (`node`, `other`) edges to (`node`, `root`) rows, omitting the roots themselves.

    A component's root is its smallest node. Each batch of edges is first reduced to star graphs.
    In each iteration, a node then takes its smallest neighbour as its parent. The parent edge is
    rewired to the grandparent, and any other edge to the parents of both endpoints (Liu and
    Tarjan, 2019). The edge count never grows, and all components converge to stars in about
    log(nodes) iterations.
    """
    canonical_edges = _canonicalize_edges(edges)
    with scratch_tables(edges.sparkSession, "components") as store:
        edges = store(
            canonical_edges.mapInArrow(_reduce_to_stars, "node bigint, other bigint")
        )
        while True:
            parents, metrics = materialize_with_metrics(
                _find_parents(edges), store, inner=F.count_if("is_inner")
            )
            if not metrics["inner"]:
                return materialize(edges.withColumnRenamed("other", "root"))
            edges = store(_canonicalize_edges(_rewire_edges(edges, parents)))


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return nodes that have a `parent`. `is_inner` flags those with degree > 1; stars have none."""
    endpoints = edges.selectExpr("stack(2, node, other, other, NULL) AS (node, lesser)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("min(lesser) AS parent"), F.expr("count(*) > 1 AS is_inner")
    )
    return nodes.filter("parent IS NOT NULL")


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    other_parents = disable_broadcast(
        parents.selectExpr("node AS other", "parent AS above")
    )
    # Join on `other` last so that Spark can split partitions skewed by a root with many children.
    joined_df = edges.join(disable_broadcast(parents), "node").join(
        other_parents, "other", "left"
    )
    return joined_df.selectExpr(
        "IF(other = parent, node, parent) node", "ifnull(above, other) other"
    )


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, node_indices = np.unique(
            [batch["node"], batch["other"]], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_sets(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "other": nodes[roots]}).filter(
            nodes > nodes[roots]
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    endpoint_exprs = "greatest(node, other) AS node", "least(node, other) AS other"
    return edges.filter("node <> other").selectExpr(*endpoint_exprs).distinct()


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, leaving unmatched nodes unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS moved_to")
    joined_df = join_lookup(df, root_lookup, column)
    return joined_df.withColumn(column, F.coalesce("moved_to", column)).select(
        df.columns
    )


def label_document_components(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Label each document with `cluster_document`, the smallest document in its component.

    Each link has a `left_document` and a `right_document`, both of which must be in `documents`.
    """
    node_ids = stored(
        with_row_number(documents.select(DOCUMENT_COLUMN), [DOCUMENT_COLUMN], "node")
    )
    edges = links.join(node_ids.toDF("left_document", "node"), "left_document").join(
        node_ids.toDF("right_document", "other"), "right_document"
    )
    document_roots = replace_with_roots(node_ids, "node", connected_components(edges))
    return join_lookup(
        document_roots, node_ids.toDF("cluster_document", "node"), "node"
    ).drop("node")
