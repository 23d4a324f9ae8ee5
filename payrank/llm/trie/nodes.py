"""Build the trie's nodes and their subtree aggregates in a fixed number of steps.

Most prefixes belong to a single conversation. Once the sketch proves a prefix unique, all longer
ones are unique too, and this *tail* is converted to nodes without a shuffle. Only the possible
duplicates are shuffled by digest and grouped exactly.

A node's *owner* is its member conversation with the smallest id. A conversation's nodes up to its
branch point (`fork`) are owned by conversations with smaller ids, and it owns all later ones. Every
subtree aggregate is therefore a sum over the members of the subtree's root: each contributes its
saved bytes up to the branch point, plus a leaf if it owns one. No tree traversal is needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.staging import stored_steps
from payrank.llm.trie.count_min import MAX_SKETCH_BYTES, CountMin
from payrank.llm.trie.prefixes import (
    DIGEST_COLUMNS,
    TURNS_PER_CHUNK,
    compute_prefix_digests,
)
from payrank.workspace import Store, materialize_with_metrics, stored

# Prefix classes assigned by the sketch: possible duplicate, start of a unique tail, or inside one.
IN_DOUBT, STARTS_TAIL, IN_TAIL = range(3)

# Aggregate functions that combine per-member values into node values.
_NODE_AGGREGATIONS = {
    "conv_id": F.min,
    "depth": F.min,
    "parent_conv_id": F.min,
    "n_convs": F.sum,
    "n_children": F.sum,
    "n_leaves": F.sum,
    "saved_bytes": F.sum,
    "n_ends": F.sum,
    "first_end": F.min,
}


class PrefixTrie(NamedTuple):
    """A trie stored as two tables. A node's key is its smallest member `conv_id` and its `depth`.

    `nodes` holds `parent_conv_id`, the member count `n_convs`, `n_children`, the subtree's
    `n_leaves`, and `saved_bytes`: the UTF-8 bytes deduplicated in the subtree, including the node.
    `n_ends` counts the members that end at the node, and `first_end` is their smallest id.

    `ends` maps each `member` to the node at which it ends.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_sketch_bytes: int = MAX_SKETCH_BYTES,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a trie, rooted at depth 0, from a table of `conv_id`, `turn`, `role` and `text`.

    Every distinct prefix of turns, compared by role and text, is a node. `conversations` may list
    additional ids, which have no turns and end at the root. The sketch and chunk sizes affect only
    performance, never the result.

    Turn numbers are used only for ordering, nulls first. Every row counts as a turn, including
    duplicates, and ties are broken by a hash of role and text. A null role or text is treated as
    empty, and long texts are not truncated. Rows with a null `conv_id` are dropped, and other
    columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    ids = (turns if conversations is None else conversations).selectExpr(
        "bigint(conv_id) conv_id"
    )
    listed_ids = ids.filter(
        "conv_id IS NOT NULL" if conversations is not None else "false"
    )
    with stored_steps(turns.sparkSession, "prefix_trie") as store:
        prefixes = compute_prefix_digests(turns, turns_per_chunk, store)
        prefixes, metrics = materialize_with_metrics(prefixes, store, rows=F.count("*"))
        sketch = CountMin.of(prefixes, metrics["rows"], max_sketch_bytes)
        classified = store(classify_prefixes(prefixes, sketch))

        nonempty_convs = classified.filter("depth = 1").select("conv_id")
        empty_convs = store(listed_ids.subtract(nonempty_convs))
        root_id = nonempty_convs.union(empty_convs).agg(F.min("conv_id")).first()[0]
        branch_points = store(
            _find_branch_points(classified.filter(f"place = {IN_DOUBT}"), store)
        )

        def with_branch_point(df: DataFrame) -> DataFrame:
            defaults = {
                "fork": 0,
                "borrowed": 0,
                "lender": root_id or 0,
                "adds_leaf": True,
            }
            joined = df.join(branch_points, "conv_id", "left")
            return joined.withColumns(
                {k: F.coalesce(k, F.lit(v)) for k, v in defaults.items()}
            )

        candidates, tail_starts, tails = (
            classified.filter(f"place = {prefix_class}") for prefix_class in range(3)
        )
        grouped = _to_singleton_nodes(with_branch_point(candidates)).groupBy(
            DIGEST_COLUMNS
        )
        merged_nodes = grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _NODE_AGGREGATIONS.items())
        )
        tails = tails.selectExpr(
            "*", "0L fork", "0L borrowed", "conv_id lender", "true adds_leaf"
        )
        tail_nodes = _to_singleton_nodes(with_branch_point(tail_starts)).union(
            _to_singleton_nodes(tails)
        )
        nodes = stored(merged_nodes.union(tail_nodes).drop(*DIGEST_COLUMNS))

        ends = with_branch_point(classified.filter("is_last")).selectExpr(
            "conv_id AS member", "IF(depth > fork, conv_id, lender) AS conv_id", "depth"
        )
        ends = stored(
            ends.union(
                empty_convs.select("conv_id", F.lit(root_id).cast("bigint"), F.lit(0))
            )
        )
        return PrefixTrie(
            nodes.union(stored(_build_root_node(nodes, empty_convs))), ends
        )


def classify_prefixes(prefixes: DataFrame, sketch: CountMin) -> DataFrame:
    """Add each prefix's class as `place`. A conversation that spans batches starts a tail in each."""
    broadcast_sketch = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            depths = batch["depth"].to_numpy()
            is_unique = broadcast_sketch.value.proves_single(batch)
            conv_ids, conv_indices = np.unique(
                batch["conv_id"].to_numpy(), return_inverse=True
            )
            tail_starts = np.full(len(conv_ids), depths.max() + 1)
            np.minimum.at(tail_starts, conv_indices[is_unique], depths[is_unique])
            classes = STARTS_TAIL + np.sign(depths - tail_starts[conv_indices])
            yield batch.append_column("place", pa.array(classes, pa.int32()))

    return prefixes.mapInArrow(
        classify_partition, prefixes.selectExpr("*", "int(NULL) AS place").schema
    )


def _find_branch_points(candidates: DataFrame, store: Store) -> DataFrame:
    """Return the branch point and `adds_leaf` flag of each conversation that shares a node.

    The branch point is the last node owned by another conversation. `fork` is its depth, `lender`
    its owner and `borrowed` its cumulative bytes. All three are non-decreasing along a conversation.
    """
    groups = candidates.groupBy(DIGEST_COLUMNS).agg(
        F.expr("count(*) AS n"),
        F.expr("min(conv_id) AS owner"),
        F.expr("every(is_last) AS is_leaf"),
    )
    # Both sides are materialized, so Spark can split a skewed prefix across many join tasks.
    members = candidates.join(store(groups.filter("n > 1")), DIGEST_COLUMNS)
    non_owner_filter = "FILTER (WHERE conv_id <> owner)"
    return members.groupBy("conv_id").agg(
        F.expr(f"max(depth) {non_owner_filter} AS fork"),
        F.expr(f"max(bytes_so_far) {non_owner_filter} AS borrowed"),
        F.expr(f"max(owner) {non_owner_filter} AS lender"),
        F.expr("every(NOT is_last OR is_leaf AND conv_id = owner) AS adds_leaf"),
    )


def _to_singleton_nodes(members: DataFrame) -> DataFrame:
    """Return each member's contribution to its node, which is the full node if it is the only member."""
    return members.selectExpr(
        *DIGEST_COLUMNS,
        "conv_id",
        "depth",
        "IF(depth > fork, IF(depth = fork + 1, lender, conv_id), NULL) AS parent_conv_id",
        "1L AS n_convs",
        "bigint(depth >= fork AND NOT is_last) AS n_children",
        "bigint(adds_leaf) AS n_leaves",
        "IF(depth > fork, 0, borrowed - bytes_so_far + n_bytes) AS saved_bytes",
        "bigint(is_last) AS n_ends",
        "IF(is_last, conv_id, NULL) AS first_end",
    )


def _build_root_node(nodes: DataFrame, empty_convs: DataFrame) -> DataFrame:
    """Build the root node from its children and the conversations without turns."""
    empty_members = empty_convs.selectExpr(
        "conv_id", "1L AS n_convs", "conv_id AS ends_here"
    )
    contributions = nodes.filter("depth = 1").unionByName(
        empty_members, allowMissingColumns=True
    )
    return contributions.selectExpr(
        "min(conv_id) AS conv_id",
        "0L AS depth",
        "bigint(NULL) AS parent_conv_id",
        "sum(n_convs) AS n_convs",
        "count(n_leaves) AS n_children",
        "ifnull(sum(n_leaves), 1) AS n_leaves",
        "ifnull(sum(saved_bytes), 0) AS saved_bytes",
        "count(ends_here) AS n_ends",
        "min(ends_here) AS first_end",
    ).filter("n_convs > 0")
