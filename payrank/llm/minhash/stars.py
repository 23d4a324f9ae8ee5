"""Turn LSH buckets into verified edges without enumerating all pairs in a bucket.

A bucket of n sets forms a star graph with n - 1 candidate edges to its centre. Verifying an edge
yields the member's `difference`: the symmetric difference of its shingles and the centre's. Star
edges alone would miss two members that match each other but do not both match the centre. The
symmetric difference of two members equals that of their `difference` arrays, so these short arrays
are enough to check the remaining pairs exactly.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.llm.crowds import open_meetings, assign_components
from payrank.llm.ragged import flatten, intersection_sizes
from payrank.operators.spatial.components import union_sets
from payrank.workspace import Store

# Salting: a centre's shingle set is replicated once per this many members of its largest bucket.
MEMBERS_PER_CHUNK = 500

# A member's load is its difference size plus this overhead, which bounds the pairs per group.
LOAD_PER_MEMBER = 1_000

_EDGE_KEYS = ["centre", "set_id"]

Sizes = Column | np.ndarray


def build_star_edges(set_buckets: DataFrame, store: Store) -> DataFrame:
    """Return the distinct `centre`, `set_id` edges of all shared buckets, with a salt in `lot`.

    A bucket's centre is the member whose shared buckets have the largest total size. Among near
    duplicates this is the one closest to the original, so their buckets choose the same centre and
    the edge count stays low.
    """
    memberships = set_buckets.selectExpr("set_id", "explode(buckets) AS bucket")
    # Materialize both sides of each join so Spark can split a skewed bucket across tasks.
    bucket_sizes = store(memberships.groupBy("bucket").count().filter("count > 1"))
    collisions = store(memberships.join(bucket_sizes, "bucket"))
    collision_counts = collisions.groupBy("set_id").agg(F.sum("count").alias("company"))
    centre_expr = F.expr("max(struct(company, set_id)).set_id AS centre")
    centres = store(
        collisions.join(collision_counts, "set_id").groupBy("bucket").agg(centre_expr)
    )
    by_edge = (
        collisions.join(centres, "bucket")
        .filter("set_id <> centre")
        .groupBy(_EDGE_KEYS)
    )
    return by_edge.agg(
        F.expr(f"pmod(xxhash64(set_id), ceil(max(count) / {MEMBERS_PER_CHUNK})) lot")
    )


def compare_with_centres(
    edges: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each edge, returning the member's `n_shingles`, `difference` and an `is_link` flag."""
    # Shingle sets are unbounded in size, so use sort-merge joins and never broadcast them.
    members = shingle_sets.select("set_id", "shingles").hint("merge")
    centres = (
        edges.select("centre", "lot")
        .distinct()
        .join(members.toDF("centre", "hub"), "centre")
    )
    pairs = edges.join(members, "set_id").join(centres.hint("merge"), ["centre", "lot"])
    comparisons = pairs.selectExpr(
        *_EDGE_KEYS,
        "bigint(size(shingles)) AS n_shingles",
        "bigint(size(hub)) AS n_hub",
        "concat(array_except(shingles, hub), array_except(hub, shingles)) AS difference",
    )
    margin = _compute_similarity_margin(
        F.expr("n_shingles + n_hub"), F.expr("bigint(size(difference))"), threshold
    )
    return comparisons.withColumn("is_link", margin >= 0)


def find_member_edges(
    comparisons: DataFrame,
    roots: DataFrame,
    threshold: Fraction,
    block_load: int,
    store: Store,
) -> DataFrame:
    """Return `node`, `other` edges spanning the matches within each star not implied by `roots`."""
    member_loads = comparisons.selectExpr(
        *_EDGE_KEYS, f"size(difference) + {LOAD_PER_MEMBER} AS load"
    )
    members = store(assign_components(member_loads, roots))
    stars = members.groupBy("centre").agg(
        F.expr("sum(load) AS load"),
        F.expr("min(component) < max(component) AS is_open"),
    )
    oversized_stars = store(stars.filter(f"is_open AND load > {block_load}"))
    if not oversized_stars.isEmpty():
        # Treat members that cannot match each other as one component, so their pairs are skipped.
        prunable = _find_prunable_members(
            comparisons.join(oversized_stars, "centre", "left_semi"), threshold
        )
        flagged = members.join(prunable, _EDGE_KEYS, "left")
        members = store(
            flagged.withColumn("component", F.expr("ifnull(mark, string(component))"))
        )

    comparison_groups = open_meetings(members, "centre", block_load, store).select(
        *_EDGE_KEYS, "meeting"
    )
    differences = comparisons.select(*_EDGE_KEYS, "n_shingles", "difference")
    group_members = comparison_groups.join(differences.hint("merge"), _EDGE_KEYS)
    return group_members.groupBy("meeting").applyInArrow(
        lambda rows: _build_spanning_edges(rows, threshold), "node bigint, other bigint"
    )


def _compute_similarity_margin(
    sizes: Sizes, difference_sizes: Sizes, threshold: Fraction
) -> Sizes:
    """Return a margin that is non-negative if and only if two sets meet the Jaccard `threshold`.

    `sizes` is the sum of both set sizes, `difference_sizes` the size of their symmetric difference.
    """
    numerator, denominator = threshold.as_integer_ratio()
    return (denominator - numerator) * sizes - (
        denominator + numerator
    ) * difference_sizes


def _find_prunable_members(comparisons: DataFrame, threshold: Fraction) -> DataFrame:
    """Find members whose unique differences alone exceed their share of any pair's margin.

    Two such members cannot match each other. They are typically pages that share a template or
    passage but each have their own content.
    """
    by_shingle = comparisons.withColumn("shingle", F.explode("difference")).groupBy(
        "centre", "shingle"
    )
    shingle_counts = by_shingle.agg(
        *map(F.expr, ["count(*) n", "min(set_id) set_id", "min(n_shingles) size"])
    )
    unique_counts = shingle_counts.filter("n = 1").groupBy(*_EDGE_KEYS, "size").count()
    prunable = unique_counts.filter(
        _compute_similarity_margin(F.col("size"), F.col("count"), threshold) < 0
    )
    return prunable.select(*_EDGE_KEYS, F.lit("aloof").alias("mark"))


def _build_spanning_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a group pairwise and return an edge from each non-root member to its root."""
    ids = rows["set_id"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    shingles, counts = flatten(rows["difference"])
    difference_sizes = (
        counts[:, None] + counts - 2 * intersection_sizes(shingles, counts)
    )
    roots = np.arange(len(ids))
    union_sets(
        roots,
        *np.triu(
            _compute_similarity_margin(
                sizes[:, None] + sizes, difference_sizes, threshold
            )
            >= 0,
            1,
        ).nonzero(),
    )
    return pa.table({"node": ids, "other": ids[roots]}).filter(ids != ids[roots])
