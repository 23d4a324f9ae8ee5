"""Assign shingle sets to bounded-size partitions so that every similar pair shares a partition.

Almost all document pairs have Jaccard distance 1, so pivots sampled from the whole corpus cannot
prune anything. They only work among overlapping sets, which this partitioning groups together.
The partition key is the `district` column.

Shingles are ordered globally, rarest first. By the prefix filter (Chaudhuri et al., 2006), two sets
that meet the threshold share a shingle in their prefixes. A shingle's *anchor* is the lowest id of
any set containing it, and each set is routed by the anchors of its prefix shingles. A group of near
duplicates usually has one anchor, and a widely quoted passage does not co-locate its documents.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.llm.crowds import open_meetings, assign_components
from payrank.workspace import Store

# Target load per partition. A set's load is its shingle count plus a fixed overhead, which bounds
# both the memory use and the number of pairs in a partition.
MAX_PARTITION_LOAD = 500_000
LOAD_PER_SET = 1_000

# An anchor is a hot key if this many passes shuffle fewer sets than pairing all its blocks would.
HOT_KEY_PASSES = 2
IS_HOT_KEY = f"blocks > {HOT_KEY_PASSES + 1}"


def assign_anchors(
    sets: DataFrame, threshold: Fraction, partition_load: int, store: Store
) -> DataFrame:
    """Return a row per stored set and shared `anchor`, with set `load` and the anchor's `blocks`."""
    members = store(_compute_prefix_anchors(sets, threshold, store))
    loads = members.groupBy("anchor").agg(
        F.sum("load").alias("load"), F.count("*").alias("sets")
    )
    blocks = loads.filter("sets > 1").selectExpr(
        "anchor", f"ceil(load / {partition_load}) AS blocks"
    )
    return store(members.join(store(blocks), "anchor"))


def assign_partitions(
    sets: DataFrame, members: DataFrame, partition_load: int, every_pair: bool
) -> DataFrame:
    """Replicate each set to its partitions (`district`), listing its preceding ones in `earlier`.

    An oversized anchor is split into blocks, and each pair of blocks gets its own partition.
    Unless `every_pair` is set, hot keys are instead salted into single blocks over a few passes.
    This connects most of their sets at linear cost; `partition_unresolved_pairs` handles the rest.
    """
    single_block_load = members.filter("blocks = 1").agg(F.sum("load")).first()[0] or 0
    partitions_expr = f"""CASE
        WHEN blocks = 1 THEN array(pmod(xxhash64(anchor), {single_block_load // partition_load + 1}))
        WHEN {IS_HOT_KEY} AND NOT {every_pair} THEN transform(
            sequence(1, {HOT_KEY_PASSES}),
            deal -> xxhash64(anchor, deal, pmod(xxhash64(set_id, deal), blocks)))
        ELSE transform(
            array_remove(sequence(0L, blocks - 1), own),
            other -> xxhash64(anchor, least(own, other), greatest(own, other)))
        END"""
    assignments = (
        members.selectExpr("*", "pmod(xxhash64(set_id), blocks) AS own")
        .selectExpr("set_id", f"explode({partitions_expr}) AS district")
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_set(district)) AS route"))
    )
    return _replicate_to_partitions(sets, assignments, "slice(route, 1, stop)")


def partition_unresolved_pairs(
    sets: DataFrame,
    hot_members: DataFrame,
    roots: DataFrame,
    partition_load: int,
    store: Store,
) -> DataFrame:
    """Co-locate every pair of sets that share a hot key and are not yet connected in `roots`."""
    pair_partitions = open_meetings(
        store(assign_components(hot_members, roots)), "anchor", partition_load, store
    )
    assignments = pair_partitions.groupBy("set_id", "component").agg(
        F.collect_set("meeting").alias("route")
    )
    return _replicate_to_partitions(sets, assignments, "array(component)")


def _replicate_to_partitions(
    sets: DataFrame, assignments: DataFrame, earlier_expr: str
) -> DataFrame:
    replicas = sets.join(assignments, "set_id").selectExpr(
        "*", "posexplode(route) AS (stop, district)"
    )
    return replicas.selectExpr(
        "district", "set_id", "copies", "shingles", f"{earlier_expr} AS earlier"
    )


def _compute_prefix_anchors(
    sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return the anchors of each set's prefix shingles, along with the set's `load`."""
    postings = sets.selectExpr("set_id", "n_shingles", "explode(shingles) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("count(*) n"), F.expr("min(set_id) anchor")
    )
    # Order shingles of similar frequency by anchor to keep the number of anchors per set low.
    shared = shingle_stats.filter("n > 1").selectExpr(
        "shingle", "int(log(4, n)) AS commonness", "anchor"
    )
    # Materialize first so Spark can split a skewed shingle across multiple join tasks.
    joined = postings.join(store(shared), "shingle")
    anchor_counts = joined.groupBy(
        "set_id", "n_shingles", "commonness", "anchor"
    ).count()
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("commonness"), F.desc("anchor")
    )
    return (
        anchor_counts.withColumn("from_here", F.sum("count").over(suffix_window))
        .filter(
            f"{threshold.denominator} * from_here >= {threshold.numerator} * n_shingles"
        )
        .selectExpr("set_id", "anchor", f"n_shingles + {LOAD_PER_SET} AS load")
        .distinct()
    )
