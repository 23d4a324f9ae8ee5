"""Exact clustering of near-duplicate documents.

1. `loners` filters out singletons, the documents that provably have no match.
2. Identical shingle sets are deduplicated into one set with a copy count.
3. `districts` partitions the sets, and `voronoi` finds the similar pairs within each partition.
4. Tasks emit only enough edges to connect their components, never all pairs.
5. For hot keys, exhaustive comparison is limited to sets that are not yet connected.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.crowds import assign_components
from payrank.llm.similarity.districts import (
    MAX_PARTITION_LOAD,
    IS_HOT_KEY,
    assign_anchors,
    assign_partitions,
    partition_unresolved_pairs,
)
from payrank.llm.similarity.loners import find_singletons
from payrank.llm.similarity.shingles import to_exact_threshold, with_shingles
from payrank.llm.similarity.voronoi import find_similar_pairs
from payrank.llm.staging import stored_steps
from payrank.llm.texts import select_one_row_per_doc, sanitize_text
from payrank.operators.spatial.components import connected_components, union_sets
from payrank.workspace import Store, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8


def jaccard_join(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
    district_load: int = MAX_PARTITION_LOAD,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` and, optionally, `n_links`.

    Two documents are linked if the Jaccard similarity of their `width`-word shingle sets is at
    least `similarity`. Words are split on whitespace, and ASCII case is ignored. `component_id` is
    the lowest `doc_id` in the connected component. Setting `count_links` requires comparing every
    pair of near duplicates, which is quadratic in the size of a cluster.

    A text shorter than `width` words is one shingle; a null or blank text has no shingles or links.
    Long texts are not truncated. Rows sharing a `doc_id` are treated as one document with the
    lexicographically greatest text. Rows with a null id are dropped because results could not
    reference them. Other columns are ignored, and empty input returns no rows.
    """
    threshold = to_exact_threshold(similarity)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    with stored_steps(docs.sparkSession, "jaccard_join") as store:
        singletons, candidates = _prefilter_singletons(
            texts.filter("doc_id IS NOT NULL"), width, threshold, store
        )
        sets = store(_deduplicate_shingle_sets(candidates))
        members = assign_anchors(sets, threshold, district_load, store)
        partitioned = assign_partitions(
            sets, members, district_load, every_pair=count_links
        )
        links = store(_join_districts(partitioned, threshold))
        roots = connected_components(links)

        hot_members = members.filter(IS_HOT_KEY)
        if not count_links and not hot_members.isEmpty():
            partitioned = partition_unresolved_pairs(
                sets, hot_members, roots, district_load, store
            )
            extra_links = store(_join_districts(partitioned, threshold).drop("links"))
            if not extra_links.isEmpty():
                roots = connected_components(extra_links.union(roots))

        groups = assign_components(sets.select("digest", "set_id", "copies"), roots)
        output_exprs = [
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
        ]
        if count_links:
            counts = links.groupBy(F.col("node").alias("set_id")).agg(
                F.expr("sum(links) AS links")
            )
            groups = groups.join(counts, "set_id", "left")
            output_exprs.append(
                "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
            )
        grouped = candidates.drop("shingles").join(store(groups), "digest", "left")
        all_docs = grouped.unionByName(singletons, allowMissingColumns=True)
        return materialize(all_docs.selectExpr(output_exprs))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_join` component, with all columns unchanged.

    If several rows share that id, one with the greatest text is kept. Null ids are dropped.
    """
    return select_one_row_per_doc(
        docs, jaccard_join(docs, similarity, width).filter("doc_id = component_id")
    )


def _prefilter_singletons(
    texts: DataFrame, width: int, threshold: Fraction, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split documents into proven singletons and join candidates with their shingles."""
    singletons = find_singletons(texts, width, threshold)
    ids = texts.groupBy("doc_id").count().join(singletons, "doc_id", "left")
    # Never treat a duplicated id as a singleton, since its rows may have different texts.
    ids = store(
        ids.selectExpr("doc_id", "IF(count = 1, n_shingles, NULL) AS n_shingles")
    )
    # Use a sort-merge join: the ids grow with the corpus, and groupBy reuses the shuffle and sort.
    candidate_texts = texts.join(
        ids.filter("n_shingles IS NULL").hint("merge"), "doc_id", "left_semi"
    )
    candidates = with_shingles(
        candidate_texts.groupBy("doc_id").agg(F.max("text").alias("text")), width
    )
    return ids.filter("n_shingles IS NOT NULL"), store(candidates)


def _deduplicate_shingle_sets(candidates: DataFrame) -> DataFrame:
    by_digest = candidates.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    return by_digest.agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.any_value("shingles").alias("shingles"),
    )


def _join_districts(stops: DataFrame, threshold: Fraction) -> DataFrame:
    schema = "node bigint, other bigint, links bigint"
    return stops.groupBy("district").applyInArrow(
        lambda rows: _self_join_partition(rows, threshold), schema
    )


def _self_join_partition(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's local component root (lowest set id) and linked document count."""
    rows = rows.sort_by("set_id")
    ids = rows["set_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    sets = rows["shingles"].combine_chunks()
    earlier = rows["earlier"].combine_chunks()
    for left, right in find_similar_pairs(sets, earlier, threshold):
        union_sets(roots, left, right)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
    return pa.table({"node": ids, "other": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
