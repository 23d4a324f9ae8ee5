"""Cluster near-duplicate documents with MinHash LSH.

1. `signatures` assigns each document to LSH buckets. Identical shingle sets are deduplicated.
2. `stars` connects the sets in each bucket to its centre and verifies each edge on the full sets.
   Only documents that are an endpoint of a candidate edge are read a second time.
3. Members of a star that are still in different components are compared pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.crowds import assign_components
from payrank.llm.minhash.signatures import Banding, with_lsh_buckets
from payrank.llm.minhash.stars import (
    compare_with_centres,
    find_member_edges,
    build_star_edges,
)
from payrank.llm.similarity.shingles import to_exact_threshold, with_shingles
from payrank.llm.staging import stored_steps
from payrank.llm.texts import select_one_row_per_doc
from payrank.operators.ordering import get_latest_per_key
from payrank.operators.spatial.components import connected_components
from payrank.workspace import Store, materialize

SHINGLE_WORDS = 3
SIMILARITY_THRESHOLD = 0.85

# Probability that a pair exactly at the threshold shares no bucket. Far lower for closer pairs.
FALSE_NEGATIVE_RATE = 1e-6

# Maximum load of a block of members in a pairwise comparison; see `stars.LOAD_PER_MEMBER`.
MAX_BLOCK_LOAD = 500_000

# When rows share an id, keep the one that sorts highest on these columns.
_VERSION_COLUMNS = ["n_shingles", "digest"]


def find_minhash_groups(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` (group representative) for each document.

    Two documents match if the Jaccard similarity of their `shingle_size`-word shingle sets is at
    least `threshold`. Words are split on whitespace, ignoring ASCII case. `component_id` is the
    smallest `doc_id` in the connected component. There are no false positives and bucket sizes are
    not capped: a match is missed only if the pair shares no bucket, which happens with a
    probability of about `false_negative_rate`.

    A text shorter than `shingle_size` is a single shingle; a null or blank text has no shingles and
    matches nothing. Long texts are not truncated. Rows with the same `doc_id` are treated as one
    document, using the largest shingle set. Rows with a null id are dropped because the output
    could not identify them. Other columns are ignored, and empty input returns no rows.
    """
    exact_threshold = to_exact_threshold(threshold)
    banding = Banding.for_similarity(float(exact_threshold), false_negative_rate)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    with stored_steps(docs.sparkSession, "minhash") as store:
        hashed_docs = store(
            get_latest_per_key(
                with_lsh_buckets(texts, shingle_size, banding),
                "doc_id",
                _VERSION_COLUMNS,
            )
        )
        by_digest = hashed_docs.filter("n_shingles > 0").groupBy("digest")
        distinct_sets = store(
            by_digest.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        )
        set_buckets = hashed_docs.selectExpr("doc_id AS set_id", "buckets").join(
            distinct_sets, "set_id", "semi"
        )
        edges = store(build_star_edges(store(set_buckets), store))

        comparisons = store(
            compare_with_centres(
                edges,
                _shingle_edge_endpoints(edges, texts, shingle_size, store),
                exact_threshold,
            )
        )
        verified_edges = comparisons.filter("is_link").selectExpr(
            "set_id AS node", "centre AS other"
        )
        roots = connected_components(verified_edges)
        member_edges = store(
            find_member_edges(comparisons, roots, exact_threshold, block_load, store)
        )
        if not member_edges.isEmpty():
            roots = connected_components(member_edges.union(roots))

        duplicate_sets = store(
            assign_components(distinct_sets, roots).filter(
                "copies > 1 OR component <> set_id"
            )
        )
        labeled_docs = hashed_docs.join(duplicate_sets, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        return materialize(
            labeled_docs.withColumn("kept", F.expr("doc_id = component_id"))
        )


def drop_minhash_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one unmodified row for each document that `find_minhash_groups` keeps."""
    return select_one_row_per_doc(
        docs, find_minhash_groups(docs, threshold, shingle_size).filter("kept")
    )


def _shingle_edge_endpoints(
    edges: DataFrame, texts: DataFrame, shingle_size: int, store: Store
) -> DataFrame:
    """Return `set_id` and `shingles` for each document that is an endpoint of an edge."""
    endpoint_ids = store(
        edges.selectExpr("explode(array(centre, set_id)) AS doc_id").distinct()
    )
    shingle_sets = with_shingles(
        texts.join(endpoint_ids, "doc_id", "left_semi"), shingle_size
    )
    return get_latest_per_key(shingle_sets, "doc_id", _VERSION_COLUMNS).selectExpr(
        "doc_id AS set_id", "shingles"
    )
