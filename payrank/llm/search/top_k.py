"""Top-k retrieval for a batch of queries across all shards of an index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.ragged import build_list_array, counts_to_offsets
from payrank.llm.search.index import InvertedIndex
from payrank.llm.search.wand import Bm25, ShardSearcher
from payrank.llm.staging import SideTable, stored_steps
from payrank.llm.texts import map_texts
from payrank.llm.words import ALPHANUMERIC_WORD_RULE, hash_words, split_words
from payrank.operators.ordering import top_n_per_group
from payrank.workspace import get_parallelism, materialize

# Each round multiplies the fraction of the index searched so far by this factor.
ROUND_GROWTH_FACTOR = 8

_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"


def search(
    index: InvertedIndex, queries: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return `rank`, `doc_id` and BM25 `score` of the top `k` hits per query (`query_id`, `text`).

    Each distinct query term counts once, with IDF weight ln(1 + (N - n + 0.5) / (n + 0.5)) when it
    occurs in n of N documents. All shards use these weights and the corpus-wide mean length, so
    merging per-shard results gives the exact global top k. Ties go to the lowest `doc_id`.

    Shards are searched in rounds of increasing size, with queries streamed in blocks. Each round
    uses a query's current k-th score as its threshold, which improves pruning and leaves few hits
    to merge.

    Only documents containing a query term match, so null or empty queries return no rows. Rows
    sharing a `query_id` are merged into one query, and rows with a null `query_id` are dropped.
    Long queries are not truncated. The result is empty if there are no queries or the index is
    empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    mean_length = max(index.n_words, 1) / max(index.n_docs, 1)
    query_bytes = 16 * (F.size("words") + 1)
    with stored_steps(queries.sparkSession, "search") as store:
        weighted, top_hits = store(_weight_query_terms(queries, index)), None
        for start, end in _plan_search_rounds(index.n_shards, get_parallelism(queries)):
            query_table = SideTable.of(
                _with_thresholds(weighted, top_hits, k), query_bytes, store
            )
            shards = index.shards.filter(
                (F.col("ticket") >= start) & (F.col("ticket") < end)
            )
            hits = _search_shards(shards, query_table, k, bm25, mean_length)
            hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
            top_hits = top_n_per_group(
                hits, ["query_id"], [F.desc("score"), "doc_id"], k, "rank"
            )
            top_hits = materialize(top_hits)
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _weight_query_terms(queries: DataFrame, index: InvertedIndex) -> DataFrame:
    """Return each query's indexed terms as `words`, an array of `term` and IDF `weight` structs."""

    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        words, counts = split_words(texts, ALPHANUMERIC_WORD_RULE)
        return {"terms": build_list_array(hash_words(words), counts)}

    valid = queries.filter("query_id IS NOT NULL")
    tokenized = map_texts(
        valid, tokenize, "terms array<bigint>", [F.col("query_id").cast("bigint")]
    )
    terms = tokenized.selectExpr("query_id", "explode(array_distinct(terms)) AS term")
    idf_expr = f"ln(1 + ({index.n_docs} - n_docs + 0.5D) / (n_docs + 0.5D))"
    terms_by_query = terms.join(index.terms, "term").groupBy("query_id")
    return terms_by_query.agg(
        F.expr(f"collect_set(struct(term, {idf_expr} AS weight)) AS words")
    )


def _plan_search_rounds(n_shards: int, n_cores: int) -> Iterator[tuple[float, float]]:
    """Yield the `ticket` range for each round. The first is just large enough to use all cores."""
    start, end = 0.0, n_cores / max(n_shards, 1)
    while 2 * end < 1:
        yield start, end
        start, end = end, end * ROUND_GROWTH_FACTOR
    yield start, 1.0


def _with_thresholds(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return queries.withColumn("threshold", F.lit(0.0))
    kth_scores = top_hits.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS threshold"
    )
    return queries.join(kth_scores, "query_id", "left").fillna({"threshold": 0.0})


def _search_shards(
    shards: DataFrame, queries: SideTable, k: int, bm25: Bm25, mean_length: float
) -> DataFrame:
    def search_block(shard: pa.StructScalar, block: pa.RecordBatch) -> pa.RecordBatch:
        terms, weights = (
            field.to_numpy() for field in block["words"].flatten().flatten()
        )
        terms, first_indices, term_indices = np.unique(
            terms, return_index=True, return_inverse=True
        )
        searcher = ShardSearcher(
            shard, terms, weights[first_indices], bm25, mean_length
        )
        query_terms = np.split(
            term_indices,
            counts_to_offsets(block["words"].value_lengths().to_numpy())[1:-1],
        )
        thresholds = block["threshold"].to_pylist()
        ids, scores = zip(
            *(
                searcher.top(query, k, min_score)
                for query, min_score in zip(query_terms, thresholds)
            )
        )
        return pa.record_batch(
            {
                "query_id": np.repeat(
                    block["query_id"].to_numpy(), list(map(len, ids))
                ),
                "doc_id": np.concatenate(ids),
                "score": np.concatenate(scores),
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_struct_array():
                for block in queries.blocks():
                    yield search_block(shard, block)

    return shards.mapInArrow(search_partition, _HITS_SCHEMA)
