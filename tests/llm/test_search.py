import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from payrank.llm import staging
from payrank.llm.queries import related_documents
from payrank.llm.search import wand
from payrank.llm.search.index import build_index, open_index
from payrank.llm.search.top_k import search
from payrank.llm.search.wand import Bm25, ShardSearcher
from payrank.llm.tables import DOCUMENTS
from payrank.llm.words import hash_words
from tests.llm.support import (
    ascii_lower,
    documents,
    edge_case_rows,
    random_text,
    collect_tuples,
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_bm25(docs, queries, k, k1=1.2, b=0.75):
    docs = [
        (doc_id, Counter(tokenize_words(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in docs for term in tf)
    avg_doc_len = sum(tf.total() for _, tf in docs) / len(docs)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id].update(tokenize_words(text))
    query_terms.pop(None, None)

    def score(terms, tf):
        length_norm = k1 * (1 - b + b * tf.total() / avg_doc_len)
        matched_terms = terms & tf.keys()
        return math.fsum(
            idf[t] * tf[t] * (k1 + 1) / (tf[t] + length_norm) for t in matched_terms
        )

    hits = []
    for query_id, terms in query_terms.items():
        top_k = sorted((-score(terms, tf), doc_id) for doc_id, tf in docs)[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(hits)


def assert_same_hits(result, expected):
    hits = sorted(collect_tuples(result))
    assert [hit[:3] for hit in hits] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in hits] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-5
    )


def test_batched_search_over_many_shards_matches_brute_force(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", -1)
    rows = [(i, random_text(i, 5 + i % 90)) for i in range(3_000)] + edge_case_rows()
    rows += [(5_000 - i, random_text("tie", 30)) for i in range(40)]
    query_rows = [
        (i, random_text(f"q{i}", 1 + i)) for i in range(40)
    ] + edge_case_rows()
    query_rows += [(50, random_text("tie", 30).upper()), (51, "unheard of")]
    queries_df = documents(spark, query_rows).withColumnRenamed("doc_id", "query_id")

    build_index(documents(spark, rows, partitions=24), str(tmp_path))
    index = open_index(spark, str(tmp_path))

    assert index.n_shards == 24
    expected = brute_force_bm25(rows, query_rows, 7, k1=0.9, b=0.4)
    assert_same_hits(search(index, queries_df, 7, Bm25(k1=0.9, b=0.4)), expected)


def test_pruning_skips_most_postings_and_documents(spark):
    index = build_index(
        documents(spark, [(i, random_text(i, 60)) for i in range(4_000)], 1)
    )
    (shard,) = index.shards.toArrow().to_struct_array()
    terms = hash_words(pa.array(["w1", "w2", "w3", "w4", "w150", "w300"]))
    doc_freqs = dict(collect_tuples(index.terms))
    posting_counts = np.array([doc_freqs[term] for term in terms])
    searcher = ShardSearcher(
        shard, terms, np.log(4_001 / (posting_counts + 0.5)), Bm25(), 60
    )

    doc_ids, _ = searcher.top(np.arange(len(terms)), 5, 0.0)

    assert len(doc_ids) == 5
    assert (
        searcher.postings_walked < posting_counts.sum() / 10
        and searcher.documents_scored < 100
    )


@pytest.mark.parametrize("stride", [1, 7, 128])
def test_cursors_skip_most_blocks_and_return_same_hits_at_any_stride(
    spark, monkeypatch, stride
):
    monkeypatch.setattr(wand, "STRIDE_BLOCKS", stride)
    rows = [(i, random_text(i, 20) + " rare" * (i % 500 == 3)) for i in range(32_000)]
    index = build_index(documents(spark, rows, 1))
    (shard,), doc_freqs = index.shards.toArrow().to_struct_array(), dict(
        collect_tuples(index.terms)
    )
    terms = hash_words(pa.array(["w1", "w2", "w9", "rare"]))
    idf = np.log(32_001 / (np.array([doc_freqs[term] for term in terms]) + 0.5))
    searcher = ShardSearcher(shard, terms, idf, Bm25(), index.n_words / index.n_docs)

    doc_ids, _ = searcher.top(np.arange(len(terms)), 3, 0.0)

    assert list(doc_ids) == [
        hit[2] for hit in brute_force_bm25(rows, [(0, "w1 w2 w9 rare")], 3)
    ]
    assert searcher.blocks == 1_000 and searcher.blocks_skipped > 750


def test_empty_index_or_no_queries_returns_no_hits(spark):
    queries_df = documents(spark, [(1, "word")]).withColumnRenamed("doc_id", "query_id")
    assert search(build_index(documents(spark, [])), queries_df).isEmpty()
    assert search(
        build_index(documents(spark, [(1, None), (2, "a")])), queries_df.limit(0)
    ).isEmpty()


def test_job_uses_every_hundredth_document_as_query(spark, dataset):
    data_dir = dataset("sf0.01").path
    rows = collect_tuples(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert_same_hits(related_documents(spark, data_dir), expected)
