"""Corpus jobs that run each operator on its full input table with production settings."""

import zlib
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.decontamination.scan import find_contamination
from payrank.llm.divergence.audit import audit_sources
from payrank.llm.html.extraction import extract_main_text
from payrank.llm.line_dedup import deduplicate_units
from payrank.llm.minhash.dedup import find_minhash_groups
from payrank.llm.mixing import plan_mix, round_robin_weights
from payrank.llm.search.index import build_index
from payrank.llm.search.top_k import search
from payrank.llm.similarity.join import jaccard_join
from payrank.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from payrank.llm.texts import SLICE_BYTES
from payrank.llm.token_files import read_token_files, write_token_files
from payrank.llm.toxicity.scoring import TOXICITY_THRESHOLD, score_toxicity
from payrank.llm.toxicity.training import ToxicityModel, fit_toxicity_model
from payrank.llm.vocabularies import (
    load_tiktoken_encoding,
    load_tokenizer,
    resolve_vocabulary_path,
)

SECRET_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TRAINING_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Mixing weights, assigned round-robin to the sources in order.
SOURCE_WEIGHTS = (5, 2, 1)

# Documents whose id is a multiple of this are used as queries in the related-documents search.
QUERY_ID_STEP = 100

# Brute-force DuckDB SQL reference implementations for some of the jobs.
_SQL_DIR = files(__package__) / "sql"
MINHASH_DUPLICATES_SQL = (_SQL_DIR / "minhash_duplicates.sql").read_text()
SOURCE_DIVERGENCE_SQL = (_SQL_DIR / "source_divergence.sql").read_text()


def related_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top-k BM25 matches, using the full text of every 100th document as a query."""
    docs = DOCUMENTS.read(spark, data_dir)
    queries = docs.filter(f"doc_id % {QUERY_ID_STEP} = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return search(build_index(docs), queries, k)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def is_held_out() -> Column:
    """Return true for the third of document ids held out to evaluate the toxicity model."""
    return F.expr("crc32(string(doc_id)) % 3 = 1")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents' labels, excluding the holdout set."""
    return fit_toxicity_model(
        docs, LABELS.read(docs.sparkSession, data_dir).filter(~is_held_out())
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and significant passages."""
    docs = DOCUMENTS.read(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the spans to remove."""
    overlap = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def export_training_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Tokenize documents with the training vocabulary, write token files and read them back."""
    tokenizer = load_tokenizer(
        resolve_vocabulary_path(TRAINING_VOCABULARY_FILE, tokenizer_dir)
    )
    folder = write_token_files(
        docs,
        tokenizer,
        END_OF_DOCUMENT_ID,
        output_dir,
        word_by_word=True,
        batch_bytes=batch_bytes,
    )
    return read_token_files(docs.sparkSession, folder)


def token_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as token files and return their stored offsets, sizes and checksums."""

    @F.arrow_udf("bigint")
    def crc32_of_ids(token_lists: pa.Array) -> pa.Array:
        token_ids = token_lists.flatten().to_numpy().astype("<i4", copy=False)
        doc_tokens = np.split(
            token_ids, np.cumsum(token_lists.value_lengths().to_numpy())
        )[:-1]
        return pa.array(list(map(zlib.crc32, doc_tokens)), pa.int64())

    exported = export_training_tokens(
        DOCUMENTS.read(spark, data_dir), output_dir, tokenizer_dir
    )
    checksum = crc32_of_ids("token_ids").alias("ids_crc32")
    return exported.select("doc_id", "start", "n_tokens", checksum)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines seen earlier in the corpus from each document and report their positions."""
    return deduplicate_units(DOCUMENTS.read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        DOCUMENTS.read(spark, data_dir), round_robin_weights(*SOURCE_WEIGHTS)
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and the most overrepresented terms by language and source."""
    pairs, terms = audit_sources(DOCUMENTS.read(spark, data_dir))

    def to_report(df: DataFrame, part: str, item_col: str, value_col: str) -> DataFrame:
        exprs = f"'{part}' AS part", f"{item_col} AS item", f"{value_col} AS value"
        return df.selectExpr("lang", "source", *exprs, "rank")

    return to_report(pairs, "pair", "other", "distance").union(
        to_report(terms, "term", "term", "excess")
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash near-duplicate group and whether the document is kept."""
    return find_minhash_groups(DOCUMENTS.read(spark, data_dir))
