"""An inverted index, built within each input partition and stored as one Parquet row per shard."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.ragged import build_list_array, counts_to_parent_indices, find_runs
from payrank.llm.texts import rebatch_by_text_size, sanitize_text
from payrank.llm.words import ALPHANUMERIC_WORD_RULE, hash_words, split_words
from payrank.sources.tables import publish
from payrank.workspace import resolve_output_folder

# A shard is buffered in task memory and flushed once its postings plus documents reach this count.
POSTINGS_PER_SHARD = 3_000_000

# `postings` (indices into `doc_ids`) and `frequencies` are packed 32-bit integers, ordered by term.
# `ticket` is a uniform hash in [0, 1), so a range of it selects a proportional sample of shards.
_SHARD_SCHEMA = """ticket double, n_docs bigint, n_words bigint, doc_ids array<bigint>,
    lengths array<bigint>, terms array<bigint>, doc_counts array<bigint>,
    postings binary, frequencies binary"""


class InvertedIndex(NamedTuple):
    """The index `shards`, the document frequency (`n_docs`) of all `terms`, and corpus totals."""

    shards: DataFrame
    terms: DataFrame
    n_shards: int
    n_docs: int
    n_words: int


def build_index(
    docs: DataFrame, folder: str | None = None, shard_postings: int = POSTINGS_PER_SHARD
) -> InvertedIndex:
    """Build an inverted index keyed by 64-bit word hashes. Only term counts are shuffled.

    ASCII case and punctuation are ignored. Each row is a document, so duplicate rows can produce
    duplicate hits. Null or empty texts count toward the statistics with length 0. Rows with a null
    id are dropped because results could not reference them. Other columns are ignored. Long texts
    are not truncated, and empty input produces an index with no shards.
    """
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder, "inverted_index")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_text_size(batches):
            buffer.append(
                _count_terms(batch, first=sum(len(part.doc_ids) for part in buffer))
            )
            if (
                sum(len(part.terms) + len(part.doc_ids) for part in buffer)
                >= shard_postings
            ):
                yield _build_index_shard(buffer)
                buffer = []
        if buffer:
            yield _build_index_shard(buffer)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    shards = texts.filter("doc_id IS NOT NULL").mapInArrow(
        index_partition, _SHARD_SCHEMA
    )
    # Write one row group per shard so readers load one at a time and can skip the rest.
    write_options = {
        "parquet.block.row.count.limit": 1,
        "parquet.enable.dictionary": False,
    }
    shards.write.options(**write_options).parquet(f"{folder}/shards", mode="overwrite")
    counts = _read_shards(spark, folder).selectExpr(
        "inline(arrays_zip(terms, doc_counts))"
    )
    terms = counts.groupBy(F.expr("terms AS term")).agg(
        F.sum("doc_counts").alias("n_docs")
    )
    publish(terms, f"{folder}/terms")
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> InvertedIndex:
    """Load the index that `build_index` wrote to `folder`."""
    shards = _read_shards(spark, folder)
    terms = spark.read.parquet(f"{folder}/terms")
    totals = shards.agg(F.count("*"), F.sum("n_docs"), F.sum("n_words")).first()
    return InvertedIndex(shards, terms, *(total or 0 for total in totals))


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


class _TermCounts(NamedTuple):
    """Document lengths and per-document term frequencies for one batch."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray


def _count_terms(batch: pa.RecordBatch, first: int) -> _TermCounts:
    words, lengths = split_words(batch["text"], ALPHANUMERIC_WORD_RULE)
    pairs = np.sort(
        words.indices.to_numpy().astype(np.int64) << 32
        | counts_to_parent_indices(lengths) + first
    )
    starts, frequencies = find_runs(pairs)
    terms = hash_words(words.dictionary)[pairs[starts] >> 32]
    postings = pairs[starts].astype("<i4")
    frequencies = frequencies.astype("<i4")
    return _TermCounts(
        batch["doc_id"].to_numpy().copy(), lengths, terms, postings, frequencies
    )


def _build_index_shard(parts: list[_TermCounts]) -> pa.RecordBatch:
    doc_ids, lengths, terms, postings, frequencies = map(np.concatenate, zip(*parts))
    term_order = np.argsort(terms, kind="stable")
    starts, doc_counts = find_runs(terms[term_order])

    def to_single_row(values: np.ndarray) -> pa.Array:
        return build_list_array(values, np.array([len(values)]))

    return pa.record_batch(
        {
            "ticket": [xxhash.xxh32_intdigest(doc_ids.tobytes()) / 2**32],
            "n_docs": [len(doc_ids)],
            "n_words": [lengths.sum()],
            "doc_ids": to_single_row(doc_ids),
            "lengths": to_single_row(lengths),
            "terms": to_single_row(terms[term_order[starts]]),
            "doc_counts": to_single_row(doc_counts),
            "postings": [postings[term_order].tobytes()],
            "frequencies": [frequencies[term_order].tobytes()],
        }
    )
