"""Per-language vocabularies and smoothed relative term frequencies for each source."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.ragged import build_list_array, counts_to_parent_indices, find_runs
from payrank.llm.texts import rebatch_by_text_size, sanitize_text
from payrank.llm.words import ALPHABETIC_WORD_RULE, split_words
from payrank.workspace import Store

# Fixed-point scale for relative frequencies (`share`). One is added so that none is zero.
SHARE_PARTS = 10**9

# Term counts are pre-aggregated within each task over batches of this many bytes of text.
TERM_COUNT_BATCH_BYTES = 12 * 2**20

GROUP_KEYS = ["lang", "source"]

_TERM_COUNTS_SCHEMA = "lang string, term string, docs bigint, uses array<struct<source: string, count: bigint>>"


class TermFrequencies(NamedTuple):
    """Materialized tables defining each vocabulary term's frequency in every group of its language.

    * `vocabulary`: `lang`, `term` and the language-wide `share`.
    * `cells`: `lang`, `source`, `term`, `count` and `share`, for nonzero counts only.
    * `groups`: `lang`, `source`, the `total` count, `n_terms`, and the share of `unused` terms.
    """

    vocabulary: DataFrame
    cells: DataFrame
    groups: DataFrame


def compute_term_frequencies(
    docs: DataFrame, min_docs: int, smoothing: int, store: Store
) -> TermFrequencies:
    """Count terms found in at least `min_docs` documents of a language, reading each text once."""

    def share_sql(count_expr: str) -> str:
        scaled = f"CAST({count_expr} + {smoothing} AS decimal(20)) * {SHARE_PARTS}"
        return f"1 + {scaled} DIV greatest(total + {smoothing} * n_terms, 1)"

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _count_batch_terms, rebatch_by_text_size(batches, TERM_COUNT_BATCH_BYTES)
        )

    texts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_KEYS, "text"))
    )
    partial_counts = store(texts.mapInArrow(count_partition_terms, _TERM_COUNTS_SCHEMA))
    doc_freqs = partial_counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
    vocab_terms = store(doc_freqs.filter(F.col("docs") >= min_docs).drop("docs"))
    occurrences = partial_counts.join(
        vocab_terms, ["lang", "term"], "left_semi"
    ).select("*", F.inline("uses"))
    counts = store(
        occurrences.groupBy(*GROUP_KEYS, "term").agg(F.sum("count").alias("count"))
    )

    totals = counts.groupBy(GROUP_KEYS).agg(F.sum("count").alias("total"))
    vocab_sizes = vocab_terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = (
        texts.select(GROUP_KEYS)
        .distinct()
        .join(totals, GROUP_KEYS, "left")
        .join(vocab_sizes, "lang", "left")
    )
    groups = store(groups.fillna(0).selectExpr("*", f"{share_sql('0L')} AS unused"))
    lang_totals = store(
        groups.groupBy("lang", "n_terms").agg(F.sum("total").alias("total"))
    )

    lang_counts = counts.groupBy("lang", "term").agg(F.sum("count").alias("count"))
    share_expr = f"{share_sql('count')} AS share"
    return TermFrequencies(
        vocabulary=store(
            lang_counts.join(lang_totals, "lang").selectExpr("lang", "term", share_expr)
        ),
        cells=store(
            counts.join(groups, GROUP_KEYS).selectExpr(*counts.columns, share_expr)
        ),
        groups=groups,
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return document frequency (`docs`) and per-source counts (`uses`) by language and term."""
    batch = batch.sort_by([(name, "ascending") for name in GROUP_KEYS])
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    group_ids = counts_to_parent_indices(
        find_runs(lang_ids.astype(np.int64) * len(batch) + source_ids)[1]
    )
    words, lengths = split_words(batch["text"], ALPHABETIC_WORD_RULE)

    # Sorting by (word, row) makes a word's occurrences contiguous within each group and language.
    keys = np.sort(
        words.indices.to_numpy().astype(np.int64) << 32
        | counts_to_parent_indices(lengths)
    )
    run_starts, counts = find_runs(keys)
    word_ids = keys[run_starts] >> 32
    row_ids = keys[run_starts] & 0xFFFFFFFF
    cell_starts, _ = find_runs(word_ids << 32 | group_ids[row_ids])
    term_starts, doc_freqs = find_runs(word_ids << 32 | lang_ids[row_ids])
    fields = [
        batch["source"].take(row_ids[cell_starts]),
        pa.array(np.add.reduceat(counts, cell_starts)),
    ]
    source_counts = pa.StructArray.from_arrays(fields, ["source", "count"])
    cells_per_term = np.diff(
        np.searchsorted(cell_starts, term_starts), append=len(cell_starts)
    )
    return pa.record_batch(
        {
            "lang": batch["lang"].take(row_ids[term_starts]),
            "term": words.dictionary.take(word_ids[term_starts]),
            "docs": doc_freqs,
            "uses": build_list_array(source_counts, cells_per_term),
        }
    )
