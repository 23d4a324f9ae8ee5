import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrank.llm.divergence import terms
from payrank.llm.divergence.audit import audit_sources
from payrank.llm.divergence.columns import run_length_encode_columns, reorder_vocabulary
from payrank.llm.divergence.runs import Runs, encode_runs, compute_rle_l1_distances
from payrank.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from payrank.operators.small_tables import create_literal_table
from payrank.workspace import stored
from tests.llm.support import (
    ascii_lower,
    run_duckdb_query,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)

CONFLICTING_COLUMNS = (
    "term count share total docs uses place page block other distance rank".split()
)


def make_corpus(spark, rows):
    df = create_literal_table(spark, rows, "text string, lang string, source string")
    return df.selectExpr(
        "*", *(f"'junk' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def brute_force(rows, min_docs, top_terms, scale=10**9):
    doc_freqs = Counter()
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        doc_freqs.update((lang or "", word) for word in set(words))
        term_counts[lang or ""][source or ""].update(words)

    def rank_descending(entries):
        return enumerate(
            sorted(entries, key=lambda entry: (-entry[-1], entry[0].encode())), start=1
        )

    pairs, overused = [], []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            word
            for (word_lang, word), n in doc_freqs.items()
            if word_lang == lang and n >= min_docs
        ]

        def compute_frequencies(counts):
            total = sum(counts[word] + 5 for word in vocabulary)
            return {
                word: 1 + scale * (counts[word] + 5) // total for word in vocabulary
            }

        baseline = compute_frequencies(sum(counts_by_source.values(), Counter()))
        source_freqs = {
            source: compute_frequencies(counts)
            for source, counts in counts_by_source.items()
        }
        for source, freqs in source_freqs.items():
            distances = [
                (other, sum(abs(freqs[w] - source_freqs[other][w]) for w in vocabulary))
                for other in source_freqs
                if other != source
            ]
            pairs += [
                (lang, source, *entry, rank)
                for rank, entry in rank_descending(distances)
            ]
            counts = counts_by_source[source]
            deltas = [
                (w, counts[w], freqs[w], freqs[w] - baseline[w])
                for w in vocabulary
                if counts[w]
            ]
            top_entries = list(
                rank_descending(entry for entry in deltas if entry[-1] > 0)
            )[:top_terms]
            overused += [(lang, source, *entry, rank) for rank, entry in top_entries]
    return sort_rows(pairs), sort_rows(overused)


def skewed_rows():
    """Return rows with a hot source, tied and empty sources, and single-source and no-term languages."""
    digits_to_letters = str.maketrans("0123456789", "abcdéfGHi😀")
    sources = ["hot"] * 9 + [None, "", "é", "～", "😀", *"ABCDEFG"]
    texts = (
        random_text(i, i % 70, 300).translate(digits_to_letters) for i in range(700)
    )
    langs = ["en", "pt", None, "en", "pt"]
    rows = [(text, langs[i % 5], sources[i % 21]) for i, text in enumerate(texts)]
    rows += [("wb1wb_WC-wc wd", "en", source) for source in ("twin 1", "twin 2")] * 2
    rows += [
        ("123 ...", "en", "silent"),
        (None, "en", "null"),
        *[("one two", "alone", "x")] * 5,
    ]
    rows += [("rare", "bare", "a"), ("words", "bare", "b"), (None, "bare", None)]
    return rows + [(text, "pt", "odd") for _, text in edge_case_rows()]


@given(st.integers(0, 12), st.data())
def test_rle_l1_distances_match_dense_distances(length, data):
    column_strategy = st.lists(st.integers(0, 2), min_size=length, max_size=length)
    columns = np.array(
        data.draw(st.lists(column_strategy, min_size=2, max_size=5)), np.int64
    )
    ends, values = zip(*map(encode_runs, columns))
    runs = Runs(
        np.concatenate(ends), np.concatenate(values), np.array(list(map(len, ends)))
    )

    distances = compute_rle_l1_distances(
        runs.take(np.array([0])), runs.take(np.arange(1, len(columns)))
    )

    assert distances.tolist() == np.abs(columns[1:] - columns[0]).sum(axis=1).tolist()


@pytest.mark.parametrize(("page_terms", "block_sources"), [(16_384, 64), (37, 3)])
def test_reports_match_brute_force_for_any_tile_size(spark, page_terms, block_sources):
    rows = skewed_rows()
    audit = audit_sources(make_corpus(spark, rows), 4, 5, 7, page_terms, block_sources)
    assert (collect_tuples(audit.pairs), collect_tuples(audit.terms)) == brute_force(
        rows, 4, 7
    )


def test_frequencies_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    monkeypatch.setattr(terms, "SHARE_PARTS", 10**16)
    rows = [("a " * 5_000 + "b", "en", "one"), ("a " + "b " * 3_000, "en", "two")]
    audit = audit_sources(make_corpus(spark, rows), min_docs=1)
    assert (collect_tuples(audit.pairs), collect_tuples(audit.terms)) == brute_force(
        rows, 1, 50, 10**16
    )


def test_vocabulary_reordering_groups_equal_counts_into_runs(spark):
    words = [
        first + second
        for first in "abcdefghijklmnopqrst"
        for second in "abcdefghijklmnopqrst"
    ]
    rows = [(" ".join(words[i::4] + words[i::8]), "en", str(i)) for i in range(4)]
    frequencies = terms.compute_term_frequencies(make_corpus(spark, rows), 1, 5, stored)

    encoded_df = run_length_encode_columns(
        frequencies, reorder_vocabulary(frequencies, stored), page_terms=1_000
    )

    assert encoded_df.agg(
        F.max(F.size("ends")), F.min(F.array_max("ends"))
    ).first() == (4, 400)


def test_empty_input_returns_empty_reports(spark):
    assert all(report.isEmpty() for report in audit_sources(make_corpus(spark, [])))


def test_source_divergence_matches_reference_sql(spark, dataset):
    data_dir = dataset("sf0.01").path

    result_df = source_divergence(spark, data_dir)

    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    assert collect_tuples(result_df) == run_duckdb_query(
        SOURCE_DIVERGENCE_SQL, data_dir
    )
