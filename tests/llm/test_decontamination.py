import hashlib
import re
import tracemalloc
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from payrank.llm import staging
from payrank.llm.decontamination.fm_index import FMIndex, build_suffix_array
from payrank.llm.decontamination.scan import (
    _find_benchmark_matches,
    drop_contaminated,
    find_contamination,
)
from payrank.llm.queries import benchmark_overlap
from payrank.llm.tables import BENCHMARK, DOCUMENTS
from payrank.operators.small_tables import create_literal_table
from tests.llm.support import (
    ascii_lower,
    documents,
    mutate_text,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_COLUMNS = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(1, 5), max_size=200)


@given(SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert build_suffix_array(np.array(terminated)).tolist() == expected


@given(SEQUENCES, st.lists(st.integers(1, 5), min_size=1, max_size=3))
def test_fm_index_locates_all_occurrences(symbols, phrase):
    index = FMIndex(np.array(symbols * 3, int))
    encoded_phrase = np.array(
        [symbol if symbol in symbols else -1 for symbol in phrase]
    )

    (first,), (count,) = index.search(
        encoded_phrase, np.array([0]), np.array([len(phrase)])
    )

    expected_starts = [
        i for i in range(3 * len(symbols)) if (symbols * 3)[i:][: len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected_starts


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall(ascii_lower(text))
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[i : i + 13])].add(
                "" if item_id is None else str(item_id)
            )
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
        words, hit_positions, matched_ids = (
            [match[0] for match in matches],
            set(),
            set(),
        )
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        runs = [
            list(run)
            for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        spans = [(matches[run[0]].start(), matches[run[-1]].end()) for run in runs]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                spans,
                is_contaminated,
            )
        )
    return sort_rows(results)


def make_contaminated_corpus():
    items = [(i, random_text(f"item{i}", 10 + i)) for i in range(30)]
    items += [
        (100, items[20][1]),
        (20, items[20][1]),
        (101, "日本語 TEXT"),
        (None, "no id"),
    ]
    items += [
        (102, None),
        (103, "?!"),
        (104, "la " * 20),
        (105, random_text("limit", 13)),
    ]
    rows = [
        (
            i,
            f"é😀 {random_text(i, 9 * i)}\n{mutate_text(items[i % 30][1], i, i % 3).upper()}! no, id",
        )
        for i in range(90)
    ]
    rows += [
        (100, "la " * 500),
        (101, "no"),
        (102, "id"),
        (103, f"{items[5][1]}. {items[6][1]}"),
    ]
    rows += [
        (i, f"{random_text('limit', 13)} {random_text(i, i - 13)}") for i in (260, 261)
    ]
    return rows + edge_case_rows(), items


@pytest.mark.parametrize("threshold", [2**20, -1])
def test_hits_items_and_spans_match_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", threshold)
    monkeypatch.setattr(staging, "SIDE_BLOCK_BYTES", 500)
    rows, items = make_contaminated_corpus()

    result_df = find_contamination(
        documents(spark, rows), create_literal_table(spark, items, ITEM_COLUMNS)
    )

    assert collect_tuples(result_df) == brute_force(rows, items)


def test_memory_is_bounded_when_phrase_repeats_in_corpus_and_benchmark():
    shared_prefix = random_text("instructions", 60)
    texts = ["0 " * 200_000, *(f"{shared_prefix} text{i}" for i in range(500))]
    items = ["0 " * 500, *(f"{shared_prefix} item{i}" for i in range(500))]
    block = pa.record_batch(
        {"item_id": list(map(str, range(len(items)))), "text": items}
    )

    tracemalloc.start()
    matches = _find_benchmark_matches(pa.array(texts), [block], window=13)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert list(map(len, matches["items"])) == [1] + [500] * 500
    assert matches["n_hit"].tolist() == [200_000] + [60] * 500
    assert peak_bytes < 100 * 2**20


def test_drops_only_contaminated_rows(spark):
    clean_rows = [
        (261, f"{random_text('limit', 13)} {random_text(1, 248)}"),
        *edge_case_rows(),
    ]
    docs_df = documents(
        spark, [*clean_rows, (260, f"{random_text('limit', 13)} {random_text(1, 247)}")]
    )
    benchmark_df = create_literal_table(
        spark, [(1, random_text("limit", 13))], ITEM_COLUMNS
    )

    assert collect_tuples(drop_contaminated(docs_df, benchmark_df)) == collect_tuples(
        documents(spark, clean_rows)
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_benchmark_overlap_matches_brute_force(spark, dataset):
    data_dir = dataset("sf0.01").path
    rows = collect_tuples(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    reference_rows = brute_force(rows, collect_tuples(BENCHMARK.read(spark, data_dir)))
    expected = [
        (
            *counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            is_contaminated,
            spans,
        )
        for *counts, items, spans, is_contaminated in reference_rows
    ]
    assert collect_tuples(benchmark_overlap(spark, data_dir)) == sort_rows(expected)
    assert any(row[-1] for row in reference_rows)
