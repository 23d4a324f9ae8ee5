import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from payrank.llm.line_dedup import deduplicate_units
from payrank.llm.queries import deduplicated_lines
from payrank.llm.tables import DOCUMENTS
from tests.llm.support import (
    documents,
    mutate_text,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)


def normal(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def find_duplicate_spans(doc_id, text, passage_words, seen_lines, seen_windows):
    spans = []
    for line in re.finditer(r"[^\n]*\n?", text):
        if normal(line[0]) and normal(line[0]) in seen_lines:
            spans.append((*line.span(), *seen_lines[normal(line[0])], "line"))
        else:
            seen_lines[normal(line[0])] = doc_id, line.start()
    words = list(re.finditer(r"\S+", text, re.ASCII))
    normalized_words = [normal(word[0]) for word in words]
    for i in range(len(words) - passage_words + 1 if passage_words else 0):
        start = words[i].start()
        end = words[i + passage_words - 1].end()
        window = tuple(normalized_words[i : i + passage_words])
        first_doc, *first_span = seen_windows.setdefault(
            window, ((doc_id, text), start, end)
        )
        if first_doc != (doc_id, text) or start >= first_span[1]:
            spans.append((start, end, first_doc[0], first_span[0], "passage"))
    return sorted(spans)


def brute_force_dedup(rows, passage_words=50):
    first_occurrences, results = ({}, {}), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed_spans = []
        for span in find_duplicate_spans(
            doc_id, text or "", passage_words, *first_occurrences
        ):
            if removed_spans and span[0] < removed_spans[-1][1]:
                start, end, *first_location, kind = removed_spans[-1]
                kind = kind if kind == span[-1] else "both"
                removed_spans[-1] = (start, max(end, span[1]), *first_location, kind)
            else:
                removed_spans.append(span)
        removed_offsets = {
            i for start, end, *_ in removed_spans for i in range(start, end)
        }
        deduped_text = "".join(
            char for i, char in enumerate(text or "") if i not in removed_offsets
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(removed_spans),
            len(removed_offsets),
            removed_spans,
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("passage_words", [None, 50])
def test_keeps_only_first_occurrence_of_each_line(spark, passage_words):
    shared_line = "Straße ﬁve, " + random_text("common", 12)
    variants = [
        shared_line,
        f"  {shared_line.upper()} \r",
        shared_line.replace(" ", "\t "),
    ]
    rows = [
        (
            i,
            "\n".join(
                [
                    f"😀 {random_text(i, 15)}",
                    variants[i % 3],
                    "Yes.",
                    random_text(i % 7, 60),
                ]
                * 2
            ),
        )
        for i in range(200, 0, -1)
    ]
    rows += [(None, shared_line), *edge_case_rows()]
    result = deduplicate_units(documents(spark, rows), passage_words=passage_words)
    assert collect_tuples(result) == brute_force_dedup(rows, passage_words)


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    # The licence footer is synthetic test data.
    rows = [(i, f"text {i}\n\nAll rights reserved.\n \n}}") for i in range(60)]

    result = deduplicate_units(documents(spark, rows))

    deduped_rows = [(i, f"text {i}\n\n \n") for i in range(1, 60)]
    assert collect_tuples(result, "doc_id", "text") == sort_rows(
        [rows[0], *deduped_rows]
    )


def test_removes_long_duplicate_passages_regardless_of_line_boundaries(spark):
    passage = random_text("quoted", 50)
    rewrapped = passage.upper().replace(" ", "\n", 30)
    truncated = passage.rsplit(" ", 1)[0]
    rows = [
        (1, f"a {passage} b"),
        (2, f"😀 {passage} c"),
        (3, f"d {rewrapped}"),
        (4, truncated),
    ]

    result = deduplicate_units(documents(spark, [*rows, (5, "la " * 500)]))

    assert collect_tuples(result, "doc_id", "text", "removed") == [
        (1, f"a {passage} b", []),
        (2, "😀  c", [(2, 2 + len(passage), 1, 2, "passage")]),
        (3, "d ", [(2, 2 + len(passage), 1, 2, "both")]),
        (4, truncated, []),
        (5, "la " * 50 + " ", [(150, 1499, 5, 0, "passage")]),
    ]


@pytest.mark.parametrize("passage_words", [1, 7])
def test_near_duplicates_match_brute_force_without_broadcast_joins(
    spark, configure, passage_words
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    originals = [
        "\n".join(random_text(f"{doc_idx}/{i}", 25) for i in range(6))
        for doc_idx in range(5)
    ]
    rows = [(i, mutate_text(originals[i % 5], i, i % 9)) for i in range(120)]
    rows += [
        (200 + i, mutate_text(f"{random_text(i // 2, 1 + i // 4)} " * 30, i, 2))
        for i in range(40)
    ]
    result = deduplicate_units(documents(spark, rows), passage_words=passage_words)
    assert collect_tuples(result) == brute_force_dedup(rows, passage_words)


def test_keeps_duplicate_paragraph_in_document_that_sorts_first(spark):
    rows = [
        (1, "a\nb\n\nc", None),
        (2, "c\n \n\nA b\n\na", "web"),
        (3, "a\nb\n\nd", "book"),
    ]

    result = deduplicate_units(documents(spark, rows), "paragraph", 1, F.col("source"))

    assert collect_tuples(result, "doc_id", "text", "removed") == [
        (1, "", [(0, 5, 3, 0, "paragraph"), (5, 6, 2, 0, "paragraph")]),
        (2, "c\n \n\na", [(5, 10, 3, 0, "paragraph")]),
        (3, "a\nb\n\nd", []),
    ]


def test_removed_spans_are_not_broadcast_even_when_files_are_small(spark, capsys):
    deduplicate_units(
        documents(spark, [(1, "a"), (2, "a")]), passage_words=None
    ).explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_units(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, dataset):
    data_dir = dataset("sf0.01").path
    rows = collect_tuples(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    assert collect_tuples(deduplicated_lines(spark, data_dir)) == brute_force_dedup(
        rows
    )
