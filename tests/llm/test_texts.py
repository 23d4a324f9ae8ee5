import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrank.files import locate
from payrank.llm import staging, texts
from payrank.llm.words import (
    ALPHANUMERIC_WORD_RULE,
    WHITESPACE_WORD_RULE,
    split_words,
    find_word_spans,
)
from tests.llm.support import ascii_lower, collect_tuples

PATTERNS = {
    WHITESPACE_WORD_RULE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_WORD_RULE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(
    st.lists(st.text("aZ9_ .\t\n\x00\x1c\x85\xa0É😀"), min_size=1),
    st.sampled_from([*PATTERNS]),
)
def test_words_and_spans_match_regex(rows, rule):
    matches = [list(re.finditer(PATTERNS[rule], ascii_lower(text))) for text in rows]

    words, counts = split_words(pa.array(rows), rule)

    assert words.to_pylist() == [
        match[0] for row_matches in matches for match in row_matches
    ]
    assert counts.tolist() == list(map(len, matches))
    assert list(zip(*find_word_spans(rows[0], rule))) == [
        match.span() for match in matches[0]
    ]


def test_rebatch_preserves_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    rows = ["abc", "", "defg", "h" * 50, "ij", "klmnopq", "r"]
    batch = pa.record_batch({"text": rows})

    slices = [
        chunk["text"].to_pylist()
        for chunk in texts.rebatch_by_text_size([batch[:0], batch])
    ]

    assert sum(slices, []) == rows and len(slices) > 2 and all(slices)


def test_map_texts_replaces_invalid_utf8(spark):
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    result_df = texts.map_texts(
        df, lambda batch: {"seen": batch.to_pylist()}, "seen string", []
    )
    assert collect_tuples(result_df) == [("a\N{REPLACEMENT CHARACTER}b",)]


def test_removes_overlapping_spans_by_code_point(spark):
    rows = [("😀bcdéfg", [(1, 4), (2, 3), (5, 6)]), ("abc", None), (None, [(0, 1)])]
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    result_df = df.select(texts.remove_spans(F.col("text"), "spans"))
    assert [text for (text,) in result_df.collect()] == ["😀ég", "abc", None]


def test_staged_files_are_deleted_on_context_exit(spark):
    with staging.stored_steps(spark, "trial") as store:
        staged_df = store(spark.range(5))
        storage, path = locate(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 5 and storage.exists(path)
    assert not storage.exists(path)
    assert spark.conf.get(staging.SHUFFLE_CLEANUP) == "false"


def test_side_table_above_broadcast_threshold_is_streamed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(staging, "SIDE_BLOCK_BYTES", 4_000)
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 1_000)

    side_table = staging.SideTable.of(spark.range(3_000), row_bytes=F.lit(8))

    blocks = [block["id"].to_pylist() for block in side_table.blocks()]
    assert side_table.small is None and len(blocks) > 3
    assert sorted(sum(blocks, [])) == list(range(3_000))


def test_small_batches_are_coalesced_to_requested_slice_size(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = spark.range(0, 20, 1, 1).selectExpr("id", "repeat('a', 100) AS text")

    def get_batch_sizes(batch):
        return {"together": [len(batch)] * len(batch)}

    result_df = texts.map_texts(
        df, get_batch_sizes, "together int", ["id"], slice_bytes=1_200
    )

    assert sorted(collect_tuples(result_df)) == [
        (i, 12 if i < 12 else 8) for i in range(20)
    ]
