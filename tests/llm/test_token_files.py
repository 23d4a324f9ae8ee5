import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payrank.llm import encoders
from payrank.llm.queries import TRAINING_VOCABULARY_FILE, token_export
from payrank.llm.tables import DOCUMENTS
from payrank.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from payrank.llm.vocabularies import load_tokenizer, resolve_vocabulary_path
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_tuples,
)

TEXT_FRAGMENTS = [
    *"aAsßÉàíÿΣİ×9'.,! \t\n\r\x0b\x0c\x1c\x85\xa0̸́😀\x00<",
    "<|endoftext|>",
    "'ll",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_vocabulary_path(TRAINING_VOCABULARY_FILE))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_per_word_encoding_matches_full_text_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(1)
    encode = encoders.build_encoder(tokenizer, word_by_word=True)
    for _ in range(20):
        texts = [
            "".join(rng.choices([*TEXT_FRAGMENTS, *" " * 8], k=i % 30))
            for i in range(400)
        ]
        expected = [encoders.packed(encode_text(tokenizer, text)) for text in texts]
        assert encode(pa.array(texts)[1:]).to_pylist() == expected[1:]


@pytest.mark.parametrize(
    ("encoding", "stored_as", "word_by_word"),
    [("dictionary", "RLE_DICTIONARY", True), ("delta", "DELTA_BINARY_PACKED", False)],
)
def test_writes_all_token_ids_in_doc_id_order(
    spark, tokenizer, tmp_path, encoding, stored_as, word_by_word
):
    rows = [(i * 7 % 400, random_text(i, 150)) for i in range(400)]
    rows += [
        (-1, "".join(TEXT_FRAGMENTS) + " ".join(TEXT_FRAGMENTS)),
        *edge_case_rows(),
    ]
    layout = TokenFileLayout(
        encoding, row_group_bytes=5_000, page_bytes=2_000, page_rows=4
    )

    write_token_files(
        documents(spark, rows), tokenizer, 2, str(tmp_path), layout, word_by_word
    )

    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = sort_rows(
        (doc_id, [*encode_text(tokenizer, text), 2]) for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == expected
    lengths = [len(row.token_ids) for row in actual]
    assert [row.n_tokens for row in actual] == lengths
    assert [row.start for row in actual] == [0, *accumulate(lengths[:-1])]
    sorted_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None) + [
        None,
        None,
    ]
    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/part-*"))]
    assert [row.doc_id for row in actual] == sorted_ids
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == sorted_ids

    id_column, *_, token_column = map(files[1].metadata.row_group(0).column, range(5))
    assert files[1].num_row_groups > 1 and stored_as in token_column.encodings
    assert id_column.has_column_index and token_column.has_offset_index


def test_reads_are_pruned_and_rerun_overwrites_files(spark, tokenizer, tmp_path):
    for rows in ([(1, "old"), (2, "older")], []):
        write_token_files(documents(spark, rows), tokenizer, 2, str(tmp_path))

    filtered_df = (
        read_token_files(spark, str(tmp_path)).filter("doc_id = 1").select("start")
    )

    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "EqualTo(doc_id,1)" in plan
        and "token_ids" not in plan
        and filtered_df.isEmpty()
    )


def test_read_token_range_returns_slice_with_predicate_pushdown(
    spark, tokenizer, tmp_path
):
    rows = [(i, random_text(i, i % 40)) for i in range(200)]
    all_tokens = [
        token for _, text in rows for token in [*encode_text(tokenizer, text), 2]
    ]
    output_dir = write_token_files(documents(spark, rows), tokenizer, 2, str(tmp_path))

    for start, end in [
        (7, 7),
        (2**40, 2**41),
        (900, 903),
        (len(all_tokens) - 9, 2**40),
        (55, 5_000),
    ]:
        range_df = read_token_range(spark, output_dir, start, end)
        actual = sorted(collect_tuples(range_df, "start", "n_tokens", "token_ids"))
        positions = [
            pos for offset, count, _ in actual for pos in range(offset, offset + count)
        ]
        assert [
            token for *_, doc_tokens in actual for token in doc_tokens
        ] == all_tokens[start:end]
        assert positions == list(range(len(all_tokens))[start:end])

    plan = spark._jvm.PythonSQLUtils.explainString(
        range_df._jdf.queryExecution(), "formatted"
    )
    assert "GreaterThanOrEqual(offset," in plan and "LessThanOrEqual(shard," in plan


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    byte_level_tokenizer = load_tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []), byte_level_tokenizer, 2, word_by_word=True
        )


def test_token_export_returns_offsets_and_checksums(spark, dataset, tokenizer):
    data_dir = dataset("sf0.001").path
    expected = []
    start = 0
    for doc_id, text in sorted(
        collect_tuples(DOCUMENTS.read(spark, data_dir), "doc_id", "text")
    ):
        token_ids = np.array([*encode_text(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(collect_tuples(token_export(spark, data_dir))) == expected
