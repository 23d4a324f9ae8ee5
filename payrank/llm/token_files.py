"""Store token ids in Parquet files that support selective reads during training.

    <folder>/tokens   one file per shard, globally sorted by `doc_id`, one row per document:
                      doc_id, shard, offset (token offset within the shard), n_tokens, token_ids
    <folder>/shards   one row per shard: first_token (global offset), n_tokens, n_docs, id range

Row group and page sizes are configured explicitly and every file has a page index. A filter on
`doc_id` or `offset` therefore reads only the matching pages, and metadata queries skip token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrank.llm.encoders import build_encoder, packed
from payrank.llm.ragged import build_list_array, counts_to_offsets
from payrank.llm.staging import ARROW_BATCH_BYTES, session_setting
from payrank.llm.texts import (
    SLICE_BYTES,
    rebatch_by_text_size,
    with_memory_release,
    total_text_bytes,
    sanitize_text,
)
from payrank.llm.words import as_bytes
from payrank.sources.tables import publish
from payrank.workspace import get_parallelism, resolve_output_folder

TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, token_ids array<int>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Sharding and Parquet encoding options. `encoding` is `dictionary` or `delta`."""

    encoding: str = "dictionary"
    shard_text_bytes: int = 256 * 2**20
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 128 * 2**10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("the encoding must be dictionary or delta")
        return {
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    folder: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    word_by_word: bool = False,
    batch_bytes: int = SLICE_BYTES,
) -> str:
    """Tokenize each text in full, append `eos_id`, write the files, and return the output folder.

    The tokenizer adds no special tokens. For `word_by_word`, see `build_encoder`. Texts are
    tokenized in batches of about `batch_bytes`; smaller batches use less memory but run slower.

    Every row is written, including duplicates. Rows with the same `doc_id` are ordered by a hash of
    their text, and null ids sort last. A null or empty text produces only `eos_id`. Other columns
    are ignored, and empty input produces no rows. A rerun overwrites the files.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    # Fail fast on the driver, rather than in every task, if the tokenizer is unsupported.
    build_encoder(tokenizer, word_by_word)
    folder = resolve_output_folder(spark, folder, "tokens")
    # Workers cache broadcast values across tasks, so broadcast the much smaller serialized form.
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer.to_str())

    def tokenize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(
            Tokenizer.from_str(tokenizer_broadcast.value), word_by_word
        )
        eos_bytes, tokens_written = packed([eos_id]), 0
        for batch in rebatch_by_text_size(batches):
            encoded = [ids + eos_bytes for ids in as_bytes(encode(batch["text"]))]
            counts = np.array([len(ids) // len(eos_bytes) for ids in encoded])
            offsets = tokens_written + counts_to_offsets(counts)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": offsets[:-1],
                    "n_tokens": counts,
                    "token_ids": build_list_array(
                        np.frombuffer(b"".join(encoded), "<i4"), counts
                    ),
                }
            )

    # Shuffle and sort before tokenizing, because texts are smaller than their token ids.
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    num_shards = max(
        get_parallelism(docs), total_text_bytes(docs) // layout.shard_text_bytes + 1
    )
    sorted_texts = texts.repartitionByRange(num_shards, *order).sortWithinPartitions(
        *order
    )
    sharded = sorted_texts.withColumn("shard", F.spark_partition_id())
    tokens = sharded.mapInArrow(with_memory_release(tokenize_shard), TOKEN_SCHEMA)
    with session_setting(spark, ARROW_BATCH_BYTES, batch_bytes):
        tokens.write.options(**options).parquet(f"{folder}/tokens", mode="overwrite")
    publish(_compute_shard_stats(_read_tokens(spark, folder)), f"{folder}/shards")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`."""
    tokens = _with_global_offsets(
        _read_tokens(spark, folder), spark.read.parquet(f"{folder}/shards")
    )
    return tokens.select("doc_id", "start", "n_tokens", "token_ids")


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Like `read_token_files`, but read only the tokens at global offsets [`start`, `end`).

    Documents at either boundary are trimmed to the range; an out-of-bounds range returns no rows.
    The range is located from metadata, so token ids are read only from the pages that overlap it.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    shards = shards.filter(
        f"greatest(first_token, {start}) < least(first_token + n_tokens, {end})"
    )
    min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
    tokens = _with_global_offsets(
        _read_tokens(spark, folder).filter(
            F.col("shard").between(min_shard, max_shard)
        ),
        shards,
    )
    overlapping = tokens.filter(f"start < {end} AND start + n_tokens > {start}")
    first_offset, last_offset = overlapping.agg(
        F.min_by("offset", "start"), F.max_by("offset", "start")
    ).first()
    shard, offset = F.col("shard"), F.col("offset")
    pruned = tokens.filter(
        ((shard > min_shard) | (offset >= first_offset))
        & ((shard < max_shard) | (offset <= last_offset))
    )
    start_expr = f"greatest(start, {start})"
    length_expr = f"least(start + n_tokens, {end}) - {start_expr}"
    return pruned.selectExpr(
        "doc_id",
        f"{start_expr} AS start",
        f"{length_expr} AS n_tokens",
        f"slice(token_ids, int({start_expr} - start + 1), int({length_expr})) AS token_ids",
    )


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    # Safe to broadcast: one small row per file, no larger than the file listing Spark already holds.
    joined = tokens.join(F.broadcast(shards.select("shard", "first_token")), "shard")
    return joined.withColumn("start", F.col("first_token") + F.col("offset"))


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(f"{folder}/tokens")


def _compute_shard_stats(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_docs"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return shards.withColumn("first_token", running_total - F.col("n_tokens"))
