"""Helpers for applying Python functions to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrank.llm.ragged import find_runs
from payrank.operators.ordering import top_n_per_group
from payrank.workspace import stored

# Target bytes of text per batch. A single text that exceeds it is never split.
SLICE_BYTES = 4 * 2**20

Columns = Sequence[Column | str]

# Maps a batch of texts to named output columns, each with one value per text.
TextAnalyser = Callable[[pa.Array], Mapping[str, Any]]

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_as_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def select_one_row_per_doc(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one unchanged row per selected `doc_id`, deduplicating by the greatest text.

    Rows are joined against the dropped or duplicated ids, which are usually few, and only rows
    with duplicated ids are sorted.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    flagged_ids = counts.join(
        selected_ids.selectExpr("doc_id", "true AS is_chosen"), "doc_id", "left"
    )
    dropped_or_duplicate_ids = stored(
        flagged_ids.where("n > 1 OR is_chosen IS NULL").select("doc_id", "is_chosen")
    )
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", row_as_struct())
    duplicates = rows.join(
        dropped_or_duplicate_ids.where("is_chosen"), "doc_id", "left_semi"
    )
    order = [F.desc("row.text"), F.col("row").cast("string")]
    deduplicated = top_n_per_group(duplicates, ["doc_id"], order, 1).select("row.*")
    return (
        rows.join(dropped_or_duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated)
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], min_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about `max(SLICE_BYTES, min_bytes)` of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, count in zip(*find_runs(end_offsets // max(SLICE_BYTES, min_bytes))):
            yield batch.slice(start, count)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they hold at least `size` bytes of `text`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered["text"].nbytes for buffered in buffer) >= size:
            batch, buffer = pa.concat_batches(buffer) if buffer[1:] else batch, []
            yield batch
    if buffer:
        yield pa.concat_batches(buffer)


def with_memory_release(task: Task) -> Task:
    """Wrap a task so its Python worker releases unused memory to the OS when it finishes.

    Spark reuses Python workers in rotation, and allocators retain freed memory. Without this,
    every idle worker would keep the peak memory footprint of its largest task on the executor.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        # The system pool covers allocations outside Arrow, such as numpy and tokenizers.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def map_texts(
    rows: DataFrame,
    analyser: TextAnalyser,
    ddl: str,
    keep: Columns,
    text: str = "text",
    slice_bytes: int = 0,
) -> DataFrame:
    """Apply `analyser` to the texts and return the `keep` columns plus those declared in `ddl`.

    No shuffle is needed. A computed column replaces a `keep` column of the same name.
    """
    computed_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(computed_schema)
    inputs = rows.select(sanitize_text(text).alias("text"), *keep)
    input_names = ["text", *(f"kept_{i}" for i in range(1, len(inputs.columns)))]
    passthrough_fields = {
        name: field
        for name, field in zip(input_names[1:], inputs.schema.fields[1:])
        if field.name.lower() not in computed_schema.names
    }
    schema = StructType([*passthrough_fields.values(), *computed_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(
            _coalesce_batches(batches, slice_bytes), slice_bytes
        ):
            results = pa.record_batch(
                dict(analyser(batch["text"])), schema=arrow_schema
            )
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_fields), *results.columns],
                schema.names,
            )

    return inputs.toDF(*input_names).mapInArrow(
        with_memory_release(process_partition), schema
    )


def remove_spans(text: Column, spans: Column | str) -> Column:
    """Remove `spans` from the text. Spans are `start`/`end` structs sorted by start, or null."""

    def remove_from_text(text: str, spans: list[dict[str, int]]) -> str:
        segments, cursor = [], 0
        for span in spans:
            segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return "".join(segments) + text[cursor:]

    @F.arrow_udf("string")
    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = (
            (text.as_py(), row_spans.as_py()) for text, row_spans in zip(texts, spans)
        )
        cleaned = (
            remove_from_text(text, row_spans) if text and row_spans else text
            for text, row_spans in rows
        )
        return pa.array(cleaned, pa.string(), size=len(texts))

    return cut_spans(text, spans)
