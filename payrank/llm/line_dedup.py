"""Corpus-wide deduplication of lines, paragraphs and long passages."""

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.llm.staging import stored_steps
from payrank.llm.texts import map_texts, sanitize_text, remove_spans
from payrank.llm.word_windows import find_shared_runs, extract_window_units
from payrank.workspace import Store, stored

# The trailing delimiter is part of the unit and is removed with it.
UNIT_DELIMITERS = {
    "line": re.compile(r"\n"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*\n)+"),
}

# Word sequences this long do not repeat by chance, at any offset (Lee et al., 2022).
PASSAGE_WORDS = 50

_JOIN_KEYS = ["doc_id", "version"]
_DOCUMENT_COLUMNS = [*_JOIN_KEYS, "rank"]
_DOCUMENT_ORDER_BY = "rank IS NULL, rank, doc_id IS NULL, doc_id, version"


def deduplicate_units(
    docs: DataFrame,
    unit: str = "line",
    min_chars: int = 1,
    rank: Column | None = None,
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Keep only the first occurrence of every line or paragraph in the corpus.

    Units are compared after Unicode NFKC normalization, case folding and whitespace collapsing.
    Blank units and units shorter than `min_chars` are always kept. Occurrences are ordered by
    `rank`, then `doc_id` (both ascending, nulls last), then offset in the text, so duplicates
    within a document are removed too.

    Line and paragraph matching misses passages that are quoted inline or rewrapped. Unless
    `passage_words` is None, every sliding window of that many words (split on ASCII whitespace) is
    therefore also a unit. A window that overlaps its own first occurrence is not a duplicate.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_removed`, `chars_removed`
    and `removed`. The latter lists each removed span with its offsets in the original text and the
    first occurrence of its leading unit. Overlapping spans are merged, so a span's `kind` is the
    unit type, `passage` or `both`.

    Rows with the same id and text are treated as one document and get the same result. Null text
    becomes an empty string, long texts are not truncated, and empty input returns no rows. Other
    columns are ignored unless `rank` references them.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"the unit must be one of {', '.join(UNIT_DELIMITERS)}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage must have at least one word")
    prepared_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        F.xxhash64("doc_id", "text").alias("version"),
        (F.lit(0) if rank is None else rank).alias("rank"),
    )
    with stored_steps(docs.sparkSession, "line_dedup") as store:
        units = _hash_units(prepared_docs, UNIT_DELIMITERS[unit], min_chars)
        duplicates = _find_duplicate_units(units, ["digest"], unit, store)
        if passage_words:
            shared_runs = store(
                find_shared_runs(
                    prepared_docs,
                    _DOCUMENT_COLUMNS,
                    _DOCUMENT_ORDER_BY,
                    passage_words,
                    store,
                )
            )
            windows = extract_window_units(
                _join_by_document(prepared_docs, shared_runs, "inner"),
                _DOCUMENT_COLUMNS,
                passage_words,
            )
            duplicates = duplicates.union(
                _find_duplicate_units(windows, ["digest", "anchor"], "passage", store)
            )
        removed_spans = stored(_merge_removed_spans(duplicates))
    docs_with_spans = _join_by_document(
        prepared_docs, removed_spans, "left"
    ).withColumn("removed", F.coalesce("removed", F.array()))
    return docs_with_spans.select(
        "doc_id",
        remove_spans(F.col("text"), "removed").alias("text"),
        F.expr("CAST(size(removed) AS bigint) AS n_removed"),
        F.expr(
            "aggregate(removed, 0L, (n, cut) -> n + cut.end - cut.start) AS chars_removed"
        ),
        "removed",
    )


def normalize_unit(unit: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _hash_units(docs: DataFrame, delimiter: re.Pattern, min_chars: int) -> DataFrame:
    """Return the document columns, `digest`, `start` and `end` of each unit meeting `min_chars`."""

    def iter_unit_digests(text: str) -> Iterator[tuple[bytes, int, int]]:
        ends = [match.end() for match in delimiter.finditer(text)]
        for start, end in zip([0, *ends], [*ends, len(text)]):
            normalized = normalize_unit(text[start:end])
            if len(normalized) >= max(min_chars, 1):
                yield xxhash.xxh3_128_digest(normalized.encode()), start, end

    def hash_batch(texts: pa.Array) -> dict[str, list]:
        return {"units": [list(iter_unit_digests(text)) for text in texts.to_pylist()]}

    schema = "units array<struct<digest: binary, start: bigint, end: bigint>>"
    return map_texts(docs, hash_batch, schema, _DOCUMENT_COLUMNS).selectExpr(
        *_DOCUMENT_COLUMNS, "inline(units)"
    )


def _find_duplicate_units(
    units: DataFrame, dedup_keys: list[str], kind: str, store: Store
) -> DataFrame:
    """Return each duplicate unit by `dedup_keys`, with the location of its first occurrence."""
    units = store(units)
    first_expr = F.expr(f"min(struct({_DOCUMENT_ORDER_BY}, start, end)) AS first")
    first_occurrences = units.groupBy(dedup_keys).agg(
        first_expr, F.expr("count(*) AS n")
    )
    # Materialize both sides so Spark can split a skewed join key across tasks.
    duplicates = units.join(
        store(first_occurrences.filter("n > 1")), dedup_keys
    ).filter(
        "NOT (doc_id <=> first.doc_id AND version = first.version AND start < first.end)"
    )
    kept_columns = "first.doc_id AS kept_doc_id", "first.start AS kept_start"
    return duplicates.selectExpr(
        "doc_id", "version", "start", "end", *kept_columns, f"'{kind}' AS kind"
    )


def _merge_removed_spans(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicates into a sorted `removed` array for each affected document."""
    doc_window = Window.partitionBy(_JOIN_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = duplicates.withColumn(
        "opens_cut", F.col("start") >= F.coalesce(prev_max_end, F.lit(0))
    )
    numbered = flagged.withColumn("cut", F.count_if("opens_cut").over(doc_window))
    merged = numbered.groupBy(*_JOIN_KEYS, "cut").agg(
        F.expr("min(struct(start, end, kept_doc_id, kept_start)) AS opening"),
        F.expr("max(end) AS end"),
        F.expr("IF(min(kind) = max(kind), min(kind), 'both') AS kind"),
    )
    span_expr = (
        "struct(opening.start, end, opening.kept_doc_id, opening.kept_start, kind)"
    )
    return merged.groupBy(_JOIN_KEYS).agg(
        F.expr(f"sort_array(collect_list({span_expr})) AS removed")
    )


def _join_by_document(docs: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    """Null-safe join on the document keys. `matches` grows with the corpus, so is not broadcast."""
    key_aliases = {"doc_id": "other_id", "version": "other_version"}
    renamed = matches.hint("merge").drop("rank").withColumnsRenamed(key_aliases)
    return docs.join(
        renamed, F.expr("doc_id <=> other_id AND version = other_version"), how
    )
