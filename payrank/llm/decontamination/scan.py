"""Detect n-gram overlap between training documents and a benchmark.

Documents are grouped into shards of a few megabytes, each with a word-level FM-index. Every
benchmark n-gram is searched locally in each shard, so no document text is shuffled. Words are
compared exactly rather than by hash.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.decontamination.fm_index import FMIndex
from payrank.llm.ragged import (
    distinct,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from payrank.llm.staging import SideTable
from payrank.llm.texts import Columns, map_texts, row_as_struct, sanitize_text
from payrank.llm.words import ALPHANUMERIC_WORD_RULE, split_words, find_word_spans

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Each shard scans the whole benchmark, so shard size scales with benchmark size up to this limit.
MAX_SHARD_BYTES = 16 * 2**20

# Each text in a shard ends with a reserved separator, so matches cannot cross text boundaries.
_END_OF_TEXT, _FIRST_WORD = 1, 2

_CONTAMINATION_SCHEMA = """n_words bigint, n_hit bigint, items array<string>,
    spans array<struct<start: bigint, end: bigint>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    keep: Columns = ("doc_id",),
) -> DataFrame:
    """Compute each document's overlap with `benchmark`, a table of `item_id` and `text`.

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Returns `n_words`, `n_hit` (words covered by any
    matching n-gram), `items` (sorted ids of the matched items, as strings), the merged `spans` to
    remove, and `contaminated` (true if there is a match and at least `threshold_percent` percent
    of the words are covered).

    Each row is scanned independently and in full, so duplicate rows and rows with null ids each
    get a result. Null or empty documents have no words, and null or empty items have no n-grams.
    Item ids are deduplicated, and a null item id is reported as an empty string. Only the columns
    in `keep` are passed through. Empty input yields no rows, and an empty benchmark no matches.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), sanitize_text().alias("text"))
    items_table = SideTable.of(
        items_df, F.expr("8 + octet_length(item_id) + octet_length(text)")
    )

    def scan_shard(texts: pa.Array) -> dict[str, object]:
        return _find_benchmark_matches(texts, items_table.blocks(), window)

    shard_bytes = min(items_table.n_bytes, MAX_SHARD_BYTES)
    matches_df = map_texts(
        docs, scan_shard, _CONTAMINATION_SCHEMA, keep, slice_bytes=shard_bytes
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"
    )
    return matches_df.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all columns unchanged."""
    matches_df = find_contamination(
        docs, benchmark, window, threshold_percent, keep=[row_as_struct()]
    )
    return matches_df.filter("NOT contaminated").select("row.*")


class _IndexedShard:
    """A batch of texts indexed as one sequence of word ids, with a mask of matched positions."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.counts = split_words(texts, ALPHANUMERIC_WORD_RULE)
        self.texts = texts
        self.vocabulary = words.dictionary
        self.starts = counts_to_offsets(self.counts + 1)
        word_ids = words.indices.to_numpy() + _FIRST_WORD
        self.index = FMIndex(np.insert(word_ids, np.cumsum(self.counts), _END_OF_TEXT))
        self.is_hit = np.zeros(self.starts[-1], bool)

    def mark(self, items: pa.Array, window: int) -> list[tuple[np.ndarray, set[int]]]:
        """Mark all matches of the items' n-grams and return (text indices, item indices) groups."""
        words, word_counts = split_words(items, ALPHANUMERIC_WORD_RULE)
        vocab_ids = pc.add(
            pc.index_in(words.dictionary, self.vocabulary), _FIRST_WORD
        ).fill_null(-1)
        ngram_counts = np.where(
            word_counts > window, word_counts - window + 1, word_counts > 0
        )
        item_indices, starts = counts_to_parent_indices(ngram_counts), concat_ranges(
            counts_to_offsets(word_counts)[:-1], ngram_counts
        )
        lengths = np.minimum(word_counts, window)[item_indices]
        rows, hits = self.index.search(
            vocab_ids.take(words.indices).to_numpy(), starts, lengths
        )
        item_indices, lengths, rows, hits = (
            column[hits > 0] for column in (item_indices, lengths, rows, hits)
        )

        # Deduplicate n-grams so that each is located only once.
        _, unique_idx, ngram_ids = np.unique(
            rows * window + lengths, return_index=True, return_inverse=True
        )
        positions = self.index.locate(concat_ranges(rows[unique_idx], hits[unique_idx]))
        match_lengths = np.repeat(lengths[unique_idx], hits[unique_idx])
        for offset in range(window):
            self.is_hit[positions[match_lengths > offset] + offset] = True
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1

        # Group n-grams that match the same texts to avoid pairing each with all its occurrences.
        group_keys = [
            distinct(indices).tobytes()
            for indices in np.split(text_indices, np.cumsum(hits[unique_idx])[:-1])
        ]
        groups = defaultdict(set)
        for ngram_id, item_idx in zip(ngram_ids.tolist(), item_indices.tolist()):
            groups[group_keys[ngram_id]].add(item_idx)
        return [
            (np.frombuffer(key, text_indices.dtype), matched_items)
            for key, matched_items in groups.items()
        ]

    def spans(self, text_idx: int) -> list[tuple[int, int]]:
        """Return the start and end offsets of each contiguous run of matched words in a text."""
        is_hit = self.is_hit[self.starts[text_idx] : self.starts[text_idx + 1]]
        (boundaries,) = np.diff(is_hit, prepend=False).nonzero()
        starts, ends = find_word_spans(
            self.texts[text_idx].as_py(), ALPHANUMERIC_WORD_RULE
        )
        return list(
            zip(starts[boundaries[::2]].tolist(), ends[boundaries[1::2] - 1].tolist())
        )


def _find_benchmark_matches(
    texts: pa.Array, benchmark: Iterable[pa.RecordBatch], window: int
) -> dict[str, object]:
    shard = _IndexedShard(texts)
    item_ids_by_text = [set() for _ in range(len(texts))]
    for batch in benchmark:
        item_ids = batch["item_id"].to_pylist()
        for text_indices, item_indices in shard.mark(batch["text"], window):
            matched_ids = {item_ids[item_idx] for item_idx in item_indices}
            for text_idx in text_indices:
                item_ids_by_text[text_idx] |= matched_ids
    hit_counts = np.add.reduceat(shard.is_hit, shard.starts[:-1], dtype=np.int64)
    return {
        "n_words": shard.counts,
        "n_hit": hit_counts,
        "items": [sorted(ids) for ids in item_ids_by_text],
        "spans": [
            shard.spans(text_idx) if num_hits else []
            for text_idx, num_hits in enumerate(hit_counts)
        ],
    }
