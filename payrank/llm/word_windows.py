"""Sliding word windows (shingles) as deduplication units, for passages that do not span whole lines.

One digest per window would mean one row per word in the corpus. Instead, each window gets an
*anchor*, the minimum hash of its half-width n-grams (winnowing; Schleimer et al., 2003), and
consecutive windows with the same anchor form a *run*. Equal windows have equal anchors, so:

- a run with a unique anchor contains no duplicates and needs no row;
- a run that has occurred before, or whose anchor only occurs in identical runs, is kept or
  dropped together with its first window and needs one row;
- only the remaining runs, at the boundaries of shared passages, need one row per window.
"""

import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.llm.ragged import (
    build_list_array,
    flatten,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from payrank.llm.texts import rebatch_by_text_size, map_texts
from payrank.llm.words import WHITESPACE_WORD_RULE, find_word_spans
from payrank.workspace import Store

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Delimit words with newlines: Unicode normalisation can insert a space into a word, but never a newline.
_WHITESPACE_TO_NEWLINE = bytes.maketrans(
    string.whitespace.encode(), b"\n" * len(string.whitespace)
)


def find_shared_runs(
    df: DataFrame, key_columns: list[str], order_by: str, width: int, store: Store
) -> DataFrame:
    """Return the `shared` runs of each document that may contain duplicates, and which to `split`.

    `order_by` lists the SQL expressions that order documents, and must include the `key_columns`.
    """

    def fingerprint_runs(texts: pa.Array) -> dict[str, pa.Array]:
        runs = _Runs(texts, width)
        columns = {"anchor": runs.anchors, "digest": runs.digests()}
        return {
            name: build_list_array(values, runs.per_text)
            for name, values in columns.items()
        }

    fingerprints = map_texts(
        df, fingerprint_runs, "anchor array<bigint>, digest array<bigint>", key_columns
    )
    exploded = store(fingerprints).selectExpr(
        *key_columns, "posexplode(arrays_zip(anchor, digest))"
    )
    runs = exploded.selectExpr(*key_columns, "pos AS run", "col.*")
    anchor_stats = runs.groupBy("anchor").agg(
        F.expr("count(*) AS n"), F.expr("min(digest) < max(digest) AS varies")
    )
    # Both sides are materialized, so Spark can split a skewed anchor across many join tasks.
    shared_runs = store(
        runs.join(store(anchor_stats.filter("n > 1").drop("n")), "anchor")
    )
    variants = shared_runs.filter("varies").groupBy("anchor", "digest")
    split_runs = variants.agg(F.expr(f"min(struct({order_by}, run)) AS first")).select(
        "first.*"
    )
    combined = shared_runs.selectExpr(
        *key_columns, "run AS shared", "int(NULL) AS split"
    ).union(split_runs.selectExpr(*key_columns, "NULL", "run"))
    return combined.groupBy(key_columns).agg(
        *(F.collect_set(c).alias(c) for c in ("shared", "split"))
    )


def extract_window_units(
    df: DataFrame, keep_columns: list[str], width: int
) -> DataFrame:
    """Return `anchor`, `digest`, `start` and `end` per `shared` run, or per window for `split` runs."""
    schema = df.selectExpr(
        *keep_columns, "0L anchor", "0L digest", "0L start", "0L end"
    ).schema

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            runs = _Runs(batch["text"], width)
            split_runs = runs.numbered(batch["split"])
            unsplit_runs = np.setdiff1d(
                runs.numbered(batch["shared"]), split_runs, assume_unique=True
            )
            run_indices = np.concatenate(
                [unsplit_runs, np.repeat(split_runs, runs.lengths[split_runs])]
            )
            split_windows = concat_ranges(
                runs.firsts[split_runs], runs.lengths[split_runs]
            )
            first_windows = np.concatenate([runs.firsts[unsplit_runs], split_windows])
            last_windows = np.concatenate(
                [
                    runs.firsts[unsplit_runs] + runs.lengths[unsplit_runs] - 1,
                    split_windows,
                ]
            )
            passthrough = (
                batch.select(keep_columns).take(runs.owners[run_indices]).columns
            )
            spans = runs.spans(
                runs.owners[run_indices], first_windows, last_windows + width - 1
            )
            columns = [
                *passthrough,
                runs.anchors[run_indices],
                runs.windows[first_windows],
                *spans,
            ]
            yield pa.record_batch(columns, schema.names)

    return df.select(*keep_columns, "text", "shared", "split").mapInArrow(
        extract_partition, schema
    )


class _Runs:
    """The runs in a batch of texts. Word and window indices are continuous across the batch."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.texts, self.width = texts.to_pylist(), width
        word_hashes, word_counts = _hash_words(self.texts)
        half_width = (width + 1) // 2
        ngram_hashes = _rolling_reduce(word_hashes, half_width, _combine_hashes)
        anchors = _rolling_reduce(ngram_hashes, width - half_width + 1, np.minimum)
        self.windows = _combine_hashes(
            ngram_hashes[: len(anchors)], ngram_hashes[width - half_width :]
        )

        window_counts = np.maximum(word_counts - width + 1, 0)
        valid_windows = concat_ranges(
            counts_to_offsets(word_counts)[:-1], window_counts
        )
        text_indices = counts_to_parent_indices(window_counts)
        # Cap runs at `width` windows, so a window's non-overlapping duplicate is never in the same run.
        (run_starts,) = (
            _positions_in_runs(_combine_hashes(anchors[valid_windows], text_indices))
            % width
            == 0
        ).nonzero()
        self.firsts = valid_windows[run_starts]
        self.lengths = np.diff(run_starts, append=len(valid_windows))
        self.anchors = anchors[self.firsts]
        self.owners = text_indices[run_starts]
        self.per_text = np.bincount(self.owners, minlength=len(texts))

    def digests(self) -> np.ndarray:
        """Hash each run's windows together with its offset from the first identical run in its text.

        Offsets are capped at `width`, so all non-overlapping offsets hash the same.
        """
        content_hashes = _hash_lists(
            self.windows[concat_ranges(self.firsts, self.lengths)], self.lengths
        )
        group_keys = _combine_hashes(content_hashes, self.owners)
        _, first_occurrences, group_indices = np.unique(
            group_keys, return_index=True, return_inverse=True
        )
        offsets = self.firsts - self.firsts[first_occurrences[group_indices]]
        return _combine_hashes(content_hashes, np.minimum(offsets, self.width))

    def numbered(self, run_lists: pa.ListArray) -> np.ndarray:
        """Convert each text's list of local run indices to batch-wide run indices."""
        local_indices, counts = flatten(run_lists)
        return np.repeat(counts_to_offsets(self.per_text)[:-1], counts) + local_indices

    def spans(
        self, text_indices: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start offsets of the `first` words and end offsets of the `last`, within their texts."""
        starts, ends = find_word_spans("\n".join(self.texts), WHITESPACE_WORD_RULE)
        text_offsets = counts_to_offsets([len(text) + 1 for text in self.texts])[
            text_indices
        ]
        return [starts[first] - text_offsets, ends[last] - text_offsets]


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every NFKC-normalised, case-folded word, and the word count of each text."""
    delimited = (
        text.encode().translate(_WHITESPACE_TO_NEWLINE).decode() for text in texts
    )
    normalised = [
        unicodedata.normalize("NFKC", text).casefold().encode() for text in delimited
    ]
    data = np.frombuffer(b"\n".join(normalised) + b"\n" * 8, np.uint8)
    (boundaries,) = np.diff(data != ord("\n"), prepend=False).nonzero()
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read words in 8-byte blocks, shifting out any bytes past the end of the word.
    block_counts = (ends - starts + 7) // 8
    block_offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    excess_bytes = np.maximum(
        block_offsets + 8 - np.repeat(ends, block_counts), 0
    ).astype(np.uint64)
    blocks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[block_offsets]
        << 8 * excess_bytes
    )
    text_boundaries = np.searchsorted(
        starts, counts_to_offsets([len(text) + 1 for text in normalised])
    )
    return _combine_hashes(
        _hash_lists(blocks >> 8 * excess_bytes, block_counts), ends - starts
    ), np.diff(text_boundaries)


def _hash_lists(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(
        _combine_hashes(values, concat_ranges(0, counts)),
        counts_to_offsets(counts)[:-1],
    )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return concat_ranges(0, find_runs(values)[1])


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every sliding window of `width` values by combining spans of doubling length."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers element-wise."""
    mixed = first.view(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    mixed += second.view(np.uint64)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed.view(np.int64)
