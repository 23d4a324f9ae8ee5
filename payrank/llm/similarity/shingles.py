"""Convert texts to sets of hashed word shingles."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from payrank.llm.ragged import (
    build_list_array,
    distinct,
    counts_to_offsets,
    concat_ranges,
)
from payrank.llm.texts import map_texts
from payrank.llm.words import WHITESPACE_WORD_RULE, hash_words, split_words

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction so comparisons use exact integer arithmetic."""
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    return threshold


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    A text shorter than `width` words yields one shingle, or none if it has no words.
    """
    words, counts = split_words(texts, WHITESPACE_WORD_RULE)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = hash_words(words).view(np.uint64)
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    sizes = np.where(counts > width, counts - width + 1, counts > 0)
    signed = hashes.view(np.int64)
    return [
        distinct(signed[start : start + size]) for start, size in zip(starts, sizes)
    ]


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, `shingles`, `n_shingles` and a `digest` of the shingle set."""

    def shingle_batch(texts: pa.Array) -> dict[str, object]:
        sets = compute_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        return {
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "n_shingles": sizes,
            "shingles": build_list_array(np.concatenate(sets), sizes),
        }

    schema = "digest binary, n_shingles bigint, shingles array<bigint>"
    return map_texts(docs, shingle_batch, schema, ["doc_id"])
