"""One-permutation MinHash (Li et al., 2012) with optimal densification (Shrivastava, 2017).

The shingle hash serves as the single permutation. The hash range is split into bins, and the
signature holds the minimum hash in each. An empty bin probes the other bins in its own random
order, which is fixed across documents, and copies the first non-empty one. The probability that two
signatures agree in a bin then equals the Jaccard similarity, even for sets much smaller than the
signature.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from payrank.functions.draws import generate_uniform_series
from payrank.functions.geometry import to_list_array
from payrank.llm.similarity.shingles import HASH_MULTIPLIER, compute_shingle_sets
from payrank.llm.texts import map_texts

# Each band adds one shuffled row per document, and each row of a band adds one signature bin.
MAX_BANDS = 48
MAX_ROWS_PER_BAND = 16


class Banding(NamedTuple):
    """LSH parameters: sets share a bucket if their signatures agree in all `rows` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Return the most selective banding that meets `false_negative_rate` at `similarity`."""
        if not 0 < false_negative_rate < 1:
            raise ValueError("the chance of a miss must lie between 0 and 1")
        if similarity == 1:
            return cls(1, MAX_ROWS_PER_BAND)
        candidates = [
            cls(
                math.ceil(
                    math.log(false_negative_rate) / math.log1p(-(similarity**rows))
                ),
                rows,
            )
            for rows in range(MAX_ROWS_PER_BAND, 0, -1)
        ]
        return next(
            (banding for banding in candidates if banding.bands <= MAX_BANDS),
            candidates[-1],
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each signature (row) and band (column)."""
        banded = signatures.view(np.uint64).reshape(-1, self.bands, self.rows)
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for row in range(self.rows):
            keys += banded[:, :, row]
            keys *= HASH_MULTIPLIER
            keys ^= keys >> 32
        return keys.view(np.int64)


class OnePermutationHasher:
    """Computes MinHash signatures with a fixed number of bins."""

    def __init__(self, num_bins: int) -> None:
        self.bins = np.arange(num_bins)
        self.starts = np.array(
            [i * 2**64 // num_bins - 2**63 for i in range(num_bins)], np.int64
        )
        random_keys = generate_uniform_series(self.bins, self.bins)
        np.fill_diagonal(random_keys, 0)
        # `lenders[i]` is bin i's probe sequence, starting with i itself.
        # `turns[j, i]` is the position of bin j in that sequence.
        self.lenders = random_keys.argsort(axis=1).astype(np.uint16)
        self.turns = np.ascontiguousarray(self.lenders.argsort(axis=1).T, np.uint16)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of sorted shingle hashes, or all zeros if there are none."""
        if not len(shingles):
            return np.zeros(len(self.bins), np.int64)
        min_indices = np.searchsorted(shingles, self.starts)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        return shingles[
            min_indices[self.lenders[self.bins, self.turns[is_filled].min(axis=0)]]
        ]


def with_lsh_buckets(docs: DataFrame, shingle_size: int, banding: Banding) -> DataFrame:
    """Return `doc_id`, `n_shingles`, the shingle set's `digest` and LSH `buckets` for each row."""
    hasher = OnePermutationHasher(banding.bands * banding.rows)

    def hash_batch(texts: pa.Array) -> dict[str, object]:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        return {
            "n_shingles": list(map(len, shingle_sets)),
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "buckets": to_list_array(
                banding.buckets(np.array(list(map(hasher.signature, shingle_sets))))
            ),
        }

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return map_texts(docs, hash_batch, schema, ["doc_id"])
