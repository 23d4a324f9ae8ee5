"""A cheap prefilter for singletons: documents with no near duplicate, which is the common case.

If more than `1 - threshold` of a document's shingles are unique to it, it cannot reach the
threshold with any other document. Sampling part of the hash range is usually enough to prove this.
Documents left undecided by the sampling or by truncated-key collisions go on to the full join.

Shingles are shuffled as arrays, one row per text batch and bucket, at a few bytes per shingle.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.llm.ragged import build_list_array, flatten, find_runs
from payrank.llm.similarity.shingles import compute_shingle_sets
from payrank.llm.texts import rebatch_by_text_size, total_text_bytes
from payrank.workspace import get_parallelism

# Approximate input text size per bucket. A task holds one bucket's shingles in memory.
BUCKET_TEXT_BYTES = 16 * 2**20

_BUCKET_DOCS_SCHEMA = "bucket int, doc_id array<bigint>, n_shingles array<int>"


def find_singletons(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return `doc_id` and `n_shingles` for documents guaranteed to have no near duplicate."""
    n_buckets = 2 * get_parallelism(docs) + total_text_bytes(docs) // BUCKET_TEXT_BYTES
    sample_rate = min(1.0, 2 * float(1 - threshold))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield from _partition_shingles(
                batch, width, sample_rate, n_buckets
            ).to_batches()

    unique_counts = (
        docs.mapInArrow(bucket_shingles, f"{_BUCKET_DOCS_SCHEMA}, key array<int>")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _count_unique_shingles(rows, n_buckets),
            f"{_BUCKET_DOCS_SCHEMA}, own array<bigint>",
        )
        .groupBy("bucket")
        .applyInArrow(_sum_unique_counts, "doc_id bigint, n_shingles int, own bigint")
    )
    numerator, denominator = threshold.as_integer_ratio()
    singletons = unique_counts.filter(
        f"{denominator}L * (n_shingles - own) < {numerator}L * n_shingles"
    )
    return singletons.selectExpr("doc_id", "bigint(n_shingles) AS n_shingles")


def _partition_shingles(
    batch: pa.RecordBatch, width: int, sample_rate: float, n_buckets: int
) -> pa.Table:
    """Bucket the distinct sampled shingles. `n_shingles` is 0 for those shared within the batch."""
    sets = compute_shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets], np.int32)
    shingles = np.concatenate(sets)
    doc_indices = np.repeat(np.arange(len(sets)), sizes)
    (sampled,) = ((shingles & 0xFF) < sample_rate * 0x100).nonzero()
    order = sampled[np.argsort(shingles[sampled])]
    starts, doc_counts = find_runs(shingles[order])
    is_unique = np.zeros(len(shingles), bool)
    is_unique[order[starts]] = doc_counts == 1
    distinct_idx = np.sort(order[starts])
    return _group_by_bucket(
        (shingles[distinct_idx] >> 32) % n_buckets,
        doc_id=batch["doc_id"].to_numpy()[doc_indices[distinct_idx]],
        n_shingles=sizes[doc_indices[distinct_idx]] * is_unique[distinct_idx],
        key=shingles[distinct_idx].astype(np.int32),
    )


def _count_unique_shingles(rows: pa.Table, n_buckets: int) -> pa.Table:
    """Count the shingles in this bucket that are unique to each document, and rebucket by id."""
    keys, ids, sizes = (
        flatten(rows[name])[0] for name in ("key", "doc_id", "n_shingles")
    )
    key_order = np.argsort(keys)
    starts, key_counts = find_runs(keys[key_order])
    unique_idx = key_order[starts[key_counts == 1]]
    unique_idx = unique_idx[sizes[unique_idx] > 0]
    unique_idx = unique_idx[np.argsort(ids[unique_idx])]
    starts, counts = find_runs(ids[unique_idx])
    ids = ids[unique_idx[starts]]
    sizes = sizes[unique_idx[starts]]
    # Multiplicative hashing with a large odd constant distributes ids of any stride evenly.
    id_hashes = (ids * 0x2545F4914F6CDD1D) >> 32
    return _group_by_bucket(
        id_hashes % n_buckets, doc_id=ids, n_shingles=sizes, own=counts
    )


def _sum_unique_counts(rows: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: flatten(rows[name])[0] for name in ("doc_id", "n_shingles", "own")}
    )
    by_doc = counts.group_by(["doc_id", "n_shingles"], use_threads=False)
    return by_doc.aggregate([("own", "sum")]).rename_columns({"own_sum": "own"})


def _group_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per bucket, collecting each column's values into an array."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts, counts = find_runs(bucket[order])
    arrays = {
        name: build_list_array(values[order], counts)
        for name, values in columns.items()
    }
    return pa.table({"bucket": bucket[order[starts]].astype(np.int32), **arrays})
