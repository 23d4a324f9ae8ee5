"""A count-min sketch of digests (Cormode and Muthukrishnan, 2005), built in Spark one page at a time.

The sketch never underestimates, so an estimate of one proves that a digest is unique. That is the
only query needed, so counters saturate at two and only one bit per counter is broadcast to tasks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.llm.ragged import build_list_array, flatten, find_runs
from payrank.llm.trie.prefixes import DIGEST_COLUMNS

# With three rows and three counters per digest in each, about 2% of unique digests are false positives.
SKETCH_DEPTH = 3
COUNTERS_PER_DIGEST = 3

MAX_SKETCH_BYTES = 64 * 2**20

# Number of counters aggregated by a single task.
COUNTERS_PER_PAGE = 2**20


class CountMin(NamedTuple):
    """A sketch with `width` counters per row, over the `covered` fraction of the digest space.

    `repeated` is a bitmap of the counters that exceed one.
    """

    width: int
    covered: float
    repeated: np.ndarray

    @classmethod
    def of(
        cls, digests: DataFrame, num_rows: int, max_bytes: int = MAX_SKETCH_BYTES
    ) -> "CountMin":
        """Build a sketch of `num_rows` digests, covering only a hash range if they exceed its capacity.

        Covering all of them would saturate the sketch, so no digest could be proven unique.
        """
        target_width = COUNTERS_PER_DIGEST * max(num_rows, 1)
        width = max(min(target_width, 8 * max_bytes // SKETCH_DEPTH), 1)
        empty_sketch = cls(width, width / target_width, np.zeros(0, np.uint8))
        hits = digests.select(DIGEST_COLUMNS).mapInArrow(
            empty_sketch._deal_hits, "page bigint, hits array<int>"
        )
        pages = hits.groupBy("page").applyInArrow(
            _merge_page_counters, "page bigint, bits binary"
        )
        repeated = np.zeros(
            (SKETCH_DEPTH * width // COUNTERS_PER_PAGE + 1, COUNTERS_PER_PAGE // 8),
            np.uint8,
        )
        for page, bits in pages.collect():
            repeated[page] = np.frombuffer(bits, np.uint8)
        return empty_sketch._replace(repeated=repeated.ravel())

    def proves_single(self, digests: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the digests proven unique. All must have been in the sketch's input."""
        is_unique, counter_indices = self._counters(digests)
        is_unique[is_unique] = ~(
            self.repeated[counter_indices >> 3] >> (counter_indices & 7) & 1
        ).all(axis=0)
        return is_unique

    def _counters(self, digests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the covered digests and their counter indices in each sketch row."""
        high, low = (
            digests[column].to_numpy().view(np.uint64) for column in DIGEST_COLUMNS
        )
        is_covered = (high ^ low) >> 32 < self.covered * 2**32
        rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        buckets = (high[is_covered] + rows * low[is_covered]) % self.width
        return is_covered, (rows * self.width + buckets).view(np.int64)

    def _deal_hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the distinct counters each batch hits, grouped by page. The low bit flags multiple hits."""
        for batch in filter(len, batches):
            counter_indices = np.sort(self._counters(batch)[1], axis=None)
            run_starts, hit_counts = find_runs(counter_indices)
            pages, offsets = np.divmod(counter_indices[run_starts], COUNTERS_PER_PAGE)
            page_starts, page_sizes = find_runs(pages)
            hits = build_list_array(
                (offsets << 1 | (hit_counts > 1)).astype(np.int32), page_sizes
            )
            yield pa.record_batch({"page": pages[page_starts], "hits": hits})


def _merge_page_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(COUNTERS_PER_PAGE, np.int64)
    for batch in batches:
        hits = flatten(batch["hits"])[0]
        page = batch["page"][:1]
        np.add.at(counters, hits >> 1, 1 + (hits & 1).astype(np.int64))
    bits = np.packbits(counters > 1, bitorder="little").tobytes()
    yield pa.record_batch({"page": page, "bits": [bits]})
