"""Block-max WAND (Ding and Suel, 2011) over one shard, processed one stride of blocks at a time.

Each posting list of a query has a cursor that advances in document order. The threshold is the
current k-th highest score. Each iteration has three steps:

1. Pivot selection. Sort the cursors and sum the lists' maximum scores until they reach the
   threshold. No document before that cursor can enter the top k, so earlier cursors skip to it.
2. Block-max pruning. From the pivot to the end of the stride, skip any block where the sum of the
   lists' block maxima is below the threshold.
3. Scoring. In the remaining blocks, non-essential lists (which together cannot reach the threshold)
   are not scanned. They are only probed for candidates whose upper bound, computed from the other
   lists and the block maxima, reaches the threshold.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from payrank.llm.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)

DOCS_PER_BLOCK = 32
STRIDE_BLOCKS = 128

# Lists are probed instead of scanned while their summed maxima are below this fraction of the
# threshold. Any value up to 1 is exact; lower values scan more postings and probe fewer documents.
PROBE_FRACTION = 0.6

# Term scores are quantized to multiples of this, so sums are order-independent and ties are exact.
SCORE_STEP = 2.0**-30


class Bm25(NamedTuple):
    """BM25 parameters: term frequency saturation (`k1`) and length normalization (`b`)."""

    k1: float = 1.2
    b: float = 0.75


class _TopKCollector:
    """Tracks the current top `k` documents and the minimum score needed to enter them."""

    def __init__(self, k: int, threshold: float) -> None:
        self.k = k
        self.threshold = max(threshold, SCORE_STEP)
        self.ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if (is_competitive := scores >= self.threshold).any():
            ids = np.concatenate([self.ids, ids[is_competitive]])
            scores = np.concatenate([self.scores, scores[is_competitive]])
            top_indices = np.lexsort([ids, -scores])[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]
            if len(top_indices) == self.k:
                self.threshold = self.scores[-1]


class ShardSearcher:
    """Searches one shard's scored posting lists for given terms. Lists are indexed longest first."""

    def __init__(
        self,
        shard: pa.StructScalar,
        terms: np.ndarray,
        weights: np.ndarray,
        bm25: Bm25,
        mean_length: float,
    ) -> None:
        self.doc_ids, lengths, shard_terms, counts = (
            shard[name].values.to_numpy()
            for name in ("doc_ids", "lengths", "terms", "doc_counts")
        )
        _, query_idx, shard_idx = np.intersect1d(
            terms, shard_terms, assume_unique=True, return_indices=True
        )
        longest_first = np.argsort(-counts[shard_idx])
        query_idx = query_idx[longest_first]
        shard_idx = shard_idx[longest_first]
        self.list_of_term = np.full(len(terms), -1)
        self.list_of_term[query_idx] = np.arange(len(query_idx))
        self.counts = counts[shard_idx]
        self.starts = counts_to_offsets(counts[shard_idx])

        posting_idx = concat_ranges(counts_to_offsets(counts)[shard_idx], self.counts)
        self.postings, frequencies = (
            np.frombuffer(shard[name].as_buffer(), "<i4")[posting_idx]
            for name in ("postings", "frequencies")
        )
        length_norm = bm25.k1 * (1 - bm25.b + bm25.b * lengths / mean_length)
        self.scores = frequencies / (frequencies + length_norm[self.postings])
        self.scores *= np.repeat(
            weights[query_idx] * (bm25.k1 + 1) / SCORE_STEP, self.counts
        )
        np.ceil(self.scores, out=self.scores)
        self.scores *= SCORE_STEP
        self.list_max = np.maximum.reduceat(self.scores, self.starts[:-1])
        self._summarize_blocks()
        self.stride_end = self._stride_ends()
        self.blocks_skipped = self.postings_walked = self.documents_scored = 0

    def _summarize_blocks(self) -> None:
        """Compute the maximum score, document bitmap and posting offset per long list and block.

        Short lists (fewer postings than blocks) need no table; their postings are used directly.
        """
        self.blocks = -(-len(self.doc_ids) // DOCS_PER_BLOCK)
        self.long_lists, width = (
            int((self.counts >= self.blocks).sum()),
            self.blocks + 1,
        )
        self.cells = (
            counts_to_parent_indices(self.counts) * width
            + self.postings // DOCS_PER_BLOCK
        )
        long_slice = slice(self.starts[self.long_lists])
        run_starts, sizes = find_runs(self.cells[long_slice])

        def to_dense(values: np.ndarray) -> np.ndarray:
            dense = np.zeros((self.long_lists, width), values.dtype)
            dense.ravel()[self.cells[run_starts]] = values
            return dense

        bits = 1 << (self.postings[long_slice] % DOCS_PER_BLOCK).astype(np.uint32)
        self.block_max = to_dense(
            np.maximum.reduceat(self.scores[long_slice], run_starts)
        )
        self.block_docs = to_dense(np.bitwise_or.reduceat(bits, run_starts))
        self.block_start = (
            counts_to_offsets(to_dense(sizes))[:-1].astype(np.int32).reshape(-1, width)
        )

    def _stride_ends(self) -> list[np.ndarray]:
        """Precompute the cursors at each stride's end, using no more memory than the postings."""
        max_strides = len(self.postings) // max(len(self.counts), 1)
        first_cells = np.arange(len(self.counts)) * (self.blocks + 1)
        boundaries = range(STRIDE_BLOCKS, self.blocks + STRIDE_BLOCKS, STRIDE_BLOCKS)
        cells = (
            first_cells + min(boundary, self.blocks)
            for boundary in boundaries[:max_strides]
        )
        return [
            self.cells.searchsorted(end_cells).astype(np.int32) for end_cells in cells
        ]

    def top(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top `k` matches for any term, scoring at least `threshold`.

        `terms` holds indices into the terms passed to the constructor. Ties go to the lowest id.
        """
        lists = np.sort(self.list_of_term[terms])
        collector = _TopKCollector(k, threshold)
        lists = lists[lists >= 0]
        cursors = self.starts[lists]
        ends = self.starts[lists + 1]
        self.blocks_skipped += self.blocks
        while (first := self._pivot(lists, cursors, collector.threshold)) is not None:
            stride = first // STRIDE_BLOCKS
            last = min((stride + 1) * STRIDE_BLOCKS, self.blocks)
            starts = self._seek(lists, cursors, first)
            if stride < len(self.stride_end):
                cursors = self.stride_end[stride].take(lists)
            else:
                cursors = self._seek(lists, cursors, last)
            self._search_stride(lists, starts, cursors, first, last, collector)
            is_active = cursors < ends
            lists = lists[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]
        return collector.ids, collector.scores

    def _pivot(
        self, lists: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> int | None:
        """Return the block of the first document that could reach the threshold, or None."""
        current_docs = self.postings[cursors]
        order = current_docs.argsort()
        pivot = self.list_max[lists[order]].cumsum().searchsorted(threshold)
        return (
            int(current_docs[order[pivot]]) // DOCS_PER_BLOCK
            if pivot < len(lists)
            else None
        )

    def _seek(self, lists: np.ndarray, cursors: np.ndarray, block: int) -> np.ndarray:
        """Return cursors at each list's first posting in or after `block`. Only lagging ones move."""
        (lagging,) = (self.postings.take(cursors) < block * DOCS_PER_BLOCK).nonzero()
        if not len(lagging):
            return cursors
        lists, advanced = lists[lagging], cursors.copy()
        n_long = lists.searchsorted(self.long_lists)
        advanced[lagging[:n_long]] = self.block_start[lists[:n_long], block]
        advanced[lagging[n_long:]] = self.cells.searchsorted(
            lists[n_long:] * (self.blocks + 1) + block
        )
        return advanced

    def _search_stride(
        self,
        lists: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        first: int,
        last: int,
        collector: _TopKCollector,
    ) -> None:
        """Score the candidates in blocks `[first, last)` and offer them to the collector."""
        long_ids = lists[: lists.searchsorted(self.long_lists)]
        partial_scores = self._walk(
            starts[len(long_ids) :], stops[len(long_ids) :], first, last
        )
        if (
            collector.threshold == SCORE_STEP
            and np.count_nonzero(partial_scores) >= collector.k
        ):
            # Seed the threshold from the documents that score highest on the short lists.
            seed_docs = partial_scores.argpartition(-collector.k, axis=None)[
                -collector.k :
            ]
            long_scores = self._probe(long_ids, seed_docs + first * DOCS_PER_BLOCK)
            collector.threshold = (partial_scores.take(seed_docs) + long_scores).min()
        maxima = self.block_max[long_ids, first:last]
        n_probed = (
            self.list_max[long_ids]
            .cumsum()
            .searchsorted(PROBE_FRACTION * collector.threshold)
        )
        probed_bound = maxima[:n_probed].sum(axis=0)
        is_competitive = (
            probed_bound + maxima[n_probed:].sum(axis=0) + partial_scores.max(axis=1)
            >= collector.threshold
        )
        if not is_competitive.any():
            return
        self.blocks_skipped -= is_competitive.sum()

        padded = np.concatenate([[False], is_competitive, [False]])
        (boundaries,) = (padded[1:] != padded[:-1]).nonzero()
        offsets = self.block_start[long_ids[n_probed:, None], first + boundaries]
        partial_scores += self._walk(
            offsets[:, ::2].ravel(), offsets[:, 1::2].ravel(), first, last
        )
        upper_bounds = (partial_scores + probed_bound[:, None]).ravel()
        partial_scores = partial_scores.ravel()
        (candidates,) = (upper_bounds >= collector.threshold).nonzero()
        candidates = candidates[(-upper_bounds[candidates]).argsort()]
        batch_size = 4 * collector.k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            docs = batch + first * DOCS_PER_BLOCK
            collector.offer(
                self.doc_ids[docs],
                partial_scores[batch] + self._probe(long_ids[:n_probed], docs),
            )
            candidates = candidates[upper_bounds[candidates] >= collector.threshold]

    def _walk(
        self, starts: np.ndarray, stops: np.ndarray, first: int, last: int
    ) -> np.ndarray:
        """Sum the scores in the posting ranges into a (block, document) matrix for one stride."""
        posting_idx = concat_ranges(starts, stops - starts)
        self.postings_walked += len(posting_idx)
        docs = self.postings.take(posting_idx) - first * DOCS_PER_BLOCK
        n_docs = (last - first) * DOCS_PER_BLOCK
        partial_scores = np.bincount(
            docs, self.scores.take(posting_idx), n_docs
        ).astype(float, copy=False)
        return partial_scores.reshape(-1, DOCS_PER_BLOCK)

    def _probe(self, lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Sum each document's scores in the given long lists by direct lookup, without scanning."""
        self.documents_scored += len(docs)
        cells = lists[:, None] * (self.blocks + 1) + docs // DOCS_PER_BLOCK
        bitmaps = self.block_docs.take(cells)
        doc_bit = 1 << (docs % DOCS_PER_BLOCK).astype(np.uint32)
        posting_idx = self.block_start.take(cells) + np.bitwise_count(
            bitmaps & (doc_bit - 1)
        )
        return (
            self.scores.take(posting_idx, mode="clip") * (bitmaps & doc_bit != 0)
        ).sum(axis=0)
