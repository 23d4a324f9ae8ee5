"""Run-length encoding (RLE) of term frequency columns, and L1 distances on the encoded form."""

from typing import NamedTuple

import numpy as np

from payrank.llm.ragged import counts_to_offsets, concat_ranges, find_runs


class Runs(NamedTuple):
    """Equal-length RLE columns, stored as run `ends`, run `values` and per-column run `counts`."""

    ends: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, columns: np.ndarray) -> "Runs":
        run_indices = concat_ranges(
            counts_to_offsets(self.counts)[columns], self.counts[columns]
        )
        return Runs(
            self.ends[run_indices], self.values[run_indices], self.counts[columns]
        )


def encode_runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and value of each run. An empty column yields one zero-length run."""
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    starts, lengths = find_runs(column)
    return starts + lengths, column[starts]


def compute_rle_l1_distances(left: Runs, right: Runs) -> np.ndarray:
    """Return the L1 distance between the single column in `left` and each column in `right`.

    Both columns of a pair are constant between consecutive run ends, so each segment contributes
    its absolute difference times its length. All pairs are concatenated and merged in one pass.
    """
    offsets = np.arange(len(right.counts)) * left.ends[-1]
    right_ends = right.ends + np.repeat(offsets, right.counts)
    left_ends = (offsets[:, None] + left.ends).ravel()
    ends = np.sort(np.concatenate([right_ends, left_ends]), kind="stable")
    left_values = left.values[np.searchsorted(left_ends, ends) % len(left.ends)]
    abs_diffs = np.abs(right.values[np.searchsorted(right_ends, ends)] - left_values)
    pair_starts = counts_to_offsets(right.counts + len(left.ends))[:-1]
    return np.add.reduceat(abs_diffs * np.diff(ends, prepend=0), pair_starts)
