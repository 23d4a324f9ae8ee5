"""Per-shard FM-index (Ferragina and Manzini, 2000) with batched pattern search."""

import numpy as np

from payrank.llm.ragged import counts_to_offsets, find_runs

# Suffix array sampling interval. Any unsampled position is recovered in fewer steps than this.
SAMPLE_RATE = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be the unique minimum."""
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_order = np.argsort(keys)
        starts, lengths = find_runs(keys[sort_order])
        suffix_array[tied] = suffixes = suffixes[sort_order]
        ranks[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        prefix_length = 2 * prefix_length
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_through = counts_to_offsets(np.bitwise_count(self.words))[1:]
        self.zeros = len(bits) - self.ones_through[-1]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_idx = positions >> 6
        shifted = self.words[word_idx] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self.ones_through[
            word_idx
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A wavelet matrix for symbol rank queries, with one bit vector per tree level.

    The levels radix-sort the symbols from the least significant bit, so mapping a position through
    all levels gives its index in the stably sorted sequence.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all symbols smaller than the given one, plus equal symbols before the position.

        If `symbols` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self.levels):
            bit, ones_before = bits.read(positions)
            goes_right = bit if symbols is None else symbols >> level & 1
            positions = np.where(
                goes_right, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """An FM-index over a sequence of positive symbols. *Rows* are suffix array indices."""

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self.size = len(terminated)
        self.preceding = WaveletTree(terminated[suffix_array - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each pattern `symbols[start : start + length]`.

        Uses backward search. Negative symbols represent values absent from the indexed sequence.
        """
        bounds = np.repeat([[0], [self.size]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            bounds[:, active] = self.preceding.rank(bounds[:, active], next_symbols) * (
                next_symbols > 0
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_idx = self.sampled.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.rank(rows[~is_sampled])
        return positions
