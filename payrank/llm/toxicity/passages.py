"""Score words against a lexicon and find the maximal scoring passages of a text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrank.llm.words import hash_words

# Prefix length used as a word's stem. Stems are the fallback for word forms unseen in training.
STEM_CHARS = 5


class Passage(NamedTuple):
    """A span of words from `first` to `last` (inclusive) and the sum of their scores."""

    first: int
    last: int
    score: float


def hash_words_and_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words and their stems. A stem's hash never collides with the identical word's."""
    return hash_words(words), ~hash_words(pc.utf8_slice_codeunits(words, 0, STEM_CHARS))


class Lexicon(NamedTuple):
    """Sorted `terms` and their `log_odds`, with `other` as the negative default for the rest."""

    terms: np.ndarray
    log_odds: np.ndarray
    other: float

    def scores(self, words: pa.DictionaryArray) -> np.ndarray:
        """Look up each word's log-odds, falling back to its stem and then to the default."""
        scores = np.full(len(words.dictionary), self.other)
        for terms in reversed(hash_words_and_stems(words.dictionary)):
            in_lexicon = pc.is_in(terms, pa.array(self.terms)).to_numpy(
                zero_copy_only=False
            )
            scores[in_lexicon] = self.log_odds[
                np.searchsorted(self.terms, terms[in_lexicon])
            ]
        return scores[words.indices.to_numpy()]

    def passages(
        self, words: pa.DictionaryArray, word_counts: np.ndarray
    ) -> Iterator[list[Passage]]:
        """Return the maximal passages of each text."""
        return map(
            maximal_passages, np.split(self.scores(words), np.cumsum(word_counts)[:-1])
        )


class _CandidatePassage(NamedTuple):
    """A passage with the prefix sums before (`low`) and after (`high`) it.

    `lower` is the index of the nearest preceding candidate with a smaller `low`.
    """

    first: int
    last: int
    low: float
    high: float
    lower: int


def maximal_passages(scores: np.ndarray) -> list[Passage]:
    """Find all maximal scoring subsequences in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring passage and, recursively, those to its left and right.
    """
    (positive_indices,) = (scores > 0).nonzero()
    if not len(positive_indices):
        return []
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    lows = prefix_sums[positive_indices].tolist()
    highs = prefix_sums[positive_indices + 1].tolist()
    candidates: list[_CandidatePassage] = []
    for last, low, high in zip(positive_indices.tolist(), lows, highs):
        first, prev_index = last, len(candidates) - 1
        while prev_index >= 0 and not (
            candidates[prev_index].low < low and candidates[prev_index].high >= high
        ):
            previous = candidates[prev_index]
            if previous.low < low:
                first, low = previous.first, previous.low
                del candidates[prev_index:]
            prev_index = previous.lower
        candidates.append(_CandidatePassage(first, last, low, high, prev_index))
    return [
        Passage(candidate.first, candidate.last, candidate.high - candidate.low)
        for candidate in candidates
    ]
