"""Estimate the log-odds of words and stems from their counts, using Dirichlet priors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from payrank.llm.toxicity.passages import Lexicon

# Strength of the Dirichlet prior for a word or stem, as a pseudocount of documents.
PRIOR_WEIGHT = 1.0

# Minimum log-odds for a word or stem to get its own score. All other words share a default.
MIN_LOG_ODDS = 2.5

Numbers = float | np.ndarray | Column


class ClassCounts(NamedTuple):
    """Occurrence counts in clean and toxic examples."""

    clean: Numbers
    toxic: Numbers

    @property
    def toxic_share(self) -> Numbers:
        return self.toxic / (self.clean + self.toxic)

    def expected_share(self, prior: Numbers) -> Numbers:
        """Return the posterior mean of the toxic rate, given the prior mean."""
        return (self.toxic + PRIOR_WEIGHT * prior) / (
            self.clean + self.toxic + PRIOR_WEIGHT
        )

    def likelihood_ratio(self, base_rate: float) -> np.ndarray:
        """Return the log-likelihood ratio of the observed toxic rate against `base_rate`."""
        total = np.maximum(self.clean + self.toxic, 1)
        return sum(
            count * np.log(np.maximum(count, 1) / total / expected)
            for count, expected in zip(self, (1 - base_rate, base_rate))
        )


class LeaningWords(NamedTuple):
    """Lexicon candidates: `words` that skew toxic or whose `stems` do, with totals in `of_all`."""

    words: np.ndarray
    stems: np.ndarray
    of_words: ClassCounts
    of_stems: ClassCounts
    of_all: ClassCounts

    @classmethod
    def of(cls, table: pa.Table, totals: ClassCounts) -> "LeaningWords":
        columns = "word", "stem", "clean", "toxic", "stem_clean", "stem_toxic"
        words, stems, *counts = (table[name].to_numpy() for name in columns)
        return cls(
            words, stems, ClassCounts(*counts[:2]), ClassCounts(*counts[2:]), totals
        )

    def lexicon(self, min_ratio: float) -> Lexicon:
        """Build a lexicon of the words and stems whose log-likelihood ratio reaches `min_ratio`.

        A stem's prior is the overall toxic rate; a word's prior is its stem's rate if the stem is
        toxic. A non-toxic word with a toxic stem is listed with the default score, so that it does
        not fall back to the stem's score.
        """
        base_rate = self.of_all.toxic_share
        stem_rates = self.of_stems.expected_share(base_rate)
        stem_log_odds = self._log_odds(stem_rates)
        is_significant = self.of_stems.likelihood_ratio(base_rate) >= min_ratio
        is_toxic_stem = is_significant & (stem_log_odds >= MIN_LOG_ODDS)

        priors = np.where(is_toxic_stem, stem_rates, base_rate)
        word_log_odds = self._log_odds(self.of_words.expected_share(priors))
        is_significant = self.of_words.likelihood_ratio(base_rate) >= min_ratio
        is_toxic_word = (is_significant | is_toxic_stem) & (
            word_log_odds >= MIN_LOG_ODDS
        )

        clean_remainder, toxic_remainder = (
            1 - counts[is_toxic_word].sum() / total
            for counts, total in zip(self.of_words, self.of_all)
        )
        default_log_odds = float(min(np.log(toxic_remainder / clean_remainder), -1e-3))
        in_lexicon = np.concatenate([is_toxic_word | is_toxic_stem, is_toxic_stem])
        log_odds = np.concatenate(
            [np.where(is_toxic_word, word_log_odds, default_log_odds), stem_log_odds]
        )[in_lexicon]
        terms = np.concatenate([self.words, self.stems])[in_lexicon]
        terms, first_indices = np.unique(terms, return_index=True)
        return Lexicon(terms, log_odds[first_indices], default_log_odds)

    def _log_odds(self, toxic_rate: np.ndarray) -> np.ndarray:
        return np.log(
            toxic_rate / (1 - toxic_rate) * self.of_all.clean / self.of_all.toxic
        )
