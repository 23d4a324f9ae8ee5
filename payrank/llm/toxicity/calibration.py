"""Convert passage scores into a calibrated probability that a document is toxic."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A passage is significant if its p-value, against clean text of the same length, is below this.
SIGNIFICANCE_LEVEL = 0.05

_NEWTON_STEPS = 50


class ExtremeValues(NamedTuple):
    """Gumbel distribution of the maximum passage score in clean text (Karlin and Altschul, 1990).

    Passages occur at `rate` per word, and their scores above `floor` are exponentially distributed
    with parameter `decay`.
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, n_passages: int, total_score: float, n_words: int, floor: float
    ) -> "ExtremeValues":
        """Fit on all passages in clean texts, with a pseudocount of one in case there are none."""
        smoothed_count = n_passages + 1
        excess = total_score - floor * n_passages + 1
        return cls(smoothed_count / (n_words + 1), smoothed_count / excess, floor)

    def surprise(self, score: float, n_words: int) -> float:
        """Return the surprisal (negative log p-value) of `score` in a clean text of `n_words`."""
        log_expected = math.log(self.rate * n_words) - self.decay * (score - self.floor)
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Sum the surprisals of significant passages, falling back to the maximum surprisal."""
        surprisals = [self.surprise(score, n_words) for score in scores]
        return sum(filter(is_significant, surprisals)) or max(surprisals, default=0.0)


def is_significant(surprise: float) -> bool:
    return surprise > -math.log(SIGNIFICANCE_LEVEL)


class Calibration(NamedTuple):
    """Platt scaling: logistic regression on the log of the evidence (Platt, 1999)."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, evidence: np.ndarray, is_toxic: np.ndarray) -> "Calibration":
        # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        n_toxic = is_toxic.sum()
        n_clean = (~is_toxic).sum()
        targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
        features = np.array([np.ones(len(evidence)), np.log1p(evidence)])
        weights, ridge = np.zeros(2), 1e-6 * np.eye(2)
        for _ in range(_NEWTON_STEPS):
            probs = cls(*weights).chance(evidence)
            gradient = features @ (probs - targets) + ridge @ weights
            hessian = features * probs * (1 - probs) @ features.T + ridge
            weights -= np.linalg.solve(hessian, gradient)
        # Cap the intercept so a text with no evidence scores at most 0.5, whatever the class balance.
        intercept, slope = weights.tolist()
        return cls(min(intercept, 0.0), slope)

    def chance(self, evidence: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(0, -self.intercept - self.slope * np.log1p(evidence))
        )
