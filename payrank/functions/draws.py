"""Deterministic random sampling based on a hash of a seed and a row key.

Unlike `rand()`, results are unaffected by row order, partitioning and task retries.
"""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *keys)


def uniform(hash_col: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Map a 64-bit hash to a uniformly distributed value in [`low`, `high`)."""
    return F.shiftrightunsigned(hash_col, 11) * ((high - low) / 2.0**53) + low


def weighted_choice(hash_col: Column, weights: Mapping[str, float]) -> Column:
    """Map a 64-bit hash to a label, with probability proportional to the label's weight."""
    sample = uniform(hash_col, high=sum(weights.values()))
    *labels, last_label = weights
    upper_bounds = accumulate(weights.values())
    branches = [
        F.when(sample < bound, label) for label, bound in zip(labels, upper_bounds)
    ]
    return F.coalesce(*branches, F.lit(last_label))


def generate_uniform_series(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Generate an independent uniform value in (0, 1) for each seed (row) and step (column).

    Uses the SplitMix64 generator (Steele et al., 2014), for tasks that need many draws per row.
    """
    state = (
        seeds.astype(np.uint64)[:, None]
        + (steps.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return (((state ^ (state >> 31)) >> 12) + 0.5) / 2.0**52
