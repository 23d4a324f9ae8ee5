"""Deterministic numpy sums that are bit-identical regardless of how rows are partitioned.

Each value is split into 22-bit limbs. These sum without rounding error for values near 1 and up
to about two billion rows.
"""

import numpy as np

NUM_LIMBS = 3
_LIMB_BASE = 2.0**22


def split_into_limbs(values: np.ndarray) -> np.ndarray:
    """Split each column of a matrix into `NUM_LIMBS` limb columns."""
    limbs = []
    for exponent in range(1, NUM_LIMBS + 1):
        limbs.append(np.rint(values * _LIMB_BASE**exponent) / _LIMB_BASE**exponent)
        values = values - limbs[-1]
    return np.asfortranarray(np.hstack(limbs))


def combine_limbs(limb_sums: np.ndarray) -> np.ndarray:
    """Combine per-limb sums into the sums of the original columns."""
    return sum(reversed(np.split(limb_sums, NUM_LIMBS, axis=-1)))


def grouped_sums(
    values: np.ndarray, weights: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Compute weighted column sums of `values` for group ids 0 to `num_groups` - 1."""
    return np.column_stack(
        [np.bincount(group_ids, column * weights, num_groups) for column in values.T]
    )
