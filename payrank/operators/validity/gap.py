"""The gap statistic (Tibshirani et al., 2001), to detect clustering and estimate the cluster count.

K-means is run on the portfolio and on reference sets sampled uniformly from its bounding box. One
point per customer and set is derived from a hash, and the points of all sets are concatenated into
one vector, so a single Spark pass updates the centroids for every set and cluster count.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_SEED, DOCUMENT_COLUMN
from payrank.functions.draws import seeded_hash, uniform
from payrank.functions.sums import combine_limbs, split_into_limbs
from payrank.operators.clustering.kmeans import fit_kmeans
from payrank.operators.clustering.lloyd import (
    FitResult,
    FeatureSpace,
    choose_initial_centroids,
    run_until_converged,
    sample_init_points,
)
from payrank.operators.features import FEATURES
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Batch, Sites
from payrank.workspace import run_concurrently

MAX_CLUSTERS = 10
REFERENCE_SETS = 10

# Uniform data has many equally good clusterings, so centroids converge slowly. They count as
# converged once they move less than this fraction of a typical point-to-centroid distance.
CONVERGENCE_SHARE = 0.04


class Gap(NamedTuple):
    """The observed and reference sums of squares for one k, with the gap and its standard error."""

    k: int
    within_ss: float
    reference_ss: list[float]
    gap: float
    gap_error: float

    @classmethod
    def of(cls, k: int, within_ss: float, reference_ss: np.ndarray) -> "Gap":
        log_reference_ss = np.log(reference_ss)
        gap = log_reference_ss.mean() - np.log(within_ss)
        standard_error = log_reference_ss.std() * math.sqrt(
            1 + 1 / len(log_reference_ss)
        )
        return cls(
            k,
            float(within_ss),
            reference_ss.tolist(),
            float(gap),
            float(standard_error),
        )


def measure_gaps(
    customers: DataFrame,
    max_clusters: int = MAX_CLUSTERS,
    reference_sets: int = REFERENCE_SETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a `Gap` row with `chosen_k` for each k up to `max_clusters` and below the distinct vector count.

    `chosen_k` is the smallest k with gap(k) >= gap(k + 1) - gap_error(k + 1), or else the largest k
    evaluated. A value of 1 means the portfolio is no more clustered than random data.
    """
    sites, gaps = Sites.of(customers.select(DOCUMENT_COLUMN, FEATURES)), []
    if cluster_counts := list(range(1, min(max_clusters, sites.count - 1) + 1)):
        observed_ss, reference_ss = run_concurrently(
            customers.sparkSession,
            lambda: _sums_of_squares(sites, fit_kmeans(sites, cluster_counts, seed)),
            lambda: _reference_sums_of_squares(
                customers,
                _bounding_box_sides(sites),
                cluster_counts,
                reference_sets,
                seed,
            ),
        )
        gaps = list(map(Gap.of, cluster_counts, observed_ss, reference_ss))
    eligible_ks = (
        current.k
        for current, following in pairwise(gaps)
        if current.gap >= following.gap - following.gap_error
    )
    chosen_k = next(eligible_ks, len(gaps))
    ddl = """k int, within_ss double, reference_ss array<double>, gap double, gap_error double,
        chosen_k int"""
    return create_literal_table(
        customers.sparkSession, [(*gap, chosen_k) for gap in gaps], ddl
    )


def _bounding_box_sides(sites: Sites) -> np.ndarray:
    feature_columns = [F.col(FEATURES)[axis] for axis in range(sites.dimensions)]
    return np.array(
        sites.rows.agg(
            *(F.max(column) - F.min(column) for column in feature_columns)
        ).first()
    )


def _reference_sums_of_squares(
    customers: DataFrame,
    side_lengths: np.ndarray,
    cluster_counts: Sequence[int],
    num_sets: int,
    seed: int,
) -> np.ndarray:
    """Return the k-means sum of squares for each cluster count (row) and reference set (column)."""
    scale, side_lengths = side_lengths.max(), side_lengths[side_lengths > 0]
    coordinates = [
        uniform(seeded_hash(seed, f"reference {i}", DOCUMENT_COLUMN), high=length)
        for i, length in enumerate(np.tile(side_lengths / scale, num_sets).tolist())
    ]
    sites = Sites.of(
        customers.select(DOCUMENT_COLUMN, F.array(*coordinates).alias(FEATURES))
    )
    spaces = [
        FeatureSpace(tuple(axes))
        for axes in np.arange(len(coordinates)).reshape(num_sets, -1).tolist()
    ]
    points = sample_init_points(sites, seed)
    initial_fits = [
        choose_initial_centroids(space, points, np.ones(len(points)), k, seed)
        for k in cluster_counts
        for space in spaces
    ]
    tolerance = CONVERGENCE_SHARE * math.sqrt(
        min(fit.cost(points).mean() for fit in initial_fits)
    )
    return scale**2 * _sums_of_squares(
        sites, run_until_converged(sites, initial_fits, tolerance)
    ).reshape(-1, num_sets)


def _sums_of_squares(sites: Sites, fits: Sequence[FitResult]) -> np.ndarray:
    """Return the within-cluster sum of squares over all customers for each fit.

    The first pass estimates each sum's magnitude; the second scales by it to sum without rounding errors.
    """

    def compute_squared_errors(batch: Batch) -> np.ndarray:
        columns = []
        for model, centroids in fits:
            numeric_axes = model.space.numbers
            residuals = (
                batch.points[:, numeric_axes]
                - centroids[:, numeric_axes][model.assign(batch.points)]
            )
            columns.append(np.square(residuals).sum(axis=1))
        return np.column_stack(columns)

    (approx_sums,) = sites.total(
        lambda batch: [batch.weights[None] @ compute_squared_errors(batch)], len(fits)
    )
    scales = np.exp2(np.frexp(approx_sums)[1])
    (limb_sums,) = sites.total(
        lambda batch: [
            batch.weights[None]
            @ split_into_limbs(compute_squared_errors(batch) / scales)
        ]
    )
    return (combine_limbs(limb_sums) * scales)[0]
