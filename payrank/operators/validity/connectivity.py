"""Connectivity (Handl and Knowles, 2005): how often nearest neighbours are in another cluster."""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from payrank.functions.geometry import to_matrix
from payrank.operators.spatial.neighbours import (
    select_representatives,
    summarize_cross_region_neighbours,
    with_tie_groups,
)
from payrank.operators.spatial.sites import LABELS, ClusterKey

NEIGHBOURS = 10

# Penalties are stored as integer numerators over a common denominator, so their sum is exact.
_DENOMINATOR = math.lcm(*range(1, NEIGHBOURS + 1))

_PENALTY_COLUMNS = ("segmentation", "label", "customers", "penalty")


class Connectivity(NamedTuple):
    """The number of cluster members with a neighbour in another cluster, and their total penalty."""

    boundary_customers: int = 0
    penalty: Fraction = Fraction(0)


def measure_connectivity(labelled: DataFrame) -> dict[ClusterKey, Connectivity]:
    """Return the exact connectivity per cluster, omitting zeros. Assumes a small number of clusters."""
    totals_df = (
        _compute_penalties(labelled)
        .groupBy("segmentation", "label")
        .sum("customers", "penalty")
    )
    return {
        (segmentation, label): Connectivity(customers, Fraction(penalty, _DENOMINATOR))
        for segmentation, label, customers, penalty in totals_df.collect()
    }


def total_connectivity(labelled: DataFrame) -> dict[int, float]:
    """Return the exact connectivity per segmentation, omitting zeros. Scales to any cluster count."""
    totals_df = _compute_penalties(labelled).groupBy("segmentation").sum("penalty")
    return {
        segmentation: penalty / _DENOMINATOR
        for segmentation, penalty in totals_df.collect()
    }


def _compute_penalties(labelled: DataFrame) -> DataFrame:
    """Compute partial penalties per region and cluster, with one neighbour search for all segmentations."""
    rows, row_count = select_representatives(
        with_tie_groups(labelled, NEIGHBOURS), NEIGHBOURS, LABELS
    )
    ddl = ", ".join(f"{name} bigint" for name in _PENALTY_COLUMNS)
    return summarize_cross_region_neighbours(
        rows, row_count, NEIGHBOURS, _sum_penalties, ddl
    )


def _sum_penalties(
    residents: pa.Table, rows: np.ndarray, ranks: np.ndarray, differs: np.ndarray
) -> pa.Table:
    """Sum penalties per cluster. The j-th nearest neighbour adds 1/j if it is in another cluster."""
    labels = to_matrix(residents[LABELS])
    weights = residents["weight"].to_numpy()
    pair_penalties = _DENOMINATOR // ranks
    partial_sums = []
    for segmentation, (row_labels, is_cross_cluster) in enumerate(
        zip(labels.T, differs.T)
    ):
        (pair_indices,) = np.nonzero(is_cross_cluster)
        row_penalties = np.bincount(
            rows[pair_indices], pair_penalties[pair_indices], len(row_labels)
        )
        (boundary_rows,) = np.nonzero(row_penalties)
        clusters, cluster_indices = np.unique(
            row_labels[boundary_rows], return_inverse=True
        )
        totals = [
            np.bincount(cluster_indices, values[boundary_rows])
            for values in (weights, weights * row_penalties)
        ]
        partial_sums.append([np.full(len(clusters), segmentation), clusters, *totals])
    return pa.table(
        dict(zip(_PENALTY_COLUMNS, np.hstack(partial_sums).astype(np.int64)))
    )
