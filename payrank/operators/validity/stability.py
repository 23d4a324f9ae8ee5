"""Cluster stability (Datta and Datta, 2003): sensitivity to removing any single indicator."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from payrank.operators.clustering.kmeans import (
    POINT_SPACE,
    WARM_START_ITERATIONS,
    fit_kmeans_from_profiles,
)
from payrank.operators.clustering.lloyd import FeatureSpace
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.profiles import Profile
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Batch, Sites


def measure_stability(
    customers: DataFrame,
    profiles: Sequence[Profile],
    iterations: int = WARM_START_ITERATIONS,
) -> DataFrame:
    """Return the reassigned customer count and average proportion of non-overlap per removed feature.

    The full model and the five leave-one-feature-out models are fitted in the same passes.
    """
    sites = Sites.of(customers)
    axes = POINT_SPACE.numbers
    reduced_spaces = [
        FeatureSpace(axes[:removed_axis] + axes[removed_axis + 1 :])
        for removed_axis in axes
    ]
    full_model, *reduced_models = fit_kmeans_from_profiles(
        sites, profiles, [POINT_SPACE, *reduced_spaces], iterations
    )
    k = len(profiles)

    def build_contingency_tables(batch: Batch) -> list[np.ndarray]:
        row_offsets = full_model.assign(batch.points) * k
        cell_indices = (
            row_offsets + model.assign(batch.points) for model in reduced_models
        )
        return [
            np.bincount(indices, batch.weights, k**2).reshape(k, k)
            for indices in cell_indices
        ]

    if sites.count and profiles:
        changes = [
            _measure_membership_change(table)
            for table in sites.total(build_contingency_tables)
        ]
    else:
        changes = [(0, None)] * len(axes)
    rows = [(feature, *change) for feature, change in zip(POINT_COLUMNS, changes)]
    ddl = "removed_feature string, moved_customers bigint, non_overlap double"
    return create_literal_table(customers.sparkSession, rows, ddl)


def _measure_membership_change(table: np.ndarray) -> tuple[int, float]:
    """Return the reassigned customer count and non-overlap from a contingency table.

    Rows are the full model's clusters and columns are the reduced model's.
    """
    row_proportions = table / np.maximum(table.sum(axis=1, keepdims=True), 1)
    return (
        int(table.sum() - table.trace()),
        1 - (table * row_proportions).sum() / table.sum(),
    )
