"""K-modes and k-prototypes (Huang, 1998) for categorical and mixed features.

Category values are hash-encoded in the feature vector, so no vocabulary is needed regardless of
cardinality. Fitting alternates two steps until no mode changes: converge the means with the modes
fixed, then recompute the modes from per-cluster value counts in Spark.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.vectors import squared_distance_between
from payrank.operators.clustering.labelling import cap_sizes, predict_labels
from payrank.operators.clustering.lloyd import (
    CentroidModel,
    FitResult,
    FeatureSpace,
    choose_initial_centroids,
    build_coreset,
    run_until_converged,
)
from payrank.operators.features import CATEGORY_COLUMNS, FEATURES
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Sites

# Penalty added to the squared distance in point space for each mismatched category.
MISMATCH_COST = 0.05

# Centroid shifts this small change any cost within the unit cube by less than 0.001.
TOLERANCE = 0.00022


def _hash_category(value: str) -> Column:
    """Hash a category column, keeping only as many bits as a double represents exactly."""
    return F.shiftright(F.xxhash64(value), 10).cast("double")


class FeatureEncoding(NamedTuple):
    """Encodes a customer as its first `dimensions` numeric features, then its category codes."""

    dimensions: int
    mismatch_cost: float

    def vector(self) -> Column:
        numeric_cols = [F.col(FEATURES)[axis] for axis in range(self.dimensions)]
        return F.array(*numeric_cols, *map(_hash_category, CATEGORY_COLUMNS))

    def space(self) -> FeatureSpace:
        axes = tuple(range(self.dimensions + len(CATEGORY_COLUMNS)))
        return FeatureSpace(
            axes[: self.dimensions], axes[self.dimensions :], self.mismatch_cost
        )


CATEGORICAL_ENCODING = FeatureEncoding(dimensions=0, mismatch_cost=1.0)
MIXED_ENCODING = FeatureEncoding(len(POINT_COLUMNS), MISMATCH_COST)


def fit_prototypes(
    customers: DataFrame, encoding: FeatureEncoding, sizes: Iterable[int], seed: int
) -> list[FitResult]:
    """Fit one model per k, capping k at the number of distinct encoded vectors."""
    sites = Sites.of(
        customers.select(DOCUMENT_COLUMN, encoding.vector().alias(FEATURES))
    )
    if not sites.count:
        return []
    space = encoding.space()
    points, weights = build_coreset(sites, space, seed)
    sizes = cap_sizes(sizes, sites.count)
    active, fits = [
        choose_initial_centroids(space, points, weights, k, seed) for k in sizes
    ], {}
    while active:
        converged = run_until_converged(sites, active, TOLERANCE)
        fits |= {len(fit.centres): fit for fit in converged}
        mode_updates = zip(converged, _recompute_modes(sites, converged))
        active = [
            CentroidModel(space, updated)
            for fit, updated in mode_updates
            if (updated != fit.centres).any()
        ]
    return [fits[k] for k in sizes]


def _recompute_modes(sites: Sites, fits: Sequence[FitResult]) -> list[np.ndarray]:
    """Return each fit's centroids with recomputed modes. Ties keep the current mode."""
    axes = fits[0].model.space.categories
    centroids = [fit.centres.copy() for fit in fits]
    current_modes = [
        (fit_idx, cluster, axis, centroid[axis])
        for fit_idx, fit_centroids in enumerate(centroids)
        for cluster, centroid in enumerate(fit_centroids)
        for axis in axes
    ]
    keys = ["fit", "cluster", "axis"]
    schema = "fit int, cluster int, axis int, mode double"
    modes_df = F.broadcast(
        create_literal_table(sites.rows.sparkSession, current_modes, schema)
    )
    labels = F.posexplode(predict_labels([fit.model for fit in fits])).alias(
        "fit", "cluster"
    )
    exploded_df = sites.rows.select("*", labels).withColumn(
        "axis", F.explode(F.lit(list(axes)))
    )
    value = F.expr(f"{FEATURES}[axis] AS value")
    counts_df = exploded_df.groupBy(*keys, value).agg(F.sum("weight").alias("n"))
    new_modes_df = (
        counts_df.join(modes_df, keys)
        .groupBy(keys)
        .agg(F.expr("max((n, value = mode, value)).value"))
    )
    for fit_idx, cluster, axis, value in new_modes_df.collect():
        centroids[fit_idx][cluster, axis] = value
    return centroids


def _assign_prototypes(
    customers: DataFrame, encoding: FeatureEncoding, k: int, seed: int
) -> DataFrame:
    """Add each customer's `cluster`, its `centre` and `modes`, and the category `mismatches`."""
    fits = fit_prototypes(customers, encoding, [k], seed)
    num_numeric = encoding.dimensions
    centroids = [centroid.tolist() for fit in fits for centroid in fit.centres]
    values_df = customers.select(F.explode(F.array(*CATEGORY_COLUMNS)).alias("value"))
    is_mode = _hash_category("value").isin(
        [code for centroid in centroids for code in centroid[num_numeric:]]
    )
    value_by_code = dict(
        values_df.filter(is_mode)
        .select(_hash_category("value"), "value")
        .distinct()
        .collect()
    )
    prototype_rows = [
        (
            cluster,
            centroid[:num_numeric],
            [value_by_code[code] for code in centroid[num_numeric:]],
        )
        for cluster, centroid in enumerate(centroids, start=1)
    ]
    schema = "cluster int, centre array<double>, modes array<string>"
    prototypes_df = create_literal_table(customers.sparkSession, prototype_rows, schema)
    labels = predict_labels([fit.model for fit in fits], encoding.vector())
    mismatch_exprs = [
        f"int({name} <> modes[{i}])" for i, name in enumerate(CATEGORY_COLUMNS)
    ]
    return (
        customers.withColumn("cluster", F.get(labels, 0) + 1)
        .join(F.broadcast(prototypes_df), "cluster")
        .withColumn("mismatches", F.expr(" + ".join(mismatch_exprs)))
    )


def segment_by_modes(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-modes. `customers` must be materialized and have the category columns."""
    segmented_df = _assign_prototypes(customers, CATEGORICAL_ENCODING, k, seed)
    return segmented_df.select(DOCUMENT_COLUMN, "cluster", "modes", "mismatches")


def segment_by_prototypes(
    customers: DataFrame, k: int, seed: int, mismatch_cost: float = MISMATCH_COST
) -> DataFrame:
    """Run k-prototypes. `customers` must be materialized, with a vector and category columns."""
    encoding = MIXED_ENCODING._replace(mismatch_cost=mismatch_cost)
    sq_distance = squared_distance_between(FEATURES, "centre", encoding.dimensions)
    cost = sq_distance + F.col("mismatches") * mismatch_cost
    segmented_df = _assign_prototypes(customers, encoding, k, seed)
    return segmented_df.select(
        DOCUMENT_COLUMN, "cluster", "centre", "modes", cost.alias("cost")
    )
