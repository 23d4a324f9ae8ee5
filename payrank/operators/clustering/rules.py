"""Assignment rules: the fitted state a segmentation needs to label unseen customers.

A rule holds a few numeric parameters, plus a `table` if its state grows with the portfolio. Its
`label` method adds the 0-based `LABEL` column. A customer with the same features as at fit time
gets the same label as at fit time.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.clustering.factors import (
    EMBEDDING_DIMENSIONS,
    Correspondence,
    PrincipalComponents,
)
from payrank.operators.clustering.labelling import predict_labels
from payrank.operators.clustering.lloyd import CentroidModel, FeatureSpace
from payrank.operators.clustering.prototypes import FeatureEncoding
from payrank.operators.features import CATEGORY_COLUMNS, FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.spatial.strangers import FOREIGN_NEIGHBOUR, find_nearest_targets
from payrank.workspace import materialize, stored

LABEL = "fitted_label"

_EMBEDDING_SPACE = FeatureSpace(tuple(range(EMBEDDING_DIMENSIONS)))


class PrototypeRule(NamedTuple):
    """Assigns the lowest-cost prototype. An unseen category value mismatches every mode."""

    dimensions: int
    mismatch_cost: float
    centres: list[list[float]]

    def label(self, customers: DataFrame) -> DataFrame:
        encoding = FeatureEncoding(self.dimensions, self.mismatch_cost)
        return _assign_nearest_centroid(
            customers, encoding.vector(), encoding.space(), self.centres
        )


class ComponentRule(NamedTuple):
    """Assigns the nearest centroid in the fitted PCA embedding."""

    mean: list[float]
    variances: list[float]
    loadings: list[list[float]]
    centres: list[list[float]]

    def label(self, customers: DataFrame) -> DataFrame:
        components = PrincipalComponents(
            *map(np.array, (self.mean, self.variances, self.loadings))
        )
        embedding = F.array(*components.coordinates())
        return _assign_nearest_centroid(
            customers, embedding, _EMBEDDING_SPACE, self.centres
        )


class CorrespondenceRule(NamedTuple):
    """Assigns the nearest centroid in the MCA embedding defined by the fitted category `table`."""

    inertias: list[float]
    table: DataFrame
    centres: list[list[float]]

    def label(self, customers: DataFrame) -> DataFrame:
        customers = materialize(customers)
        axes = [f"dim{i}" for i in range(EMBEDDING_DIMENSIONS)]
        categories_df = customers.select(DOCUMENT_COLUMN, *CATEGORY_COLUMNS)
        embedding_df = Correspondence(self.inertias, self.table).place(
            categories_df, axes
        )
        labelled_df = _assign_nearest_centroid(
            embedding_df, F.array(*axes), _EMBEDDING_SPACE, self.centres
        )
        return customers.join(labelled_df.drop(*axes), DOCUMENT_COLUMN)


class DensityRule(NamedTuple):
    """Assigns the cluster of the nearest fitted core point within `radius`, or the noise label.

    `table` has one row per distinct fitted vector, with a document, its `role` and its label. If
    the fit had no noise, customers with no core point within `radius` get a null label.
    """

    radius: float
    table: DataFrame

    def label(self, customers: DataFrame) -> DataFrame:
        customers = materialize(customers)
        fitted_df = self.table
        unseen_df = find_unseen_vectors(customers, fitted_df)
        cores_df = fitted_df.filter("role = 'core'")
        within_radius_df = find_nearest_targets(unseen_df, cores_df).filter(
            F.col("distance") <= self.radius
        )
        core_labels_df = cores_df.selectExpr(
            f"{DOCUMENT_COLUMN} AS {FOREIGN_NEIGHBOUR}", LABEL
        )
        borders_df = unseen_df.join(within_radius_df, DOCUMENT_COLUMN).join(
            core_labels_df, FOREIGN_NEIGHBOUR
        )
        lookup_df = fitted_df.select(FEATURES, LABEL).union(
            borders_df.select(FEATURES, LABEL)
        )
        noise_label = fitted_df.filter("role = 'noise'").agg(F.max(LABEL)).first()[0]
        labelled_df = join_lookup(customers, lookup_df, FEATURES)
        return labelled_df.withColumn(LABEL, F.coalesce(LABEL, F.lit(noise_label)))


AssignmentRule = PrototypeRule | ComponentRule | CorrespondenceRule | DensityRule

RULES_BY_METHOD: dict[str, type[AssignmentRule]] = {
    "kmodes": PrototypeRule,
    "kprototypes": PrototypeRule,
    "pca": ComponentRule,
    "mca": CorrespondenceRule,
    "dbscan": DensityRule,
}


def find_unseen_vectors(customers: DataFrame, fitted_df: DataFrame) -> DataFrame:
    """Return a stored table of distinct vectors not in `fitted_df`, each with its min document."""
    distinct_df = customers.groupBy(FEATURES).agg(
        F.min(DOCUMENT_COLUMN).alias(DOCUMENT_COLUMN)
    )
    return stored(distinct_df.join(fitted_df, FEATURES, "left_anti"))


def _assign_nearest_centroid(
    customers: DataFrame,
    features_col: Column,
    space: FeatureSpace,
    centroids: list[list[float]],
) -> DataFrame:
    return customers.withColumn(
        LABEL,
        predict_labels([CentroidModel(space, np.array(centroids))], features_col)[0],
    )
