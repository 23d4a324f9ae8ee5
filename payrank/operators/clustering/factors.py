"""Principal component analysis (PCA) of points and multiple correspondence analysis (MCA) of categories.

Spark aggregates all customers into a symmetric matrix whose eigenvectors are the axes. The PCA
matrix is tiny. The MCA matrix grows with the number of categories, so it stays a sparse DataFrame.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.vectors import projection
from payrank.operators.clustering.eigenvectors import compute_top_eigenvectors
from payrank.operators.features import CATEGORY_COLUMNS, FEATURES
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.small_tables import create_literal_table
from payrank.workspace import materialize, materialize_with_metrics, stored

# Number of leading axes that customers are projected onto.
EMBEDDING_DIMENSIONS = 2

# Smaller differences between eigenvalues or magnitudes are treated as floating-point noise.
EPSILON = 1e-9

# Category coordinates are rounded so that they do not depend on Spark's summation order.
DECIMALS = 10


def _compute_sorted_eigenpairs(
    upper_triangle: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order, and their unit eigenvectors as rows."""
    eigenvalues, eigenvectors = np.linalg.eigh(upper_triangle, UPLO="U")
    return np.maximum(eigenvalues[::-1], 0), eigenvectors.T[::-1]


def _normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip signs so that the first largest-magnitude entry of each row is positive."""
    magnitudes = np.abs(axes)
    max_indices = (magnitudes > magnitudes.max(axis=1, keepdims=True) - EPSILON).argmax(
        axis=1
    )
    return axes * np.sign(axes[np.arange(len(axes)), max_indices])[:, None] + 0.0


class PrincipalComponents(NamedTuple):
    """The mean vector and each component's variance and loadings. Constant data has no components."""

    mean: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def of(cls, customers: DataFrame) -> "PrincipalComponents":
        num_features = len(POINT_COLUMNS)
        mean_exprs = [f"avg({FEATURES}[{axis}])" for axis in range(num_features)]
        upper_indices = np.triu_indices(num_features)
        covariance_exprs = [
            f"covar_samp({FEATURES}[{i}], {FEATURES}[{j}])"
            for i, j in zip(*upper_indices)
        ]
        stats = customers.selectExpr(*mean_exprs, *covariance_exprs).first()
        moments = np.array([value or 0.0 for value in stats])
        covariance = np.zeros((num_features, num_features))
        covariance[upper_indices] = moments[num_features:]
        variances, loadings = _compute_sorted_eigenpairs(covariance)
        num_components = num_features if covariance.any() else 0
        return cls(
            moments[:num_features],
            variances[:num_components],
            _normalize_signs(loadings)[:num_components],
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature."""
        variance_shares = self.variances / self.variances.sum()
        rows = [
            (i + 1, feature, loading, self.variances[i], variance_shares[i])
            for i, loadings in enumerate(self.loadings)
            for feature, loading in zip(POINT_COLUMNS, loadings)
        ]
        ddl = """component int, feature string, loading double,
            variance double, variance_share double"""
        return create_literal_table(spark, rows, ddl)

    def coordinates(self) -> list[Column]:
        """Return columns projecting a customer onto the leading components, or zeros if there are none."""
        projections = [
            projection(FEATURES, self.mean, axis)
            for axis in self.loadings[:EMBEDDING_DIMENSIONS]
        ]
        return projections or [F.lit(0.0)] * EMBEDDING_DIMENSIONS


class Correspondence(NamedTuple):
    """A fitted MCA model: the leading dimensions' inertias and each category's `position`."""

    inertias: list[float]
    categories: DataFrame

    @classmethod
    def of(cls, customers: DataFrame) -> "Correspondence":
        num_attributes = len(CATEGORY_COLUMNS)
        burt_table, metrics = materialize_with_metrics(
            _count_cooccurrences(customers), total=F.sum("customers")
        )
        counts = burt_table.filter("key = other").select("key", "customers")
        if not metrics["total"]:
            return cls(
                [], counts.withColumn("position", F.array().cast("array<double>"))
            )

        with_marginals = burt_table.join(counts.toDF("key", "one"), "key")
        with_marginals = with_marginals.join(counts.toDF("other", "two"), "other")
        normalized_value = (
            f"customers / sqrt(one) / sqrt(two) / {num_attributes} AS value"
        )
        sqrt_mass = F.sqrt(F.col("customers") * num_attributes / metrics["total"])
        inertias, eigenvectors = compute_top_eigenvectors(
            materialize(with_marginals.selectExpr("key", "other", normalized_value)),
            counts.withColumn("known", sqrt_mass),
            EMBEDDING_DIMENSIONS,
        )
        inertias = inertias[inertias > EPSILON].tolist()
        categories = eigenvectors.join(counts, "key")
        coords = [
            F.col("vector")[i] * inertia**0.5 / sqrt_mass
            for i, inertia in enumerate(inertias)
        ]
        largest_coords = (
            F.min_by(coord, F.struct(-F.round(F.abs(coord), 9), "key"))
            for coord in coords
        )
        signs = np.sign(categories.agg(F.array(*largest_coords)).first()[0]).tolist()
        signed_coords = (
            F.round(coord * sign, DECIMALS) for coord, sign in zip(coords, signs)
        )
        position = F.array(*signed_coords).cast("array<double>").alias("position")
        inertias = [round(inertia, DECIMALS + 3) for inertia in inertias]
        return cls(inertias, categories.select("key", "customers", position))

    def table(self) -> DataFrame:
        """Return one row per category and dimension, with the category's principal coordinate."""
        exploded = self.categories.selectExpr(
            "*", "posexplode(position) AS (at, coordinate)"
        )
        return exploded.select(
            F.expr("split(key, '=', 2)[0] AS attribute"),
            F.expr("split(key, '=', 2)[1] AS category"),
            F.expr("at + 1 AS dimension"),
            "customers",
            "coordinate",
            F.get(F.lit(self.inertias).cast("array<double>"), "at").alias("inertia"),
        )

    def place(self, customers: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Return each customer's principal coordinates in `output_cols`, with 0 for missing dimensions.

        A category not seen during fitting maps to the origin, which is the mean of its attribute.
        """
        positions = stored(self.categories.select("key", "position"))
        for name in CATEGORY_COLUMNS:
            joined = customers.withColumn("key", _category_key(name)).join(
                positions, "key", "left"
            )
            customers = joined.drop("key", name).withColumnRenamed("position", name)
        coords = dict.fromkeys(output_cols, F.lit(0.0))
        for i, inertia in enumerate(self.inertias):
            total = sum(
                F.coalesce(F.col(name)[i], F.lit(0.0)) for name in CATEGORY_COLUMNS
            )
            coords[output_cols[i]] = total / len(CATEGORY_COLUMNS) / inertia**0.5
        return materialize(
            customers.withColumns(coords).select(DOCUMENT_COLUMN, *output_cols)
        )


def _category_key(attribute: str) -> Column:
    return F.concat(F.lit(f"{attribute}="), attribute)


def _count_cooccurrences(customers: DataFrame) -> DataFrame:
    """Return the non-zero entries of the Burt table: the number of `customers` per category pair."""
    combinations = customers.groupBy(CATEGORY_COLUMNS).count()
    exploded_keys = F.explode(F.array(*map(_category_key, CATEGORY_COLUMNS)))
    pairs = combinations.withColumn("key", exploded_keys).withColumn(
        "other", exploded_keys
    )
    return pairs.groupBy("key", "other").agg(F.sum("count").alias("customers"))
