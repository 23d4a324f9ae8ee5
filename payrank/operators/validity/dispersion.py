"""Validity metrics computed exactly from each cluster's size, mean and sum of squares."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.geometry import squared_distances
from payrank.functions.vectors import squared_distance_to
from payrank.operators.features import FEATURES
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.small_tables import collect_bounded, create_literal_table


class _Moments(NamedTuple):
    cluster: int
    size: int
    mean: list[float]
    variance: float


def _compute_moments(assigned_df: DataFrame) -> list[_Moments]:
    """Return the size, centroid and mean squared distance to the centroid for each `cluster`."""
    feature_exprs = [f"{FEATURES}[{axis}]" for axis in range(len(POINT_COLUMNS))]
    grouped = assigned_df.filter("cluster IS NOT NULL").groupBy("cluster")
    moments_df = grouped.agg(
        F.count("*"),
        F.expr(f"array({', '.join(f'avg({feature})' for feature in feature_exprs)})"),
        F.expr(" + ".join(f"var_pop({feature})" for feature in feature_exprs)),
    )
    return sorted(_Moments(*row) for row in collect_bounded(moments_df, "clusters"))


def with_squared_silhouette(assigned_df: DataFrame) -> DataFrame:
    """Add each customer's `next_cluster` and silhouette `width` using squared Euclidean distance.

    The mean squared distance to a cluster's members is the squared distance to their centroid plus
    their variance, so no pairwise distances are needed.
    """
    moments = _compute_moments(assigned_df)
    if len(moments) < 2:
        return assigned_df.selectExpr(
            "*", "int(NULL) AS next_cluster", "double(NULL) AS width"
        )
    within_distances, between_distances = [], []
    for cluster, size, mean, variance in moments:
        is_member = F.expr(f"cluster = {cluster}")
        mean_squared_distance = squared_distance_to(FEATURES, mean) + variance
        within_distances.append(
            F.when(
                is_member, F.try_divide(mean_squared_distance * size, F.lit(size - 1))
            )
        )
        candidate = F.struct(
            mean_squared_distance.alias("between"), F.expr(f"{cluster} AS next_cluster")
        )
        between_distances.append(F.when(~is_member, candidate))
    distances_df = assigned_df.select(
        "*",
        F.coalesce(*within_distances).alias("within"),
        F.inline(F.array(F.least(*between_distances))),
    )
    width_expr = (
        "coalesce(try_divide(between - within, greatest(between, within)), 0D) AS width"
    )
    return distances_df.selectExpr(*assigned_df.columns, "next_cluster", width_expr)


def measure_dispersion(assigned_df: DataFrame) -> DataFrame:
    """Return one row with the sums of squares and the Calinski-Harabasz and Davies-Bouldin indices."""
    moments = _compute_moments(assigned_df)
    k = len(moments)
    n = sum(cluster.size for cluster in moments)
    within_ss = sum(cluster.size * cluster.variance for cluster in moments)
    between_ss = 0.0
    variance_ratio = None
    davies_bouldin = None
    if k >= 2:
        sizes = np.array([cluster.size for cluster in moments])
        centroids = np.array([cluster.mean for cluster in moments])
        between_ss = sizes @ np.square(centroids - sizes @ centroids / n).sum(axis=1)
        variance_ratio = (
            (between_ss / (k - 1)) / (within_ss / (n - k)) if within_ss else None
        )
        davies_bouldin = _davies_bouldin(
            centroids, _compute_spreads(assigned_df, moments)
        )
    ddl = """k int, n bigint, within_ss double, between_ss double,
        variance_ratio double, davies_bouldin double"""
    row = (k, n, within_ss, between_ss, variance_ratio, davies_bouldin)
    return create_literal_table(assigned_df.sparkSession, [row], ddl)


def _compute_spreads(assigned_df: DataFrame, moments: list[_Moments]) -> np.ndarray:
    """Return the mean distance of each cluster's members to its centroid."""
    distances = [
        F.when(
            F.col("cluster") == stats.cluster,
            F.sqrt(squared_distance_to(FEATURES, stats.mean)),
        )
        for stats in moments
    ]
    return np.array(assigned_df.agg(*map(F.avg, distances)).first())


def _davies_bouldin(centroids: np.ndarray, spreads: np.ndarray) -> float | None:
    distances = np.sqrt(squared_distances(centroids, centroids))
    np.fill_diagonal(distances, np.inf)
    return (
        (np.add.outer(spreads, spreads) / distances).max(axis=1).mean()
        if distances.all()
        else None
    )
