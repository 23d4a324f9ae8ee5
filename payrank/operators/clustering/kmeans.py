"""K-means, fitted from scratch for several values of k or warm-started from stored profiles."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.sums import combine_limbs, grouped_sums, split_into_limbs
from payrank.functions.vectors import squared_distance_between
from payrank.operators.clustering.labelling import (
    cap_sizes,
    filter_feasible_sizes,
    predict_labels,
    assign_clusters_per_size,
)
from payrank.operators.clustering.lloyd import (
    CentroidModel,
    FitResult,
    FeatureSpace,
    choose_initial_centroids,
    run_lloyd,
    run_until_converged,
)
from payrank.operators.features import FEATURES
from payrank.operators.indicators import POINT_COLUMNS
from payrank.operators.profiles import (
    Profile,
    profile_id,
    build_cluster_profiles,
    rank_clusters_by_score,
)
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import Batch, Sites
from payrank.operators.spatial.sketch import Sketch, build_portfolio_sketch

# At convergence, no customer is closer to another cluster's mean than to its own by more than this.
TOLERANCE = 0.00099

WARM_START_ITERATIONS = 50

POINT_SPACE = FeatureSpace(numbers=tuple(range(len(POINT_COLUMNS))))


def fit_kmeans(
    sites: Sites, sizes: Sequence[int], seed: int, sketch: Sketch | None = None
) -> list[FitResult]:
    """Fit one model per feasible k: initialize on the sketch, then converge on all sites."""
    if not sizes:
        return []
    sketch = sketch or build_portfolio_sketch(sites, seed)
    space = FeatureSpace(numbers=tuple(range(sketch.centroids.shape[1])))
    initial_models = [
        choose_initial_centroids(space, sketch.centroids, sketch.weights, k, seed)
        for k in sizes
    ]
    return run_until_converged(sites, initial_models, TOLERANCE)


def segment_by_kmeans(
    customers: DataFrame, sizes: Iterable[int], seed: int
) -> DataFrame:
    """Return the `cluster` and the `distance` to its mean for each customer and `k`."""
    sites = Sites.of(customers)
    sizes = filter_feasible_sizes(sizes, sites.count)
    fits = fit_kmeans(sites, sizes, seed)
    centroid_rows = [
        (k, cluster, centroid.tolist())
        for k, fit in zip(sizes, fits)
        for cluster, centroid in enumerate(fit.centres, start=1)
    ]
    centroids_df = create_literal_table(
        customers.sparkSession, centroid_rows, "k int, cluster int, mean array<double>"
    )
    distance = F.sqrt(squared_distance_between(FEATURES, "mean", sites.dimensions))
    return (
        assign_clusters_per_size(customers, [fit.model for fit in fits], sizes)
        .join(F.broadcast(centroids_df), ["k", "cluster"])
        .select(DOCUMENT_COLUMN, "k", "cluster", distance.alias("distance"))
    )


def segment_embedding(
    embedding_df: DataFrame, axes: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Run k-means on the embedding `axes` and return each customer's coordinates and `cluster`."""
    features_df = embedding_df.select(
        DOCUMENT_COLUMN, *axes, F.array(*axes).alias(FEATURES)
    )
    sites = Sites.of(features_df)
    fits = fit_kmeans(sites, cap_sizes([k], sites.count), seed)
    labels = predict_labels([fit.model for fit in fits])
    return features_df.select(
        DOCUMENT_COLUMN, *axes, (F.get(labels, 0) + 1).alias("cluster")
    )


def propose_profiles(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Build profiles from k-means centroids, best first. Customers need a vector and a score."""
    sites = Sites.of(customers)
    sizes = cap_sizes([k], sites.count)
    models = [fit.model for fit in fit_kmeans(sites, sizes, seed)]
    return build_cluster_profiles(
        rank_clusters_by_score(assign_clusters_per_size(customers, models, sizes))
    )


def fit_kmeans_from_profiles(
    sites: Sites,
    profiles: Sequence[Profile],
    spaces: Sequence[FeatureSpace],
    max_iterations: int,
) -> list[CentroidModel]:
    """Warm-start k-means from the profile targets in each space. Cluster n maps to profile n."""
    targets = np.array([profile.target for profile in profiles]).reshape(
        -1, len(POINT_COLUMNS)
    )
    return run_lloyd(
        sites, [CentroidModel(space, targets) for space in spaces], max_iterations
    )


def refitted_profile_id(customers: DataFrame, profiles: Sequence[Profile]) -> Column:
    """Return each customer's profile id after `refit_profiles`, or null without profiles."""
    sites = Sites.of(customers)
    models = fit_kmeans_from_profiles(
        sites, profiles, [POINT_SPACE], WARM_START_ITERATIONS
    )
    return profile_id(profiles, F.get(predict_labels(models if profiles else []), 0))


def refit_profiles(
    customers: DataFrame,
    profiles: Sequence[Profile],
    max_iterations: int = WARM_START_ITERATIONS,
) -> DataFrame:
    """Return each profile's refitted `centre`, customer count and within-cluster sum of squares."""
    sites = Sites.of(customers)
    (model,) = fit_kmeans_from_profiles(sites, profiles, [POINT_SPACE], max_iterations)

    def compute_partial_sums(batch: Batch) -> list[np.ndarray]:
        values = np.column_stack([np.ones(len(batch.points)), model.cost(batch.points)])
        labels = model.assign(batch.points)
        return [
            grouped_sums(
                split_into_limbs(values), batch.weights, labels, len(model.positions)
            )
        ]

    totals = np.zeros((len(profiles), 2))
    if sites.count and profiles:
        totals = combine_limbs(sites.total(compute_partial_sums)[0])
    rows = [
        (profile.id_perfil, centroid.tolist(), int(customer_count), float(within_ss))
        for profile, centroid, (customer_count, within_ss) in zip(
            profiles, model.positions, totals
        )
    ]
    schema = (
        "id_perfil bigint, centre array<double>, customers bigint, within_ss double"
    )
    return create_literal_table(customers.sparkSession, rows, schema)
