"""Feature preparation and customer segmentation for each clustering method."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import CANDIDATE_CLUSTER_COUNTS, DEFAULT_RUN_DATE, DEFAULT_SEED
from payrank.operators.clustering.average_linkage import Dendrogram
from payrank.operators.clustering.dbscan import (
    MIN_NEIGHBOURS,
    RADIUS,
    segment_by_density,
)
from payrank.operators.clustering.density_tree import (
    DensityTree,
    find_most_stable_radius,
)
from payrank.operators.clustering.factors import Correspondence, PrincipalComponents
from payrank.operators.clustering.hierarchy import segment_by_tree
from payrank.operators.clustering.kmeans import (
    propose_profiles,
    refit_profiles,
    segment_by_kmeans,
    segment_embedding,
)
from payrank.operators.clustering.medoids import segment_by_medoids
from payrank.operators.clustering.prototypes import (
    MISMATCH_COST,
    segment_by_modes,
    segment_by_prototypes,
)
from payrank.operators.clustering.stable_clusters import (
    DEFAULT_MIN_CLUSTER_SHARE,
    extract_stable_clusters,
)
from payrank.operators.features import require_unique_key, with_features
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.neighbours import find_nearest_customers
from payrank.plans import inputs
from payrank.sources.tables import publish
from payrank.workspace import materialize, resolve_output_folder, stored


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check key uniqueness and write each customer's five-element feature vector to `features`."""
    vectors = inputs.vectors(spark, data_dir)
    require_unique_key(vectors)
    return publish(
        vectors,
        f"{resolve_output_folder(spark, output_dir, 'feature_matrix')}/features",
    )


def customer_categories(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each customer's gender, age band, state and market debt, with NA for unknowns."""
    return inputs.categorized(inputs.customers(spark, data_dir), data_dir, run_date)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the customer feature vectors."""
    return PrincipalComponents.of(inputs.vectors(spark, data_dir)).table(spark)


def pca_segments(
    spark: SparkSession, data_dir: str, clusters: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Project customers onto two principal components and cluster the projections.

    Returns no rows if all feature vectors are identical.
    """
    vectors = inputs.vectors(spark, data_dir)
    components = PrincipalComponents.of(vectors)
    component_columns = dict(zip(["pc1", "pc2"], components.coordinates()))
    projected = vectors.filter(F.lit(len(components.variances) > 0)).withColumns(
        component_columns
    )
    return segment_embedding(projected, list(component_columns), clusters, seed)


def mca_categories(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Embed categories with multiple correspondence analysis (MCA) to show their associations."""
    return Correspondence.of(customer_categories(spark, data_dir, run_date)).table()


def mca_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    clusters: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Project customers onto two MCA dimensions and cluster the projections."""
    customers = materialize(customer_categories(spark, data_dir, run_date))
    dimensions = ["dim1", "dim2"]
    return segment_embedding(
        Correspondence.of(customers).place(customers, dimensions),
        dimensions,
        clusters,
        seed,
    )


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment customers with k-means on their feature vectors, for each candidate cluster count."""
    return segment_by_kmeans(inputs.vectors(spark, data_dir), sizes, seed)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on the current portfolio from the stored profiles, keeping their IDs."""
    return refit_profiles(
        inputs.vectors(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


def fitted_segment_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate segment profiles with k-means, for users who have not defined their own."""
    return propose_profiles(
        with_features(inputs.scores(spark, data_dir)), clusters, seed
    )


def hierarchical_segments(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
) -> DataFrame:
    """Build one cluster hierarchy over all customers and cut it into nested segments."""
    return segment_by_tree(inputs.vectors(spark, data_dir), sizes)


def average_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full average-linkage dendrogram and return every merge with its height."""
    merges = Dendrogram.of(inputs.vectors(spark, data_dir)).merges
    return merges.drop("least_height", "greatest_height")


def average_linkage_segments(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
) -> DataFrame:
    """Cut the average-linkage dendrogram into nested segments, for each candidate cluster count."""
    vectors = inputs.vectors(spark, data_dir)
    return Dendrogram.of(vectors).cut(vectors, sizes)


def medoid_segments(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment customers with k-medoids, for each candidate cluster count."""
    return segment_by_medoids(inputs.vectors(spark, data_dir), sizes, seed)


def kmodes_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    clusters: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Segment customers with k-modes, using only their categorical features."""
    customers = materialize(customer_categories(spark, data_dir, run_date))
    return segment_by_modes(customers, clusters, seed)


def kprototypes_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    clusters: int = 3,
    seed: int = DEFAULT_SEED,
    mismatch_cost: float = MISMATCH_COST,
) -> DataFrame:
    """Segment customers with k-prototypes, using both numeric and categorical features."""
    customers = materialize(
        inputs.categorized(inputs.vectors(spark, data_dir), data_dir, run_date)
    )
    return segment_by_prototypes(customers, clusters, seed, mismatch_cost)


def dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Segment customers with DBSCAN, labelling outliers as noise."""
    return segment_by_density(inputs.vectors(spark, data_dir), radius, min_neighbours)


def density_cluster_tree(
    spark: SparkSession, data_dir: str, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Return the edges of the density tree. Cutting it at any radius gives the DBSCAN clusters."""
    return DensityTree.of(inputs.vectors(spark, data_dir), min_neighbours).links


def tuned_dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Run DBSCAN at the radius where the cluster count is stable over the widest range.

    Writes the core point and cluster counts for each candidate radius to `levels`.
    """
    vectors = inputs.vectors(spark, data_dir)
    levels = DensityTree.of(vectors, min_neighbours).levels()
    levels_df = create_literal_table(
        spark, levels, "radius double, cores bigint, clusters bigint"
    )
    publish(
        levels_df.coalesce(1),
        f"{resolve_output_folder(spark, output_dir, 'tuned_dbscan')}/levels",
    )
    radius = find_most_stable_radius(levels) or RADIUS
    return segment_by_density(vectors, radius, min_neighbours).withColumn(
        "radius", F.lit(radius)
    )


def stable_density_segments(
    spark: SparkSession,
    data_dir: str,
    min_share: float = DEFAULT_MIN_CLUSTER_SHARE,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Extract stable clusters of varying density, each at its own radius, as in HDBSCAN."""
    vectors = stored(inputs.vectors(spark, data_dir))
    tree = DensityTree.of(vectors, min_neighbours)
    return extract_stable_clusters(tree, vectors, min_share, max(min_neighbours, 2))


def approx_customer_neighbours(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find each customer's nearest neighbours. The search is exact and scales roughly linearly."""
    return find_nearest_customers(inputs.vectors(spark, data_dir), count)
