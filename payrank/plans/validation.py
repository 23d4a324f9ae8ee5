"""Jobs for cluster validation and clustering model selection."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import (
    CANDIDATE_CLUSTER_COUNTS,
    DEFAULT_RUN_DATE,
    DEFAULT_SEED,
    DOCUMENT_COLUMN,
)
from payrank.ml.segmentation import SegmentationSelector
from payrank.operators.clustering.dbscan import segment_by_density
from payrank.operators.clustering.factors import Correspondence
from payrank.operators.clustering.kmeans import refitted_profile_id, segment_embedding
from payrank.operators.clustering.prototypes import (
    segment_by_modes,
    segment_by_prototypes,
)
from payrank.operators.features import CATEGORY_COLUMNS, FEATURES, with_features
from payrank.operators.profiles import assign_profiles, profile_id
from payrank.operators.scoring import rank_scores
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spatial.sites import LABELS, Sites, filter_by_segmentation
from payrank.operators.validity.agreement import measure_agreement
from payrank.operators.validity.candidates import (
    AVERAGE_LINKAGE,
    METHODS,
    compare_methods,
)
from payrank.operators.validity.categories import (
    compute_category_widths,
    compute_mean_widths,
    with_category_silhouette,
)
from payrank.operators.validity.connectivity import Connectivity, measure_connectivity
from payrank.operators.validity.dispersion import (
    measure_dispersion,
    with_squared_silhouette,
)
from payrank.operators.validity.drift import measure_cluster_drift
from payrank.operators.validity.dunn import dunn_index, measure_extents
from payrank.operators.validity.gap import MAX_CLUSTERS, REFERENCE_SETS, measure_gaps
from payrank.operators.validity.selection import Comparison
from payrank.operators.validity.silhouette import Widths, measure_silhouettes
from payrank.operators.validity.stability import measure_stability
from payrank.plans import inputs, reuse
from payrank.sources.tables import BILLS, publish
from payrank.workspace import materialize, resolve_output_folder, run_concurrently


def _label_by_profile(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[int]]:
    """Return customers labelled with their nearest profile, and the profile id for each label."""
    profiles = inputs.load_profiles(spark, data_dir)
    assigned_df = assign_profiles(inputs.vectors(spark, data_dir), profiles).dropna(
        subset="cluster"
    )
    labelled_df = assigned_df.selectExpr(
        DOCUMENT_COLUMN, FEATURES, f"array(cluster) AS {LABELS}"
    )
    return labelled_df, [profile.id_perfil for profile in profiles]


def validity_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette width per profile and overall, accurate to within 0.02."""
    labelled_df, profile_ids = _label_by_profile(spark, data_dir)
    widths = filter_by_segmentation(
        measure_silhouettes(Sites.of(labelled_df), 1, per_cluster=True), 0
    )
    rows = [
        (
            profile_ids[label],
            cluster.customers,
            cluster.mean,
            Widths.combined(widths.values()).mean,
        )
        for label, cluster in widths.items()
    ]
    ddl = "id_perfil bigint, customers bigint, silhouette double, overall_silhouette double"
    return create_literal_table(spark, rows, ddl)


def customer_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's profile, next-best profile and silhouette width."""
    profiles = inputs.load_profiles(spark, data_dir)
    widths_df = with_squared_silhouette(
        assign_profiles(inputs.vectors(spark, data_dir), profiles)
    )
    next_profile = profile_id(profiles, "next_cluster").alias("next_profile")
    return widths_df.select(DOCUMENT_COLUMN, "id_perfil", next_profile, "width")


def validity_dunn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Dunn index of the profiles: minimum separation over maximum diameter."""
    labelled_df, profile_ids = _label_by_profile(spark, data_dir)
    extents = filter_by_segmentation(measure_extents(Sites.of(labelled_df)), 0)
    rows = [
        (
            profile_ids[label],
            diameter,
            None if separation == np.inf else separation,
            dunn_index(extents.values()),
        )
        for label, (diameter, separation) in extents.items()
    ]
    ddl = "id_perfil bigint, diameter double, separation double, dunn double"
    return create_literal_table(spark, rows, ddl)


def validity_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connectivity: how often a customer's ten nearest neighbours have another profile."""
    labelled_df, profile_ids = _label_by_profile(spark, data_dir)
    labelled_df = materialize(labelled_df)
    distinct_labels = labelled_df.selectExpr(f"{LABELS}[0]").distinct().collect()
    clusters = {label: Connectivity() for (label,) in sorted(distinct_labels)}
    clusters |= filter_by_segmentation(measure_connectivity(labelled_df), 0)
    total_penalty = float(sum(cluster.penalty for cluster in clusters.values()))
    rows = [
        (profile_ids[label], boundary_customers, float(penalty), total_penalty)
        for label, (boundary_customers, penalty) in clusters.items()
    ]
    ddl = """id_perfil bigint, boundary_customers bigint,
        connectivity double, total_connectivity double"""
    return create_literal_table(spark, rows, ddl)


def validity_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster and between-cluster dispersion of the profiles."""
    profiles = inputs.load_profiles(spark, data_dir)
    return measure_dispersion(
        assign_profiles(inputs.vectors(spark, data_dir), profiles)
    )


def validity_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of the refitted profiles by leaving out one indicator at a time."""
    return measure_stability(
        inputs.vectors(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )


def validity_category_silhouette(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    clusters: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each customer's categorical silhouette under k-modes, k-prototypes and MCA."""
    customers_df = materialize(
        inputs.categorized(inputs.vectors(spark, data_dir), data_dir, run_date)
    )
    categories_df = customers_df.drop(FEATURES)
    axes = ["dim1", "dim2"]

    def segment_by_mca() -> DataFrame:
        embedding_df = Correspondence.of(categories_df).place(categories_df, axes)
        return segment_embedding(embedding_df, axes, clusters, seed)

    methods = {
        "kmodes": lambda: segment_by_modes(categories_df, clusters, seed),
        "kprototypes": lambda: segment_by_prototypes(customers_df, clusters, seed),
        "mca": segment_by_mca,
    }
    label_dfs = [
        segmented_df.select(F.lit(method).alias("method"), DOCUMENT_COLUMN, "cluster")
        for method, segmented_df in zip(
            methods, run_concurrently(spark, *methods.values())
        )
    ]
    clustered_df = materialize(
        reduce(DataFrame.union, label_dfs).join(categories_df, DOCUMENT_COLUMN)
    )
    silhouette_df = with_category_silhouette(clustered_df)
    return silhouette_df.select(
        "method", DOCUMENT_COLUMN, "cluster", "width", "category_silhouette"
    )


def validity_gap_statistic(
    spark: SparkSession,
    data_dir: str,
    max_clusters: int = MAX_CLUSTERS,
    reference_sets: int = REFERENCE_SETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the number of clusters, if any, by the gap statistic with uniform reference sets."""
    return measure_gaps(
        inputs.vectors(spark, data_dir), max_clusters, reference_sets, seed
    )


def segmentation_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure pairwise agreement between DBSCAN, score deciles, profiles and refitted profiles.

    Writes each pair's best cluster matching to `matching`, with the matched clusters' overlap.
    """
    scored_df = with_features(inputs.scores(spark, data_dir))
    profiles = inputs.load_profiles(spark, data_dir)
    dbscan_df, deciles_df, refitted_id = run_concurrently(
        spark,
        lambda: segment_by_density(scored_df).selectExpr(
            DOCUMENT_COLUMN, "cluster_document AS dbscan"
        ),
        lambda: rank_scores(scored_df).selectExpr(DOCUMENT_COLUMN, "decile AS deciles"),
        lambda: refitted_profile_id(scored_df, profiles),
    )
    assigned_df = assign_profiles(scored_df, profiles).select(
        DOCUMENT_COLUMN,
        F.col("id_perfil").alias("profiles"),
        refitted_id.alias("refitted"),
    )
    labels_df = (
        assigned_df.join(dbscan_df, DOCUMENT_COLUMN)
        .join(deciles_df, DOCUMENT_COLUMN)
        .drop(DOCUMENT_COLUMN)
    )
    summary_df, matching_df = measure_agreement(labels_df, labels_df.columns)
    publish(
        matching_df,
        f"{resolve_output_folder(spark, output_dir, 'segmentation_agreement')}/matching",
    )
    return summary_df


def model_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate hierarchical clustering, k-means and k-medoids at each cluster count.

    Writes connectivity, Dunn index and silhouette to `measures`, and the cluster assignments of
    every candidate to `labels`.
    """
    comparison = compare_methods(
        inputs.vectors(spark, data_dir), sizes=sizes, seed=seed
    )
    _publish_comparison(
        comparison,
        comparison.all_labels(),
        resolve_output_folder(spark, output_dir, "model_grid"),
    )
    return comparison.measures_table()


def model_best(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the method and cluster count that ranks first on the most `model_grid` metrics.

    Writes the metrics to `measures`, and the selected model's cluster assignments to `labels`.
    """
    comparison = compare_methods(
        inputs.vectors(spark, data_dir), sizes=sizes, seed=seed
    )
    _publish_comparison(
        comparison,
        comparison.chosen_labels(),
        resolve_output_folder(spark, output_dir, "model_best"),
    )
    return comparison.choice_table()


def average_linkage_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare cuts of the average-linkage dendrogram with k-means and k-medoids.

    Returns each candidate's connectivity, Dunn index and silhouette, and whether it was selected.
    Writes the metrics to `measures`, and the cluster assignments of every candidate to `labels`.
    """
    methods = AVERAGE_LINKAGE, "kmeans", "pam"
    comparison = compare_methods(inputs.vectors(spark, data_dir), methods, sizes, seed)
    folder = resolve_output_folder(spark, output_dir, "average_linkage_grid")
    _publish_comparison(comparison, comparison.all_labels(), folder)
    return comparison.league_table().drop("name")


def stored_model_drift(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    fit: bool = True,
    cut_off: date = reuse.DEFAULT_CUT_OFF,
    run_date: date = DEFAULT_RUN_DATE,
    methods: Sequence[str] = tuple(METHODS),
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure customer drift between a saved model's clusters, to help decide when to retrain.

    With `fit`, the best of `methods` (all eight by default) on the bills up to `cut_off` is saved
    as a new version in `model_dir`. Otherwise, the latest saved version is used unchanged. See
    `measure_cluster_drift` for the output columns.
    """
    model_dir = model_dir or resolve_output_folder(spark, None, "stored_model_drift")
    bills_df = BILLS.read_checked(spark, data_dir)
    if fit:
        selector = SegmentationSelector(methods, sizes, seed)
        reuse.save_best_model(selector, bills_df, data_dir, model_dir, cut_off)
    model, customers_df = reuse.apply_latest_model(
        bills_df, data_dir, model_dir, run_date
    )
    drift_df = measure_cluster_drift(model.tables.members, customers_df)
    return model.describe(drift_df).select(
        "method", "k", "nm_segmento", *drift_df.columns
    )


def best_of_all_methods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select the best segmentation among all eight methods and return every candidate's metrics.

    Every method is evaluated on the five indicator scores, regardless of its input features,
    because segments are meant to distinguish payment behaviour. For methods with a fixed cluster
    count, `category_silhouette` also reports the fit in the categorical feature space. Writes the
    metrics to `measures`, and the selected model's cluster assignments to `labels`.
    """
    customers_df = materialize(
        inputs.categorized(inputs.vectors(spark, data_dir), data_dir, run_date)
    )
    comparison = compare_methods(customers_df, list(METHODS), sizes, seed)
    folder = resolve_output_folder(spark, output_dir, "best_of_all_methods")
    _publish_comparison(comparison, comparison.chosen_labels(), folder)
    fixed_k_df = comparison.all_labels(*CATEGORY_COLUMNS).filter(
        ~F.col("method").startswith("dbscan")
    )
    candidate_labels_df = fixed_k_df.selectExpr(
        "*", "struct(method AS name, k) AS candidate"
    )
    widths_df = compute_category_widths(candidate_labels_df, "candidate")
    silhouette_df = compute_mean_widths(widths_df, "candidate").select(
        "candidate.*", "category_silhouette"
    )
    metrics_df = comparison.league_table()
    return metrics_df.join(silhouette_df, ["name", "k"], "left").select(
        *metrics_df.columns, "category_silhouette"
    )


def _publish_comparison(
    comparison: Comparison, labels_df: DataFrame, folder: str
) -> None:
    run_concurrently(
        labels_df.sparkSession,
        lambda: publish(comparison.measures_table().coalesce(1), f"{folder}/measures"),
        lambda: publish(
            labels_df.select(DOCUMENT_COLUMN, "method", "k", "cluster"),
            f"{folder}/labels",
        ),
    )
