"""Fit the candidate models for a comparison, one per clustering method and cluster count."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import CANDIDATE_CLUSTER_COUNTS, DEFAULT_SEED, DOCUMENT_COLUMN
from payrank.operators.clustering.average_linkage import Dendrogram
from payrank.operators.clustering.dbscan import RADIUS, segment_by_density
from payrank.operators.clustering.density_tree import (
    DensityTree,
    compute_core_radii,
    find_most_stable_radius,
)
from payrank.operators.clustering.factors import Correspondence, PrincipalComponents
from payrank.operators.clustering.hierarchy import fit_tree
from payrank.operators.clustering.kmeans import fit_kmeans
from payrank.operators.clustering.labelling import filter_feasible_sizes, predict_labels
from payrank.operators.clustering.lloyd import FitResult
from payrank.operators.clustering.medoids import fit_medoids
from payrank.operators.clustering.prototypes import (
    CATEGORICAL_ENCODING,
    MIXED_ENCODING,
    FeatureEncoding,
    fit_prototypes,
)
from payrank.operators.clustering.rules import (
    LABEL,
    ComponentRule,
    CorrespondenceRule,
    DensityRule,
    PrototypeRule,
    AssignmentRule,
)
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import with_row_number
from payrank.operators.spatial.sites import LABELS, Sites
from payrank.operators.spatial.sketch import Sketch, build_portfolio_sketch
from payrank.operators.validity.selection import (
    Candidate,
    Comparison,
    compare_candidates,
)
from payrank.workspace import materialize_with_metrics, run_concurrently, stored

# DBSCAN determines its own cluster count, so it is run once for each of these radii, and once for
# the most stable radius in the portfolio's density tree.
DENSITY_RADII = (RADIUS, 2 * RADIUS, 4 * RADIUS)

# Builds an assignment rule from fitted centroids.
_RuleFactory = Callable[[list[list[float]]], AssignmentRule]


@dataclass(frozen=True)
class _FitContext:
    """Inputs shared by all methods. `sizes` are the cluster counts feasible for the distinct vectors."""

    customers: DataFrame
    sites: Sites
    sketch: Sketch
    sizes: list[int]
    seed: int


class _FitResult(NamedTuple):
    """A method's segmentations: cluster counts, a label array column and any tables it depends on.

    `suffixes` are appended to the method name to distinguish segmentations with equal cluster counts.
    """

    sizes: list[int]
    labels: Column
    per_customer: Sequence[DataFrame] = ()
    suffixes: Sequence[str] = ()
    medoids: Sequence[list[str]] = ()
    rules: Sequence[AssignmentRule] = ()


def _fit_hierarchical(portfolio: _FitContext) -> _FitResult:
    return _FitResult(
        portfolio.sizes, predict_labels([fit_tree(portfolio.sites, portfolio.sizes)])
    )


def _fit_average_linkage(portfolio: _FitContext) -> _FitResult:
    cuts_df = Dendrogram.of(portfolio.customers).cut(
        portfolio.customers, portfolio.sizes
    )
    labels_expr = (
        "sort_array(collect_list(struct(k, cluster - 1 AS label))).label AS linked"
    )
    return _FitResult(
        portfolio.sizes,
        F.col("linked"),
        [cuts_df.groupBy(DOCUMENT_COLUMN).agg(F.expr(labels_expr))],
    )


def _fit_kmeans(portfolio: _FitContext) -> _FitResult:
    fits = fit_kmeans(
        portfolio.sites, portfolio.sizes, portfolio.seed, portfolio.sketch
    )
    return _build_fit_result(portfolio, fits, F.col(FEATURES))


def _fit_medoids(portfolio: _FitContext) -> _FitResult:
    models = fit_medoids(
        portfolio.sites, portfolio.sizes, portfolio.seed, portfolio.sketch
    )
    return _FitResult(
        portfolio.sizes,
        predict_labels(models),
        medoids=[model.documents for model in models],
    )


def _fit_prototypes(encoding: FeatureEncoding, portfolio: _FitContext) -> _FitResult:
    fits = fit_prototypes(
        portfolio.customers, encoding, portfolio.sizes, portfolio.seed
    )
    return _build_fit_result(
        portfolio, fits, encoding.vector(), partial(PrototypeRule, *encoding)
    )


def _fit_pca(portfolio: _FitContext) -> _FitResult:
    components = PrincipalComponents.of(portfolio.customers)
    rule_factory = partial(ComponentRule, *(array.tolist() for array in components))
    return _fit_kmeans_on_projection(
        portfolio, portfolio.customers, F.array(*components.coordinates()), rule_factory
    )


def _fit_mca(portfolio: _FitContext) -> _FitResult:
    axes = ["dim1", "dim2"]
    mca = Correspondence.of(portfolio.customers)
    projected_df = mca.place(portfolio.customers, axes)
    rule_factory = partial(CorrespondenceRule, *mca)
    return _fit_kmeans_on_projection(
        portfolio, projected_df, F.array(*axes), rule_factory
    )._replace(per_customer=[projected_df])


def _fit_kmeans_on_projection(
    portfolio: _FitContext,
    customers: DataFrame,
    projection: Column,
    rule_factory: _RuleFactory,
) -> _FitResult:
    sites = Sites.of(customers.select(DOCUMENT_COLUMN, projection.alias(FEATURES)))
    fits = fit_kmeans(
        sites, filter_feasible_sizes(portfolio.sizes, sites.count), portfolio.seed
    )
    return _build_fit_result(portfolio, fits, projection, rule_factory)


def _build_fit_result(
    portfolio: _FitContext,
    fits: Sequence[FitResult],
    vector: Column,
    rule_factory: _RuleFactory | None = None,
) -> _FitResult:
    models = {
        len(fit.centres): fit.model
        for fit in fits
        if len(fit.centres) in portfolio.sizes
    }
    rules = (
        [rule_factory(model.positions.tolist()) for model in models.values()]
        if rule_factory
        else ()
    )
    return _FitResult(
        list(models), predict_labels(list(models.values()), vector), rules=rules
    )


def _fit_dbscan(portfolio: _FitContext) -> _FitResult:
    """Return the distinct DBSCAN clusterings, adding a radius suffix when a cluster count repeats."""
    customers = portfolio.customers
    core_radii = compute_core_radii(customers)

    def fit_at_radius(radius: float) -> tuple[int, DataFrame, float]:
        return *_label_density_clusters(customers, radius, core_radii), radius

    def fit_at_most_stable_radius() -> tuple[int, DataFrame, float] | None:
        radius = find_most_stable_radius(
            DensityTree.of(customers, core_radii=core_radii).levels()
        )
        return fit_at_radius(radius) if radius and radius not in DENSITY_RADII else None

    tasks = [
        *(partial(fit_at_radius, radius) for radius in DENSITY_RADII),
        fit_at_most_stable_radius,
    ]
    results = filter(None, run_concurrently(customers.sparkSession, *tasks))
    sizes, label_dfs, suffixes, rules = [], [], [], []
    for num_clusters, assignments_df, radius in sorted(
        results, key=lambda result: result[0]
    ):
        labels_df = assignments_df.drop("role")
        same_k_dfs = [
            other_df for k, other_df in zip(sizes, label_dfs) if k == num_clusters
        ]
        if num_clusters > 1 and not any(
            _is_same_clustering(labels_df, other_df, num_clusters)
            for other_df in same_k_dfs
        ):
            sizes.append(num_clusters)
            label_dfs.append(labels_df)
            suffixes.append(f"_{radius:g}" if same_k_dfs else "")
            rules.append(_build_density_rule(customers, assignments_df, radius))
    label_columns = [f"dense_{i}" for i in range(len(label_dfs))]
    renamed_dfs = [
        df.withColumnRenamed("label", name)
        for df, name in zip(label_dfs, label_columns)
    ]
    return _FitResult(
        sizes,
        F.array(*label_columns).cast("array<int>"),
        renamed_dfs,
        suffixes,
        rules=rules,
    )


def _build_density_rule(
    customers: DataFrame, assignments_df: DataFrame, radius: float
) -> DensityRule:
    members_df = customers.select(DOCUMENT_COLUMN, FEATURES).join(
        assignments_df, DOCUMENT_COLUMN
    )
    grouped = members_df.groupBy(
        FEATURES, "role", F.col("label").cast("int").alias(LABEL)
    )
    return DensityRule(
        radius, grouped.agg(F.min(DOCUMENT_COLUMN).alias(DOCUMENT_COLUMN))
    )


def _is_same_clustering(
    left_df: DataFrame, right_df: DataFrame, num_clusters: int
) -> bool:
    """Check whether two clusterings with `num_clusters` clusters each are equal up to relabelling."""
    label_pairs_df = left_df.join(
        right_df.withColumnRenamed("label", "other"), DOCUMENT_COLUMN
    ).drop(DOCUMENT_COLUMN)
    return label_pairs_df.distinct().count() == num_clusters


def _label_density_clusters(
    customers: DataFrame, radius: float, core_radii: DataFrame
) -> tuple[int, DataFrame]:
    """Return the cluster count and each customer's `role` and `label`. Any noise is the last cluster."""
    name_expr = "coalesce(concat('dense ', cluster_document), 'noise') AS name"
    segmented_df = segment_by_density(customers, radius, core_radii=core_radii)
    assignments_df = stored(segmented_df.selectExpr(DOCUMENT_COLUMN, "role", name_expr))
    cluster_numbers_df = with_row_number(
        assignments_df.select("name").distinct(), ["name"], "number"
    )
    numbered_df = join_lookup(assignments_df, cluster_numbers_df, "name")
    labelled_df = numbered_df.selectExpr(DOCUMENT_COLUMN, "role", "number - 1 AS label")
    labelled_df, metrics = materialize_with_metrics(labelled_df, last=F.max("label"))
    return metrics["last"] + 1, labelled_df


METHODS = {
    "hierarchical": _fit_hierarchical,
    "kmeans": _fit_kmeans,
    "pam": _fit_medoids,
    "pca": _fit_pca,
    "dbscan": _fit_dbscan,
    "kmodes": partial(_fit_prototypes, CATEGORICAL_ENCODING),
    "kprototypes": partial(_fit_prototypes, MIXED_ENCODING),
    "mca": _fit_mca,
}
STANDARD_METHODS = ("hierarchical", "kmeans", "pam")

# `hierarchical` is divisive (top-down) and takes a few passes. This one is agglomerative (bottom-up).
AVERAGE_LINKAGE = "average"
_FITTERS = METHODS | {AVERAGE_LINKAGE: _fit_average_linkage}

CATEGORICAL_METHODS = {"kmodes", "kprototypes", "mca"}


def compare_methods(
    customers: DataFrame,
    methods: Sequence[str] = STANDARD_METHODS,
    sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
    seed: int = DEFAULT_SEED,
) -> Comparison:
    """Fit the methods concurrently and evaluate each segmentation on the customers' feature vectors.

    Supports `AVERAGE_LINKAGE` in addition to `METHODS`. The `CATEGORICAL_METHODS` also require the
    category columns in `customers`.
    """
    if unknown := set(methods) - set(_FITTERS):
        raise ValueError(
            f"unknown method(s) {sorted(unknown)}; choose from {list(_FITTERS)}"
        )
    sites = Sites.of(customers)
    sizes = filter_feasible_sizes(sizes, sites.count)
    if not (sizes and methods):
        return compare_candidates(customers.withColumn(LABELS, predict_labels([])), [])

    portfolio = _FitContext(
        customers, sites, build_portfolio_sketch(sites, seed), sizes, seed
    )
    tasks = [partial(_FITTERS[method], portfolio) for method in methods]
    results = dict(zip(methods, run_concurrently(customers.sparkSession, *tasks)))

    joined_df = customers
    for result in results.values():
        for per_customer_df in result.per_customer:
            joined_df = joined_df.join(per_customer_df, DOCUMENT_COLUMN)
    labels = F.concat(*(result.labels for result in results.values())).alias(LABELS)
    candidates, medoids, rules = [], {}, {}
    for method, result in results.items():
        sizes_with_suffixes = zip_longest(result.sizes, result.suffixes, fillvalue="")
        method_candidates = [
            Candidate(k, method + suffix) for k, suffix in sizes_with_suffixes
        ]
        candidates += method_candidates
        medoids.update(zip(method_candidates, result.medoids))
        rules.update(zip(method_candidates, result.rules))
    comparison = compare_candidates(
        joined_df.select(*customers.columns, labels), candidates
    )
    return replace(comparison, medoids=medoids, rules=rules)
