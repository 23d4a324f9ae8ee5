"""Pipeline stages that select the best clustering model and segment new customers without refitting."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import CANDIDATE_CLUSTER_COUNTS, DEFAULT_SEED, DOCUMENT_COLUMN
from payrank.functions.numbers import deterministic_sum
from payrank.functions.vectors import squared_distance_to
from payrank.operators.clustering.rules import (
    LABEL,
    RULES_BY_METHOD,
    AssignmentRule,
    find_unseen_vectors,
)
from payrank.operators.features import FEATURES
from payrank.operators.joins import join_lookup
from payrank.operators.profiles import rank_clusters_by_score
from payrank.operators.small_tables import collect_bounded
from payrank.operators.spatial.strangers import FOREIGN_NEIGHBOUR, find_nearest_targets
from payrank.operators.validity.candidates import (
    AVERAGE_LINKAGE,
    CATEGORICAL_METHODS,
    STANDARD_METHODS,
    compare_methods,
)
from payrank.workspace import materialize, run_concurrently, stored

# Hierarchical clusters have no centre, so new customers are assigned by their nearest member.
_HIERARCHICAL_METHODS = ("hierarchical", AVERAGE_LINKAGE)

_CLUSTER_COLUMNS = ("cluster", LABEL, "nm_segmento")


class SegmentationSelector(
    Estimator, HasSeed, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits every method at every cluster count and selects the one best on the most validity measures.

    Expects one row per customer with the document, the `features` and the score. K-modes,
    k-prototypes and MCA also require the categorical columns.
    """

    methods = Param(
        Params._dummy(), "methods", "methods to try", TypeConverters.toListString
    )
    sizes = Param(
        Params._dummy(), "sizes", "numbers of clusters to try", TypeConverters.toListInt
    )

    def __init__(
        self,
        methods: Sequence[str] = STANDARD_METHODS,
        sizes: Sequence[int] = CANDIDATE_CLUSTER_COUNTS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__()
        self._set(methods=list(methods), sizes=list(sizes), seed=seed)

    @property
    def needs_categories(self) -> bool:
        return not CATEGORICAL_METHODS.isdisjoint(self.getOrDefault(self.methods))

    def _fit(self, dataset: DataFrame) -> "SegmentationModel":
        methods = self.getOrDefault(self.methods)
        sizes = self.getOrDefault(self.sizes)
        comparison = compare_methods(
            materialize(dataset), methods, sizes, self.getSeed()
        )
        best = comparison.chosen()
        labelled = comparison.chosen_labels().withColumn(LABEL, F.col("cluster") - 1)
        ranked = rank_clusters_by_score(labelled).dropna(subset="cluster")
        members = stored(ranked.select(DOCUMENT_COLUMN, FEATURES, *_CLUSTER_COLUMNS))
        tables = FittedTables(
            clusters=_describe_clusters(members, comparison.medoids.get(best)),
            members=members.select(DOCUMENT_COLUMN, "cluster"),
            vectors=members.groupBy(FEATURES, "cluster").agg(
                F.min(DOCUMENT_COLUMN).alias(DOCUMENT_COLUMN)
            ),
            measures=comparison.measures_table().coalesce(1),
            choice=comparison.choice_table().coalesce(1),
        )
        k, method = (best.k, best.family) if best else (None, None)
        rule_params = (
            comparison.rules[best]._asdict() if method in RULES_BY_METHOD else {}
        )
        rule_table = (
            stored(rule_params.pop("table")) if "table" in rule_params else None
        )
        return SegmentationModel(tables, rule_table)._set(
            method=method, k=k, numbers=rule_params
        )


class FittedTables(NamedTuple):
    """The output of a fit: the `clusters`, their `members` and the members' distinct `vectors`.

    `measures` holds every candidate's validity measures, and `choice` explains the model selection.
    """

    clusters: DataFrame
    members: DataFrame
    vectors: DataFrame
    measures: DataFrame
    choice: DataFrame


class SegmentationModel(Model, MLReadable, MLWritable):
    """Adds `method`, `k`, `cluster`, `medoid_document` and `nm_segmento`; null if no model was selected.

    Clusters are numbered from 1 by descending mean score. Customers whose features were seen in
    training keep their cluster. Others are assigned to the nearest centroid (k-means), medoid (pam)
    or training member (both hierarchical methods). PCA, MCA, k-modes, k-prototypes and DBSCAN each
    use their own assignment `rule`.
    """

    method = Param(Params._dummy(), "method", "the method that won")
    k = Param(Params._dummy(), "k", "its number of clusters")
    numbers = Param(
        Params._dummy(), "numbers", "all of its rule but the table, if it has a rule"
    )

    def __init__(
        self, tables: FittedTables | None = None, rule_table: DataFrame | None = None
    ) -> None:
        super().__init__()
        self.tables, self.rule_table = tables, rule_table

    @property
    def needs_categories(self) -> bool:
        return self.getOrDefault(self.method) in CATEGORICAL_METHODS

    @property
    def rule(self) -> AssignmentRule | None:
        rule_cls = RULES_BY_METHOD.get(self.getOrDefault(self.method))
        table_kwargs = {} if self.rule_table is None else {"table": self.rule_table}
        return rule_cls and rule_cls(**self.getOrDefault(self.numbers), **table_kwargs)

    def describe(self, clustered: DataFrame) -> DataFrame:
        """Add the `method` and `k`, and the `medoid_document` and segment of each row's cluster."""
        clusters = self.tables.clusters.select(
            "cluster", "medoid_document", "nm_segmento"
        )
        return join_lookup(clustered, clusters, "cluster").withColumns(
            {
                "method": F.lit(self.getOrDefault(self.method)).cast("string"),
                "k": F.lit(self.getOrDefault(self.k)).cast("int"),
            }
        )

    def write(self) -> DefaultParamsWriter:
        return _SegmentationModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _SegmentationModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if rule := self.rule:
            label_to_cluster = self.tables.clusters.select(LABEL, "cluster")
            assigned = join_lookup(rule.label(dataset), label_to_cluster, LABEL)
        else:
            assigned = self._by_points(dataset)
        output_columns = "method", "k", "cluster", "medoid_document", "nm_segmento"
        return self.describe(assigned).select(*dataset.columns, *output_columns)

    def _by_points(self, dataset: DataFrame) -> DataFrame:
        method = self.getOrDefault(self.method)
        known_vectors = self.tables.vectors
        nearest_cluster = F.lit(None)
        if method in _HIERARCHICAL_METHODS:
            dataset = materialize(dataset)
            known_vectors = known_vectors.unionByName(self._by_nearest_member(dataset))
        elif method:
            nearest_cluster = self._nearest_centre()
        assigned = dataset.join(
            stored(known_vectors.drop(DOCUMENT_COLUMN)), FEATURES, "left"
        )
        return assigned.withColumn("cluster", F.coalesce("cluster", nearest_cluster))

    def _nearest_centre(self) -> Column:
        candidates = [
            F.struct(
                squared_distance_to(FEATURES, row.centre),
                F.lit(row.cluster).alias("cluster"),
            )
            for row in collect_bounded(self.tables.clusters, "clusters in a model")
        ]
        return F.array_min(F.array(*candidates))["cluster"]

    def _by_nearest_member(self, customers: DataFrame) -> DataFrame:
        """Return the unseen vectors, each assigned to the cluster of its nearest training vector."""
        fitted = self.tables.vectors
        unseen = find_unseen_vectors(customers, fitted)
        clusters = fitted.selectExpr(
            f"{DOCUMENT_COLUMN} AS {FOREIGN_NEIGHBOUR}", "cluster"
        )
        nearest = find_nearest_targets(unseen, fitted).join(clusters, FOREIGN_NEIGHBOUR)
        return unseen.join(nearest, DOCUMENT_COLUMN).select(fitted.columns)


class _SegmentationModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        tables = self.instance.tables._asdict() | {"rule": self.instance.rule_table}
        writes = [
            lambda name=name, table=table: table.write.parquet(f"{path}/{name}")
            for name, table in tables.items()
            if table is not None
        ]
        run_concurrently(self.sparkSession, *writes)


class _SegmentationModelReader(DefaultParamsReader):
    def load(self, path: str) -> SegmentationModel:
        model = super().load(path)
        read_parquet = self.sparkSession.read.parquet
        model.tables = FittedTables(
            *(read_parquet(f"{path}/{name}") for name in FittedTables._fields)
        )
        rule_cls = RULES_BY_METHOD.get(model.getOrDefault(model.method))
        if rule_cls and "table" in rule_cls._fields:
            model.rule_table = read_parquet(f"{path}/rule")
        return model


def _describe_clusters(members: DataFrame, medoids: list[str] | None) -> DataFrame:
    """Return each cluster's segment and `centre`: its medoid if it has one, otherwise its mean."""
    if medoids:
        select_exprs = (
            *_CLUSTER_COLUMNS,
            f"{FEATURES} centre",
            f"{DOCUMENT_COLUMN} medoid_document",
        )
        return members.filter(F.col(DOCUMENT_COLUMN).isin(medoids)).selectExpr(
            *select_exprs
        )
    dimensions = members.agg(F.max(F.size(FEATURES))).first()[0] or 0
    means = [
        deterministic_sum(f"{FEATURES}[{axis}]") / F.count("*")
        for axis in range(dimensions)
    ]
    return members.groupBy(*_CLUSTER_COLUMNS).agg(
        F.array(*means).cast("array<double>").alias("centre"),
        F.lit(None).cast("string").alias("medoid_document"),
    )
