"""Apply fitted clustering models to customers without a join or a shuffle."""

from collections.abc import Iterable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.functions.geometry import to_list_array, to_matrix
from payrank.operators.features import FEATURES


class ClusterModel(Protocol):
    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return a 0-based label per point, with one column per k if the model covers several."""


def filter_feasible_sizes(sizes: Iterable[int], num_distinct_vectors: int) -> list[int]:
    """Return the distinct values of k for which every cluster can be non-empty, ascending."""
    return sorted({k for k in sizes if 1 <= k <= num_distinct_vectors})


def cap_sizes(sizes: Iterable[int], num_distinct_vectors: int) -> list[int]:
    """Like `filter_feasible_sizes`, but cap a k that is too large instead of dropping it."""
    return filter_feasible_sizes(
        (min(k, num_distinct_vectors) for k in sizes), num_distinct_vectors
    )


def predict_labels(
    models: Sequence[ClusterModel], features_col: Column | str = FEATURES
) -> Column:
    """Return an array column with the 0-based cluster label in each of the models' segmentations."""
    if not models:
        return F.expr("CAST(array() AS array<int>)")

    @F.arrow_udf("array<int>")
    def cluster_labels(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        labels = np.column_stack([model.assign(points) for model in models])
        return to_list_array(labels.astype(np.int32))

    # Mark as nondeterministic so Spark does not rerun the UDF in a filter inferred from an explode.
    return cluster_labels.asNondeterministic()(features_col)


def assign_clusters_per_size(
    customers: DataFrame, models: Sequence[ClusterModel], sizes: list[int]
) -> DataFrame:
    """Return one row per customer and segmentation, with `k` and the 1-based `cluster`."""
    labelled_df = customers.select(
        "*", F.posexplode(predict_labels(models)).alias("at", "label")
    )
    k = F.get(F.lit(sizes).cast("array<int>"), "at")
    return labelled_df.select(
        *customers.columns, k.alias("k"), F.expr("label + 1 AS cluster")
    )
