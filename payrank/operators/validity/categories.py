"""Exact silhouette widths for categorical attributes, from frequency tables instead of all pairs.

The distance between two customers is the Hamming distance: the number of attributes that differ. A
customer's total distance to a cluster is therefore the cluster size times the attribute count, minus
the in-cluster frequency of each of the customer's values. Counts stay in DataFrames at any cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.functions.numbers import deterministic_sum
from payrank.operators.features import CATEGORY_COLUMNS
from payrank.operators.joins import join_lookup
from payrank.workspace import stored


def compute_category_widths(
    clustered_df: DataFrame,
    by: str = "method",
    attributes: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Return the `customers` count and silhouette `width` per segmentation `by`, `cluster` and `values`.

    The width is 0 for a customer in a singleton cluster or at distance 0 from both its own and the
    nearest other cluster, and null if there is no other cluster. Null is treated as a regular value.
    """
    grouped = clustered_df.groupBy(by, "cluster", F.array(*attributes).alias("values"))
    combinations_df = stored(grouped.agg(F.count("*").alias("customers")))
    key_columns = [by, "cluster", "values", "customers"]
    other_cluster = F.col("cluster").alias("other")
    exploded_df = combinations_df.select("*", F.posexplode("values")).selectExpr(
        *key_columns, "struct(pos, col) AS trait"
    )
    sizes_df = stored(
        combinations_df.groupBy(by, other_cluster).agg(F.sum("customers").alias("size"))
    )
    frequencies_df = exploded_df.groupBy(by, "trait", other_cluster).agg(
        F.sum("customers").alias("holders")
    )

    matches_df = exploded_df.join(
        stored(frequencies_df.join(sizes_df, [by, "other"])), [by, "trait"]
    )
    total_distance = F.expr(f"{len(attributes)} * size - sum(holders) AS total")
    # The inner join drops clusters that share no value with a customer; they are at maximum distance.
    mean_distances_df = (
        matches_df.groupBy(*key_columns, "other", "size")
        .agg(total_distance)
        .groupBy(key_columns)
        .agg(
            F.expr(
                "max(IF(other = cluster, try_divide(total, size - 1), NULL)) AS within"
            ),
            F.expr(
                f"least(min(IF(other <> cluster, total / size, NULL)), {len(attributes)}) AS next"
            ),
        )
    )
    width_expr = "ifnull(try_divide(next - within, greatest(next, within)), 0)"
    with_cluster_count_df = join_lookup(
        mean_distances_df, sizes_df.groupBy(by).agg(F.count("*").alias("clusters")), by
    )
    return stored(
        with_cluster_count_df.selectExpr(
            *key_columns, f"IF(clusters > 1, {width_expr}, NULL) AS width"
        )
    )


def compute_mean_widths(widths_df: DataFrame, by: str = "method") -> DataFrame:
    """Average `compute_category_widths` over customers into a `category_silhouette` per segmentation."""
    weighted_mean = deterministic_sum("customers * width") / F.sum("customers")
    return widths_df.groupBy(by).agg(weighted_mean.alias("category_silhouette"))


def with_category_silhouette(
    clustered_df: DataFrame,
    by: str = "method",
    attributes: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Add each row's `width` and its segmentation's `category_silhouette` to a materialized DataFrame."""
    widths_df = compute_category_widths(clustered_df, by, attributes)
    metrics_df = stored(join_lookup(widths_df, compute_mean_widths(widths_df, by), by))
    keyed_df = clustered_df.withColumn("values", F.array(*attributes))
    joined_df = keyed_df.join(metrics_df, [by, "cluster", "values"], "left")
    return joined_df.select(*clustered_df.columns, "width", "category_silhouette")
