"""Assign gold, silver and bronze segments from the nearest stored profile or fitted clusters.

A profile represents a typical customer as a target vector of indicator points.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import TIER_LABELS
from payrank.functions.numbers import deterministic_sum
from payrank.functions.vectors import squared_distance_to
from payrank.operators.features import FEATURES
from payrank.operators.indicators import INDICATORS
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import with_row_number
from payrank.operators.scoring import SCORE
from payrank.operators.small_tables import collect_bounded
from payrank.workspace import materialize


class Profile(NamedTuple):
    id_perfil: int
    nm_perfil: str
    nm_segmento: str
    target: tuple[float, ...]


def read_profiles(table: DataFrame) -> list[Profile]:
    """Collect the profiles in ascending id order, which is also the tie-breaking order."""
    return sorted(
        Profile(
            row.id_perfil,
            row.nm_perfil,
            row.nm_segmento,
            tuple(row[indicator.target] for indicator in INDICATORS),
        )
        for row in collect_bounded(table, "segment profiles")
    )


def profile_id(
    profiles: Sequence[Profile], cluster: Column | str = "cluster"
) -> Column:
    """Look up the profile id by the zero-based index in the `cluster` column."""
    return _lookup_by_index(
        [profile.id_perfil for profile in profiles], "bigint", cluster
    )


def _lookup_by_index(values: list, element_type: str, index: Column | str) -> Column:
    return F.get(F.lit(values).cast(f"array<{element_type}>"), index)


def assign_profiles(customers: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Add the nearest profile's index (`cluster`), id, name, segment and `distance`."""
    candidates = [
        F.struct(
            F.sqrt(squared_distance_to(FEATURES, profile.target)).alias("distance"),
            F.lit(index).alias("cluster"),
        )
        for index, profile in enumerate(profiles)
    ]
    nearest = F.array_min(
        F.array(*candidates).cast("array<struct<distance double, cluster int>>")
    )
    # A generator is evaluated once per row; Spark would inline a plain column into later filters.
    return customers.select("*", F.inline(F.array(nearest))).withColumns(
        {
            "id_perfil": profile_id(profiles),
            "nm_perfil": _lookup_by_index(
                [profile.nm_perfil for profile in profiles], "string", "cluster"
            ),
            "nm_segmento": _lookup_by_index(
                [profile.nm_segmento for profile in profiles], "string", "cluster"
            ),
        }
    )


def rank_clusters_by_score(clustered: DataFrame) -> DataFrame:
    """Renumber `cluster` from 1 to `k` by descending mean score, and add `nm_segmento`.

    The best cluster is gold, the worst is bronze, and any in between are silver.
    """
    mean_score = F.coalesce(deterministic_sum(SCORE) / F.count("*"), F.lit(0.0)).alias(
        "_mean"
    )
    cluster_means = materialize(
        clustered.filter("cluster IS NOT NULL").groupBy("cluster").agg(mean_score)
    )
    ranks = with_row_number(cluster_means, [F.desc("_mean"), "cluster"], "_rank").drop(
        "_mean"
    )
    ranked = join_lookup(clustered, ranks, "cluster").withColumn(
        "cluster", F.expr("int(_rank)")
    )
    gold, silver, bronze = TIER_LABELS
    segment_expr = f"""CASE WHEN cluster = 1 THEN '{gold}' WHEN cluster = k THEN '{bronze}'
        WHEN cluster < k THEN '{silver}' END AS nm_segmento"""
    return ranked.selectExpr(*clustered.columns, segment_expr)


def build_cluster_profiles(ranked: DataFrame) -> DataFrame:
    """Build a profile table with each ranked cluster's centroid, size and mean score."""
    targets = [
        (deterministic_sum(f"{FEATURES}[{index}]") / F.count("*")).alias(
            indicator.target
        )
        for index, indicator in enumerate(INDICATORS)
    ]
    clusters = ranked.groupBy(
        F.expr("bigint(cluster) AS id_perfil"),
        F.expr("concat('cluster ', cluster) AS nm_perfil"),
        "nm_segmento",
    )
    return clusters.agg(
        *targets, F.count("*").alias("customers"), F.avg(SCORE).alias("mean_score")
    )
