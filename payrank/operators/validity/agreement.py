"""Agreement metrics between segmentations, computed from distributed contingency tables."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.operators.small_tables import create_literal_table
from payrank.operators.validity.matching import find_best_matching
from payrank.workspace import stored

_SEGMENTATION_NAME_COLUMNS = ["left_key.left_name", "left_key.right_name"]


class Agreement(NamedTuple):
    """A `summary` per pair of segmentations, and the `matching` of their clusters."""

    summary: DataFrame
    matching: DataFrame


def measure_agreement(
    labelled_df: DataFrame, segmentations: Sequence[str]
) -> Agreement:
    """Compare each pair of label columns in a DataFrame with one row per customer.

    Labels may have any type and cardinality, and null is treated as a regular label.
    `adjusted_rand` (Hubert and Arabie, 1985) is 1 for identical clusterings and about 0 for
    independent ones. `matched_customers` is the maximum overlap under a one-to-one cluster matching.
    """
    pairs = list(combinations(sorted(segmentations), 2))
    if not pairs:
        raise ValueError("at least two segmentations are needed")

    def build_key(pair: tuple[str, str], side: int) -> Column:
        name_columns = (
            F.lit(name).alias(alias)
            for name, alias in zip(pair, ("left_name", "right_name"))
        )
        return F.struct(
            *name_columns, F.col("labels")[pair[side]].cast("string").alias("label")
        )

    label_counts_df = labelled_df.groupBy(
        F.struct(*segmentations).alias("labels")
    ).count()
    key_pairs = (
        F.struct(
            build_key(pair, 0).alias("left_key"), build_key(pair, 1).alias("right_key")
        )
        for pair in pairs
    )
    contingency_df = label_counts_df.select(
        "count", F.inline(F.array(*key_pairs))
    ).groupBy("left_key", "right_key")
    contingency_df = stored(contingency_df.agg(F.sum("count").alias("customers")))
    matched_df = stored(find_best_matching(contingency_df))

    left_totals_df = contingency_df.groupBy("left_key").agg(
        F.sum("customers").alias("customers")
    )
    right_totals_df = (
        contingency_df.groupBy("right_key")
        .agg(F.sum("customers"))
        .toDF(*left_totals_df.columns)
    )
    joint_sizes, left_sizes, right_sizes, matched_sizes = map(
        _compute_group_sizes,
        (contingency_df, left_totals_df, right_totals_df, matched_df),
    )
    rows = [
        (*pair, joint.customers, left_sizes[pair].groups, right_sizes[pair].groups)
        + (
            adjusted_rand(
                joint.customers,
                joint.pairs,
                left_sizes[pair].pairs,
                right_sizes[pair].pairs,
            ),
        )
        + (matched_sizes[pair].customers,)
        for pair, joint in sorted(joint_sizes.items())
    ]
    ddl = """left_name string, right_name string, customers bigint, left_clusters bigint,
        right_clusters bigint, adjusted_rand double, matched_customers bigint"""
    label_exprs = "left_key.label AS left_label", "right_key.label AS right_label"
    summary_df = create_literal_table(labelled_df.sparkSession, rows, ddl)
    return Agreement(
        summary_df,
        matched_df.selectExpr(*_SEGMENTATION_NAME_COLUMNS, *label_exprs, "customers"),
    )


def adjusted_rand(
    num_customers: int, joint_pairs: int, left_pairs: int, right_pairs: int
) -> float:
    """Return the adjusted Rand index from same-cluster pair counts, or 1 if its denominator is 0."""
    expected = Fraction(
        left_pairs * right_pairs, max(num_customers * (num_customers - 1) // 2, 1)
    )
    denominator = Fraction(left_pairs + right_pairs, 2) - expected
    return float((joint_pairs - expected) / denominator) if denominator else 1.0


class _GroupSizes(NamedTuple):
    groups: int
    customers: int
    pairs: int


def _compute_group_sizes(groups: DataFrame) -> dict[tuple[str, str], _GroupSizes]:
    """Count the groups, customers and within-group customer pairs for each pair of segmentations."""
    ordered_pair_count = F.expr("sum(CAST(customers AS decimal(18)) * (customers - 1))")
    totals_df = groups.groupBy(_SEGMENTATION_NAME_COLUMNS).agg(
        F.count("*"), F.sum("customers"), ordered_pair_count
    )
    return {
        row[:2]: _GroupSizes(row[2], row[3], int(row[4]) // 2)
        for row in totals_df.collect()
    }
