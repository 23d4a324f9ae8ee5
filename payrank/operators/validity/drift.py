"""Drift in a portfolio's cluster assignments since the model was fitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import deterministic_sum
from payrank.workspace import materialize_with_metrics, stored

# Customer count used for an empty cluster in the stability index, to keep the logarithm finite.
EMPTY_CLUSTER_PSEUDOCOUNT = 0.5

# Conditions for counting a customer towards their baseline cluster and their current cluster.
_FITTED_COUNT_CONDITIONS = {
    "fitted": "true",
    "stayed": "is_present AND earlier <=> later",
    "moved_out": "is_present AND NOT earlier <=> later",
    "gone": "NOT is_present",
}
_PRESENT_COUNT_CONDITIONS = {
    "present": "true",
    "moved_in": "is_fitted AND NOT earlier <=> later",
    "newcomers": "NOT is_fitted",
}


def measure_cluster_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return membership changes and drift per `cluster`. Both inputs have one row per customer.

    The baseline count is `fitted` = `stayed` + `moved_out` + `gone`, and the current count is
    `present` = `stayed` + `moved_in` + `newcomers`. Null is treated as a regular cluster.

    For a cluster with baseline share p and current share q, `drift` is (q - p) ln(q / p). The sum
    is the population `stability_index` (PSI); a value above 0.25 usually calls for refitting.
    Both are null if either input is empty.
    """
    before_df = baseline_df.selectExpr(
        DOCUMENT_COLUMN, "cluster AS earlier", "true AS is_fitted"
    )
    after_df = current_df.selectExpr(
        DOCUMENT_COLUMN, "cluster AS later", "true AS is_present"
    )
    joined_df = before_df.join(after_df, DOCUMENT_COLUMN, "full").fillna(False)
    transitions_df = stored(
        joined_df.groupBy("earlier", "is_fitted", "later", "is_present").count()
    )

    def select_counts(
        cluster_column: str, membership_column: str, conditions: dict[str, str]
    ) -> DataFrame:
        count_exprs = (
            f"IF({condition}, count, 0) AS {name}"
            for name, condition in conditions.items()
        )
        return transitions_df.filter(membership_column).selectExpr(
            f"{cluster_column} AS cluster", *count_exprs
        )

    counts_df = select_counts(
        "earlier", "is_fitted", _FITTED_COUNT_CONDITIONS
    ).unionByName(
        select_counts("later", "is_present", _PRESENT_COUNT_CONDITIONS),
        allowMissingColumns=True,
    )
    aggregations = (
        F.expr(f"ifnull(sum({name}), 0) AS {name}")
        for name in _FITTED_COUNT_CONDITIONS | _PRESENT_COUNT_CONDITIONS
    )
    cluster_counts_df, totals = materialize_with_metrics(
        counts_df.groupBy("cluster").agg(*aggregations),
        fitted=F.sum("fitted"),
        present=F.sum("present"),
    )
    p, q = (
        F.try_divide(
            F.greatest(name, F.lit(EMPTY_CLUSTER_PSEUDOCOUNT)), F.lit(totals[name] or 0)
        )
        for name in ("fitted", "present")
    )
    drift_df = cluster_counts_df.withColumn("drift", (q - p) * F.ln(q / p))
    stability_index = drift_df.agg(deterministic_sum("drift")).first()[0]
    return drift_df.withColumn("stability_index", F.lit(stability_index).cast("double"))
