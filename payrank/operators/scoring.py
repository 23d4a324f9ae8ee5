"""Customer scoring: min-max scale each indicator to points, sum the points and rescale the total."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import finite_or_null, sql_double
from payrank.operators.indicators import (
    INDICATORS,
    Indicator,
    filter_registered,
    compute_indicators,
)
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import with_rank_descending
from payrank.workspace import materialize, materialize_with_metrics

TOTAL = "num_pontos_totais"
SCORE = "num_score"

# Scores that match to this many decimal places are treated as equal.
SCORE_DECIMALS = 9

LIFETIME_VALUE = Indicator("ltv", higher_is_better=True)
TENURE = Indicator("dias_fidelidade", higher_is_better=True)


class _MinMaxScale(NamedTuple):
    source: str
    target: str
    higher_is_better: bool


_TOTAL_TO_SCORE = [_MinMaxScale(TOTAL, SCORE, higher_is_better=True)]


def score_customers(bills: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute indicators, points, total and score for every billed document in `persons`."""
    return add_score(filter_registered(compute_indicators(bills), persons))


def add_score(df: DataFrame, indicators: Sequence[Indicator] = INDICATORS) -> DataFrame:
    """Add the points, their total and the score. Null points propagate to the total and score."""
    return scale_total(add_points(df, indicators), _sum_of_points(indicators))


def add_points(
    df: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Add each indicator's points: 0 for the worst value, 1 for the best, null if all are equal.

    The input is checkpointed and its min/max bounds are collected in the same pass, so the source
    bills are scanned only once, regardless of downstream actions.
    """
    if not indicators:
        return df
    scales = _point_scales(indicators)
    df, bounds = materialize_with_metrics(df, **_min_max_aggregates(scales))
    return _apply_min_max_scaling(df, scales, _to_sql_literals(bounds))


def scale_total(df: DataFrame, total: Column) -> DataFrame:
    """Add the given points total and min-max scale it to produce the score."""
    df = df.withColumn(TOTAL, total)
    bounds = (
        df.agg(*_alias_columns(_min_max_aggregates(_TOTAL_TO_SCORE))).first().asDict()
    )
    return _apply_min_max_scaling(df, _TOTAL_TO_SCORE, _to_sql_literals(bounds))


def compute_scale_bounds(scored_df: DataFrame) -> DataFrame:
    """Return one row with `min_` and `max_` columns for the five indicators and the total."""
    return scored_df.agg(
        *_alias_columns(
            _min_max_aggregates(_point_scales(INDICATORS) + _TOTAL_TO_SCORE)
        )
    )


def add_score_with_bounds(
    df: DataFrame, bounds: Mapping[str, float | None]
) -> DataFrame:
    """Like `add_score`, but use reference bounds from `compute_scale_bounds`. Results may fall outside [0, 1]."""
    points_df = _apply_min_max_scaling(
        df, _point_scales(INDICATORS), _to_sql_literals(bounds)
    )
    totals_df = points_df.withColumn(TOTAL, _sum_of_points(INDICATORS))
    return _apply_min_max_scaling(totals_df, _TOTAL_TO_SCORE, _to_sql_literals(bounds))


def clip_score(scored_df: DataFrame) -> DataFrame:
    """Clip the score to [0, 1]. It can leave that range when scaled with other customers' bounds."""
    clip_sql = f"CASE WHEN {SCORE} < 0 THEN 0 WHEN {SCORE} > 1 THEN 1 ELSE {SCORE} END"
    return scored_df.withColumn(SCORE, F.expr(clip_sql))


def add_score_per_group(
    df: DataFrame, group_column: str, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Like `add_score`, but compute separate bounds for each non-null value of `group_column`.

    The bounds are aggregated and joined back; a window would put a whole group in one task.
    """

    def scale_per_group(
        unscaled_df: DataFrame, scales: Sequence[_MinMaxScale]
    ) -> DataFrame:
        bounds = _min_max_aggregates(scales)
        joined_df = join_lookup(
            unscaled_df,
            unscaled_df.groupBy(group_column).agg(*_alias_columns(bounds)),
            group_column,
        )
        return _apply_min_max_scaling(
            joined_df, scales, {name: name for name in bounds}
        ).drop(*bounds)

    points_df = scale_per_group(materialize(df), _point_scales(indicators))
    return scale_per_group(
        points_df.withColumn(TOTAL, _sum_of_points(indicators)), _TOTAL_TO_SCORE
    )


def _point_scales(indicators: Sequence[Indicator]) -> list[_MinMaxScale]:
    return [
        _MinMaxScale(indicator.column, indicator.points, indicator.higher_is_better)
        for indicator in indicators
    ]


def _sum_of_points(indicators: Sequence[Indicator]) -> Column:
    return F.expr(" + ".join(indicator.points for indicator in indicators))


def _min_max_aggregates(scales: Sequence[_MinMaxScale]) -> dict[str, Column]:
    return {
        f"{agg_func}_{scale.source}": F.expr(f"double({agg_func}({scale.source}))")
        for scale in scales
        for agg_func in ("min", "max")
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _to_sql_literals(values: Mapping[str, float | None]) -> dict[str, str]:
    return {
        name: "double(NULL)" if value is None else sql_double(value)
        for name, value in values.items()
    }


def _apply_min_max_scaling(
    df: DataFrame, scales: Sequence[_MinMaxScale], bounds_sql: Mapping[str, str]
) -> DataFrame:
    """Apply min-max scaling, given a SQL expression for each bound."""
    scaled_exprs = []
    for source, target, higher_is_better in scales:
        low = bounds_sql[f"min_{source}"]
        high = bounds_sql[f"max_{source}"]
        numerator = f"{source} - {low}" if higher_is_better else f"{high} - {source}"
        scaled_exprs.append(f"try_divide({numerator}, {high} - {low}) AS {target}")
    return df.selectExpr("*", *scaled_exprs)


def score_with_loyalty(
    bills: DataFrame, persons: DataFrame, health: DataFrame
) -> DataFrame:
    """The score over seven indicators: the usual five, lifetime value and days as a customer."""
    tenure = F.expr(
        f"datediff(max(dt_transacao), min(dt_transacao)) AS {TENURE.column}"
    )
    lifetime_values = health.select(
        DOCUMENT_COLUMN, finite_or_null("num_ltv").alias(LIFETIME_VALUE.column)
    )
    customers = filter_registered(compute_indicators(bills, also=[tenure]), persons)
    scored_df = add_score(
        customers.join(lifetime_values, DOCUMENT_COLUMN, "left"),
        (*INDICATORS, LIFETIME_VALUE, TENURE),
    )
    return scored_df.selectExpr(
        DOCUMENT_COLUMN,
        LIFETIME_VALUE.column,
        f"{TENURE.column} AS tenure_days",
        f"{LIFETIME_VALUE.points} AS ltv_points",
        f"{TENURE.points} AS tenure_points",
        TOTAL,
        SCORE,
    )


def rank_scores(scored_df: DataFrame) -> DataFrame:
    """Return each customer's rank and decile by descending score. Ties share a rank and decile."""
    scores = scored_df.select(DOCUMENT_COLUMN, SCORE)
    ranked_df = with_rank_descending(
        scores, F.round(SCORE, SCORE_DECIMALS), "score_rank"
    )
    scored_count = max(scores.filter(F.col(SCORE).isNotNull()).count(), 1)
    return ranked_df.selectExpr(
        "*", f"int(1 + 10 * (score_rank - 1) DIV {scored_count}) AS decile"
    )


def compare_scores(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the unpaid amounts, scores and direction of change for customers in either table."""

    def select_with_suffix(scored_df: DataFrame, suffix: str) -> DataFrame:
        return scored_df.selectExpr(
            DOCUMENT_COLUMN,
            f"num_valor_nao_pago AS unpaid_{suffix}",
            f"{SCORE} AS score_{suffix}",
        )

    change_sql = f"""
        CASE WHEN unpaid_before IS NULL THEN 'new'
             WHEN unpaid_after IS NULL THEN 'gone'
             WHEN score_before IS NULL OR score_after IS NULL THEN 'unknown'
             WHEN score_after - score_before > 1e-{SCORE_DECIMALS} THEN 'up'
             WHEN score_before - score_after > 1e-{SCORE_DECIMALS} THEN 'down'
             ELSE 'same' END AS change"""
    joined_df = select_with_suffix(before_df, "before").join(
        select_with_suffix(after_df, "after"), DOCUMENT_COLUMN, "full"
    )
    return joined_df.selectExpr(
        DOCUMENT_COLUMN,
        "unpaid_before",
        "unpaid_after",
        "score_before",
        "score_after",
        change_sql,
    )
