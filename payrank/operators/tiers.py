"""Ordered tiers from a one-dimensional k-means clustering of each indicator.

In one dimension clusters are intervals, so the optimal ones can be computed from a histogram.
Spark builds the histograms of all indicators in one aggregation, then refines only the bins
around a tier boundary, until every value lies in the tier with the nearest mean.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN, TIER_LABELS
from payrank.functions.numbers import deterministic_sum, sql_double
from payrank.operators.indicators import (
    INDICATOR_COLUMNS,
    INDICATORS,
    POINT_COLUMNS,
    TIER_COLUMNS,
    Indicator,
)
from payrank.operators.scoring import SCORE, TOTAL
from payrank.operators.small_tables import collect_bounded, create_literal_table

# New bins per indicator and pass. Bounds the rows collected to the driver at any data size.
BINS_PER_PASS = 384

Labels = Sequence[str] | Sequence[int]


class Interval(NamedTuple):
    """A histogram bin or tier: the customer count and mean of the values from `low` to `high`."""

    low: float
    high: float
    customers: int
    mean: float


@dataclass(frozen=True)
class Tiers:
    """The fitted tiers of one indicator, best first; empty if it had no values."""

    indicator: Indicator
    intervals: tuple[Interval, ...]

    def rank(self, column: str | None = None) -> Column:
        """Return the 1-based rank of the tier with the nearest mean; ties go to the better tier."""
        value = column or self.indicator.column
        comparison = ">=" if self.indicator.higher_is_better else "<="
        cases = [
            f"WHEN {value} {comparison} {sql_double(_tier_boundary(better, worse))} THEN {rank}"
            for rank, (better, worse) in enumerate(pairwise(self.intervals), start=1)
        ]
        last_rank = len(self.intervals) or "int(NULL)"
        return F.expr(
            f"CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN {last_rank} END"
        )

    def label(self, labels: Labels, column: str | None = None) -> Column:
        """Return the value's tier label. With fewer tiers than labels, the first ones are used."""
        return F.try_element_at(F.lit(list(labels)), self.rank(column))

    def mean(self) -> Column:
        """Return the mean of the value's tier."""
        means = ", ".join(sql_double(interval.mean) for interval in self.intervals)
        return F.try_element_at(
            F.expr(f"CAST(array({means}) AS array<double>)"), self.rank()
        )


def fit_tiers(
    df: DataFrame,
    indicators: Sequence[Indicator] = INDICATORS,
    count: int = len(TIER_LABELS),
) -> list[Tiers]:
    """Cluster each indicator's non-null values into `count` tiers, or one per distinct value.

    `df` is scanned several times and should be materialized.
    """
    if count < 1:
        raise ValueError("there must be at least one tier")
    if not indicators:
        return []
    range_exprs = [
        f"array(double(min({indicator.column})), max({indicator.column}))"
        for indicator in indicators
    ]
    ranges = dict(zip(indicators, df.selectExpr(*range_exprs).first()))
    pending_ranges = {
        indicator: [tuple(span)]
        for indicator, span in ranges.items()
        if span[0] is not None
    }
    bins = {indicator: [] for indicator in indicators}
    tiers = {indicator: [] for indicator in indicators}

    while pending_ranges:
        histograms = _compute_histograms(df, pending_ranges)
        pending_ranges = {}
        for indicator, new_bins in histograms.items():
            sorted_bins = sorted(bins[indicator] + new_bins)
            tiers[indicator] = _find_optimal_intervals(sorted_bins, count)
            bins_to_refine = _find_bins_to_refine(sorted_bins, tiers[indicator], count)
            bins[indicator] = [
                interval for interval in sorted_bins if interval not in bins_to_refine
            ]
            if bins_to_refine:
                pending_ranges[indicator] = [
                    (interval.low, interval.high) for interval in sorted(bins_to_refine)
                ]

    return [
        Tiers(
            indicator,
            tuple(sorted(tiers[indicator], reverse=indicator.higher_is_better)),
        )
        for indicator in indicators
    ]


def _compute_histograms(
    df: DataFrame, ranges: Mapping[Indicator, Sequence[tuple[float, float]]]
) -> dict[Indicator, list[Interval]]:
    """Split each value range into equal-width bins and return statistics for the non-empty ones."""
    stack_args = []
    for indicator_index, (indicator, spans) in enumerate(ranges.items()):
        value, num_bins = f"double({indicator.column})", max(
            BINS_PER_PASS // len(spans), 2
        )
        cases = " ".join(
            f"WHEN {value} BETWEEN {sql_double(low)} AND {sql_double(high)} "
            f"THEN {i * (num_bins + 1)} + "
            f"floor(({value} - {sql_double(low)}) / {sql_double(high - low or 1)} * {num_bins})"
            for i, (low, high) in enumerate(spans)
        )
        stack_args.append(f"{indicator_index}, CASE {cases} END, {value}")
    bin_stats = (
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, bin, value)"
        )
        .filter("bin IS NOT NULL")
        .groupBy("number", "bin")
        .agg(F.min("value"), F.max("value"), F.count("*"), deterministic_sum("value"))
    )
    histograms = [[] for _ in ranges]
    for indicator_index, _, low, high, customers, total in bin_stats.collect():
        histograms[indicator_index].append(_make_interval(low, high, customers, total))
    return dict(zip(ranges, histograms))


def _make_interval(low: float, high: float, customers: int, total: float) -> Interval:
    return Interval(low, high, customers, min(max(total / customers, low), high))


def _tier_boundary(left: Interval, right: Interval) -> float:
    return (left.mean + right.mean) / 2


def _find_optimal_intervals(bins: Sequence[Interval], count: int) -> list[Interval]:
    """Group sorted bins into segments that minimise the sum of squares, by dynamic programming."""
    if len(bins) <= count:
        return list(bins)
    means = np.array([interval.mean for interval in bins])
    weights = np.triu(
        np.array([[float(interval.customers) for interval in bins]] * len(bins))
    )
    # Shift each segment by its first bin's mean to avoid losing precision next to a far outlier.
    offsets = (means - means[:, None]) / (means[-1] - means[0])
    sizes, sums, squares = (
        np.cumsum(weights * offsets**power, axis=1) for power in range(3)
    )
    segment_cost = np.where(sizes > 0, squares - sums**2 / np.maximum(sizes, 1), np.inf)

    best_cost, backpointers = segment_cost[0], []
    for _ in range(count - 1):
        candidate_costs = best_cost[:-1, None] + segment_cost[1:]
        backpointers.append(candidate_costs.argmin(axis=0) + 1)
        best_cost = candidate_costs.min(axis=0)
    split_points = [len(bins)]
    for starts in reversed(backpointers):
        split_points.append(starts[split_points[-1] - 1])
    return [
        _merged(bins[start:end])
        for start, end in pairwise([0, *reversed(split_points)])
    ]


def _merged(bins: Sequence[Interval]) -> Interval:
    customers = sum(interval.customers for interval in bins)
    total = sum(interval.customers * interval.mean for interval in bins)
    return _make_interval(bins[0].low, bins[-1].high, customers, total)


def _find_bins_to_refine(
    bins: Sequence[Interval], tiers: Sequence[Interval], count: int
) -> set[Interval]:
    """Return the bins containing a tier boundary, and their neighbours, since it may shift."""
    if len(tiers) < count:
        return {interval for interval in bins if interval.low < interval.high}
    boundaries = [_tier_boundary(*pair) for pair in pairwise(tiers)]
    return {
        neighbour
        for i, interval in enumerate(bins)
        if any(interval.low <= boundary <= interval.high for boundary in boundaries)
        for neighbour in bins[max(i - 1, 0) : i + 2]
        if neighbour.low < neighbour.high
    }


def add_tiers(
    df: DataFrame,
    labels: Labels = TIER_LABELS,
    indicators: Sequence[Indicator] = INDICATORS,
) -> DataFrame:
    """Add each indicator's tier column, with as many tiers as there are labels, best first."""
    fitted = fit_tiers(df, indicators, len(labels))
    return df.withColumns(
        {tiers.indicator.tier: tiers.label(labels) for tiers in fitted}
    )


def build_score_card(scored: DataFrame) -> DataFrame:
    """Return the score table with tier labels between the indicator and point columns."""
    return add_tiers(scored).selectExpr(
        DOCUMENT_COLUMN, *INDICATOR_COLUMNS, *TIER_COLUMNS, *POINT_COLUMNS, TOTAL, SCORE
    )


def unpivot_tiers(df: DataFrame, labels: Labels = TIER_LABELS) -> DataFrame:
    """Return one row per customer and indicator, with the value, its tier and the tier's mean."""
    indicator_structs = [
        F.struct(
            F.lit(tiers.indicator.column).alias("indicator"),
            F.expr(f"double({tiers.indicator.column}) AS value"),
            tiers.label(labels).alias("tier"),
            tiers.mean().alias("tier_mean"),
        )
        for tiers in fit_tiers(df, count=len(labels))
    ]
    return df.select(DOCUMENT_COLUMN, F.inline(F.array(*indicator_structs)))


def build_decision_table(
    spark: SparkSession, fitted: Sequence[Tiers], labels: Sequence[str] = TIER_LABELS
) -> DataFrame:
    """Convert the fitted tiers to a DataFrame for publishing or storage."""
    rows = [
        (
            tiers.indicator.column,
            rank,
            label,
            tier.customers,
            tier.mean,
            tier.low,
            tier.high,
        )
        for tiers in fitted
        for rank, (label, tier) in enumerate(zip(labels, tiers.intervals), start=1)
    ]
    ddl = """indicator string, tier_rank int, tier string, customers bigint,
        mean_value double, min_value double, max_value double"""
    return create_literal_table(spark, rows, ddl)


def tiers_from_table(
    table: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> list[Tiers]:
    """Reconstruct the fitted tiers from the output of `build_decision_table`."""
    rows = sorted(collect_bounded(table, "stored tiers"), key=lambda row: row.tier_rank)
    intervals = {indicator.column: [] for indicator in indicators}
    for row in rows:
        interval = Interval(row.min_value, row.max_value, row.customers, row.mean_value)
        intervals[row.indicator].append(interval)
    return [
        Tiers(indicator, tuple(intervals[indicator.column])) for indicator in indicators
    ]


def compute_tier_movements(
    previous: DataFrame,
    current: DataFrame,
    fitted: Sequence[Tiers],
    labels: Labels = TIER_LABELS,
) -> DataFrame:
    """Compare each current customer's previous and current values and tiers under the same fit."""
    previous_names = {
        tiers.indicator.column: f"{tiers.indicator.column}_before" for tiers in fitted
    }
    joined = current.join(
        previous.select(DOCUMENT_COLUMN, *previous_names).withColumnsRenamed(
            previous_names
        ),
        DOCUMENT_COLUMN,
        "left",
    )
    indicator_structs = [
        F.struct(
            F.lit(column).alias("indicator"),
            F.expr(f"double({previous_column}) AS value_before"),
            F.expr(f"double({column}) AS value_now"),
            tiers.rank(previous_column).alias("rank_before"),
            tiers.rank().alias("rank_now"),
        )
        for tiers, (column, previous_column) in zip(fitted, previous_names.items())
    ]
    movement = """
        CASE WHEN rank_before IS NULL THEN 'new'
             WHEN rank_now < rank_before THEN 'up'
             WHEN rank_now > rank_before THEN 'down'
             ELSE 'same' END AS movement"""
    label_array = F.lit(list(labels))
    return joined.select(DOCUMENT_COLUMN, F.inline(F.array(*indicator_structs))).select(
        DOCUMENT_COLUMN,
        "indicator",
        "value_before",
        "value_now",
        F.try_element_at(label_array, F.col("rank_before")).alias("tier_before"),
        F.try_element_at(label_array, F.col("rank_now")).alias("tier_now"),
        F.expr(movement),
    )
