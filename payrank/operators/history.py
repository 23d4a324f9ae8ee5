"""Indicators over time: monthly, cumulative per customer, and as of past cutoff dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import CALENDAR_START, DOCUMENT_COLUMN
from payrank.functions.dates import build_month_calendar
from payrank.operators.indicators import (
    TOTAL_EXPRS,
    merge_totals,
    classify_bills,
    filter_registered,
    aggregate_bills,
    to_indicators,
)

# Sketches with 2**14 registers estimate distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def bill_month() -> Column:
    """Return the first day of the bill's month, aliased as `month_start`."""
    return F.trunc("dt_transacao", "month").alias("month_start")


def _filter_by_date_range(
    bills: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    return bills.filter(F.col("dt_transacao").between(start_date, end_date))


def _cumulative_total_exprs(period_column: str) -> list[str]:
    """Build running-total expressions. Each document has one row per period, so there is no skew."""
    window_spec = f"PARTITION BY {DOCUMENT_COLUMN} ORDER BY {period_column} ROWS UNBOUNDED PRECEDING"
    return [f"sum({name}) OVER ({window_spec}) AS {name}" for name in TOTAL_EXPRS]


def compute_monthly_totals(bills: DataFrame, run_date: date) -> DataFrame:
    """Compute indicators and the exact count of billed documents per month; 0 for empty months."""
    bills_in_range = _filter_by_date_range(
        bills, F.lit(CALENDAR_START), F.last_day(F.lit(run_date))
    )
    per_document = aggregate_bills(bills_in_range, [bill_month(), DOCUMENT_COLUMN])
    monthly_totals = merge_totals(
        per_document, ["month_start"], [F.count(DOCUMENT_COLUMN).alias("documents")]
    )
    calendar = build_month_calendar(bills.sparkSession, run_date)
    return calendar.join(to_indicators(monthly_totals), "month_start", "left").fillna(0)


def compute_cumulative_indicators(bills: DataFrame, run_date: date) -> DataFrame:
    """Compute each document's cumulative month-end indicators, from first bill to run date."""
    bills_in_range = _filter_by_date_range(
        bills, F.lit(CALENDAR_START), F.lit(run_date)
    )
    billed_months = aggregate_bills(
        bills_in_range.filter(F.col(DOCUMENT_COLUMN).isNotNull()),
        [DOCUMENT_COLUMN, bill_month()],
    )
    next_billed_month = (
        f"lead(month_start) OVER (PARTITION BY {DOCUMENT_COLUMN} ORDER BY month_start)"
    )
    intervals = billed_months.withColumn("bills", F.col("num_transacoes")).selectExpr(
        DOCUMENT_COLUMN,
        "month_start AS first_month",
        f"coalesce(add_months({next_billed_month}, -1), DATE '{run_date:%Y-%m}-01') AS last_month",
        "bills",
        *_cumulative_total_exprs("month_start"),
    )
    forward_filled = intervals.selectExpr(
        "*",
        "explode(sequence(0, int(months_between(last_month, first_month)))) AS months_on",
    )
    return to_indicators(
        forward_filled.selectExpr(
            DOCUMENT_COLUMN,
            "add_months(first_month, months_on) AS month_start",
            "IF(months_on = 0, bills, 0L) AS bills_in_month",
            *TOTAL_EXPRS,
        )
    )


def compute_indicators_as_of(
    bills: DataFrame, persons: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute registered customers' indicators at each cutoff (`as_of`) since their first bill.

    Each bill is aggregated once, under the earliest cutoff on or after its date, and the running
    totals are forward-filled to later cutoffs.
    """
    date_literals = [f"DATE '{cutoff}'" for cutoff in sorted(set(cutoffs))]
    when_clauses = " ".join(
        f"WHEN dt_transacao <= {literal} THEN {index}"
        for index, literal in enumerate(date_literals)
    )
    period_totals = aggregate_bills(
        bills.filter(f"dt_transacao <= {date_literals[-1]}"),
        [DOCUMENT_COLUMN, F.expr(f"CASE {when_clauses} END AS period")],
    )
    next_period = f"lead(period, 1, {len(date_literals)}) OVER (PARTITION BY {DOCUMENT_COLUMN} ORDER BY period)"
    intervals = filter_registered(period_totals, persons).selectExpr(
        DOCUMENT_COLUMN,
        "period",
        f"{next_period} - period AS length",
        *_cumulative_total_exprs("period"),
    )
    as_of_expr = f"explode(slice(array({', '.join(date_literals)}), period + 1, length)) AS as_of"
    return to_indicators(
        intervals.selectExpr(as_of_expr, DOCUMENT_COLUMN, *TOTAL_EXPRS)
    )


def estimate_trailing_active_customers(
    bills: DataFrame, run_date: date, window_months: int = 12
) -> DataFrame:
    """Count bills and estimate distinct billed and unpaid documents in each month's trailing window.

    Bills are reduced to two HyperLogLog sketches per month; only those are shuffled and merged.
    """
    start_date = F.add_months(F.lit(CALENDAR_START), 1 - window_months)
    bills_in_range = _filter_by_date_range(
        bills, start_date, F.last_day(F.lit(run_date))
    )
    # Sketches ignore empty strings, so hash the document first.
    document_hash = f"xxhash64({DOCUMENT_COLUMN})"
    sketches = (
        classify_bills(bills_in_range.filter(F.col(DOCUMENT_COLUMN).isNotNull()))
        .groupBy(F.trunc("dt_transacao", "month").alias("month"))
        .agg(
            F.count("*").alias("bills"),
            F.expr(f"hll_sketch_agg({document_hash}, {HLL_LG_CONFIG_K}) AS billed"),
            F.expr(
                f"hll_sketch_agg({document_hash}, {HLL_LG_CONFIG_K}) FILTER (WHERE is_unpaid) AS unpaid"
            ),
        )
    )
    reporting_months = (
        f"sequence(month, add_months(month, {window_months - 1}), INTERVAL 1 MONTH)"
    )
    trailing_counts = (
        sketches.selectExpr("*", f"explode({reporting_months}) AS month_start")
        .groupBy("month_start")
        .agg(
            F.sum("bills").alias("billing_rows"),
            _estimate_distinct_count("billed").alias("billed_customers"),
            _estimate_distinct_count("unpaid").alias("unpaid_customers"),
        )
    )
    calendar = build_month_calendar(bills.sparkSession, run_date)
    return calendar.join(trailing_counts, "month_start", "left").fillna(0)


def _estimate_distinct_count(sketch_column: str) -> Column:
    merged = F.hll_union_agg(sketch_column)
    # Union the sketch with itself to discard its order-dependent running estimate.
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
