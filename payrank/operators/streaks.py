"""Indicators that depend on the order of an account's bills: loyalty runs and payment streaks.

Bills are range-partitioned by document, date and id, so a large account can span several
partitions. Each chunk of an account is reduced to a *summary*: its billed months and its leading,
trailing and longest runs of paid and of unpaid bills. Summaries of adjacent chunks can be merged,
so no task ever has to hold a whole account.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import CALENDAR_START, DOCUMENT_COLUMN
from payrank.functions.dates import count_calendar_months
from payrank.operators.indicators import (
    INDICATORS,
    Indicator,
    classify_bills,
    filter_registered,
    compute_indicators,
)
from payrank.operators.scoring import SCORE, TOTAL, add_score

# The streak metrics that contribute to the score.
STREAK_INDICATORS = {
    "longest_loyalty_months": Indicator("meses_fidelidade", higher_is_better=True),
    "longest_paid_streak": Indicator("sequencia_paga", higher_is_better=True),
    "current_unpaid_streak": Indicator("sequencia_nao_paga", higher_is_better=False),
}

BILL_ORDER = [DOCUMENT_COLUMN, "dt_transacao", "id_transacao"]
_STREAK_TYPES = ("paid", "unpaid")

# SQL expressions that merge each summary field of two adjacent chunks, `earlier` and `later`.
_MERGE_EXPRESSIONS = {"bills": "earlier.bills + later.bills"} | {
    name.format(streak_type): template.format(streak_type)
    for streak_type in _STREAK_TYPES
    for name, template in {
        "{}_head": "earlier.{0}_head + IF(earlier.{0}_head = earlier.bills, later.{0}_head, 0)",
        "{}_tail": "later.{0}_tail + IF(later.{0}_tail = later.bills, earlier.{0}_tail, 0)",
        "{}_best": "greatest(earlier.{0}_best, later.{0}_best, earlier.{0}_tail + later.{0}_head)",
    }.items()
}


def measure_streaks(bills: DataFrame, run_date: date) -> DataFrame:
    """Compute loyalty runs and payment streaks for each document with a bill in the calendar.

    A loyalty run is a sequence of consecutive billed months; the current one includes the month of
    the run date. Bills are deduplicated and ordered by date, then by id as a string. Other statuses
    and months without a bill do not break a payment streak. Metrics with nothing to count are 0.
    """
    task_summaries = _merged(
        summarize_bill_chunks(bills, run_date), DOCUMENT_COLUMN, "task"
    )
    # Gaps and islands: a month minus its array index is constant within a run.
    run_lengths = """transform(
        array_distinct(offsets), own -> size(offsets) - size(array_remove(offsets, own)))"""
    accounts = _merged(task_summaries, DOCUMENT_COLUMN).withColumns(
        {"offsets": F.expr("transform(months, (month, at) -> month - at)")}
    )
    is_current = f"element_at(months, -1) = {count_calendar_months(run_date) - 1}"
    return accounts.selectExpr("*", f"{run_lengths} AS runs").selectExpr(
        DOCUMENT_COLUMN,
        "array_max(runs) AS longest_loyalty_months",
        f"IF({is_current}, element_at(runs, -1), 0) AS current_loyalty_months",
        "summary.paid_best AS longest_paid_streak",
        "summary.unpaid_best AS longest_unpaid_streak",
        "summary.unpaid_tail AS current_unpaid_streak",
    )


def score_with_streaks(
    bills: DataFrame, persons: DataFrame, run_date: date
) -> DataFrame:
    """Score customers on eight indicators: the five standard ones plus `STREAK_INDICATORS`."""
    streaks = measure_streaks(bills, run_date).select(
        DOCUMENT_COLUMN, *STREAK_INDICATORS
    )
    customers = filter_registered(compute_indicators(bills), persons).join(
        streaks, DOCUMENT_COLUMN, "left"
    )
    indicator_columns = {
        indicator.column: F.col(name) for name, indicator in STREAK_INDICATORS.items()
    }
    customers = customers.fillna(0, list(STREAK_INDICATORS)).withColumns(
        indicator_columns
    )
    scored = add_score(customers, (*INDICATORS, *STREAK_INDICATORS.values()))
    return scored.select(DOCUMENT_COLUMN, *STREAK_INDICATORS, TOTAL, SCORE)


def filter_bills_in_calendar(bills: DataFrame, run_date: date) -> DataFrame:
    """Return the classified bills that have a non-null document and a date in the calendar."""
    in_calendar = F.col("dt_transacao").between(CALENDAR_START, run_date)
    return classify_bills(
        bills.filter(F.col(DOCUMENT_COLUMN).isNotNull() & in_calendar)
    )


def summarize_bill_chunks(bills: DataFrame, run_date: date) -> DataFrame:
    """Return each chunk's `months`, `summary`, partition id (`task`) and sort key (`place`)."""
    rows = filter_bills_in_calendar(bills, run_date).select(
        *BILL_ORDER, "is_paid", "is_unpaid"
    )
    ordered = (
        rows.fillna(False)
        .repartitionByRange(*BILL_ORDER)
        .sortWithinPartitions(BILL_ORDER)
    )
    summary_fields = ", ".join(f"{name}: bigint" for name in _MERGE_EXPRESSIONS)
    ddl = (
        f"{DOCUMENT_COLUMN} string, months array<int>, summary struct<{summary_fields}>"
    )
    position_columns = {
        "task": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return ordered.mapInArrow(_summarize_partition, ddl).withColumns(position_columns)


def _merged(chunks: DataFrame, *keys: str) -> DataFrame:
    """Merge the consecutive chunks of each key into a single chunk."""
    merged_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in _MERGE_EXPRESSIONS.items()
    )
    grouped = chunks.groupBy(*keys).agg(
        F.expr("min(place) AS place"),
        F.expr("sort_array(array_distinct(flatten(collect_set(months)))) AS months"),
        F.expr("sort_array(collect_list(struct(place, summary))).summary AS parts"),
    )
    summary = f"aggregate(slice(parts, 2, size(parts)), parts[0], (earlier, later) -> ({merged_fields}))"
    return grouped.selectExpr(*keys, "place", "months", f"{summary} AS summary")


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and summarize each batch. Duplicates are adjacent but may span batches."""
    previous_key = None
    for batch in filter(len, batches):
        is_new = np.logical_or.reduce([changes(batch[name]) for name in BILL_ORDER])
        is_new[0] = batch[:1].select(BILL_ORDER).to_pylist() != previous_key
        previous_key = batch[-1:].select(BILL_ORDER).to_pylist()
        if is_new.any():
            yield _summarize_batch(batch.filter(is_new))


def changes(values: pa.Array) -> np.ndarray:
    """Return a mask of the values that differ from the previous one; the first is always True."""
    differs = pc.not_equal(values[1:], values[:-1]).fill_null(True)
    return np.append(True, differs.to_numpy(zero_copy_only=False))


def _summarize_batch(bills: pa.RecordBatch) -> pa.RecordBatch:
    """Summarize a batch of sorted, deduplicated bills into one row per account."""
    is_account_start = changes(bills[DOCUMENT_COLUMN])
    account_ids = is_account_start.cumsum() - 1
    num_accounts = is_account_start.sum()
    dates = bills["dt_transacao"].to_numpy(zero_copy_only=False)
    months = (
        dates.astype("datetime64[M]") - np.datetime64(CALENDAR_START, "M")
    ).astype(np.int32)
    (month_starts,) = (is_account_start | changes(pa.array(months))).nonzero()
    list_offsets = np.searchsorted(
        account_ids[month_starts], np.arange(num_accounts + 1)
    ).astype(np.int32)

    status_masks = {
        streak_type: bills[f"is_{streak_type}"].to_numpy(zero_copy_only=False)
        for streak_type in _STREAK_TYPES
    }
    (valid_rows,) = (status_masks["paid"] | status_masks["unpaid"]).nonzero()
    (run_starts,) = np.diff(
        2 * account_ids[valid_rows] + status_masks["paid"][valid_rows], prepend=-1
    ).nonzero()
    run_accounts = account_ids[valid_rows[run_starts]]
    run_lengths = np.diff(run_starts, append=len(valid_rows))
    run_masks = {
        "head": np.diff(run_accounts, prepend=-1) != 0,
        "tail": np.diff(run_accounts, append=-1) != 0,
        "best": True,
    }
    summary = {name: np.zeros(num_accounts, np.int64) for name in _MERGE_EXPRESSIONS}
    np.add.at(summary["bills"], run_accounts, run_lengths)
    for streak_type in _STREAK_TYPES:
        for suffix, run_mask in run_masks.items():
            selected = run_mask & status_masks[streak_type][valid_rows[run_starts]]
            np.maximum.at(
                summary[f"{streak_type}_{suffix}"],
                run_accounts[selected],
                run_lengths[selected],
            )
    return pa.record_batch(
        {
            DOCUMENT_COLUMN: bills[DOCUMENT_COLUMN].filter(is_account_start),
            "months": pa.ListArray.from_arrays(list_offsets, months[month_starts]),
            "summary": pa.record_batch(summary).to_struct_array(),
        }
    )
