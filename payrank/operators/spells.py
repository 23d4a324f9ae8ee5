"""Spells (runs of consecutive paid or unpaid bills of an account) and their durations.

Bills are range-partitioned by document, date and id, so a large account can span several
partitions. Each task merges adjacent bills into fragments. All but the first and last are complete
spells, so only two rows per task are shuffled again to be merged across partition boundaries.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.streaks import BILL_ORDER, filter_bills_in_calendar, changes
from payrank.workspace import stored

# Fragment columns taken from the first bill, taken from the last bill, and summed over all bills.
_FIRST_FRAGMENT_COLUMNS = [
    DOCUMENT_COLUMN,
    "first_bill",
    "is_paid",
    "first_date",
    "opens_task",
]
_LAST_FRAGMENT_COLUMNS = ["last_bill", "last_date"]
_SUM_COLUMNS = ["bills", "cents", "excess"]

_FRAGMENT_DDL = f"""{DOCUMENT_COLUMN} string, first_bill string, is_paid boolean, first_date date,
    opens_task boolean, last_bill string, last_date date, bills bigint, cents double, excess double,
    ended_on date, closes_task boolean"""
_SPELL_COLUMNS = [
    DOCUMENT_COLUMN,
    "first_bill",
    "is_paid",
    "first_date",
    "last_date",
    "ended_on",
]


def list_spells(bills: DataFrame, run_date: date) -> DataFrame:
    """Return one row per spell: `first_bill`, status, dates, number of `bills` and total `amount`.

    `ended_on` is the date of the next bill, which has the opposite status. It is null for an
    account's last spell, which may be ongoing. Bills are deduplicated and ordered by date, then by
    id as a string. Those with another status, a null document or a date outside the calendar are
    ignored and do not end a spell. A null amount counts as 0.
    """
    valid_bills = filter_bills_in_calendar(bills, run_date).filter(
        "is_paid OR is_unpaid"
    )
    rows = valid_bills.select(*BILL_ORDER, "is_paid", "cents", "excess")
    ordered = rows.repartitionByRange(*BILL_ORDER).sortWithinPartitions(BILL_ORDER)
    fragments = stored(ordered.mapInArrow(_build_partition_fragments, _FRAGMENT_DDL))
    is_at_boundary = F.col("opens_task") | F.col("closes_task")
    complete_spells = fragments.filter(~is_at_boundary).select(
        *_SPELL_COLUMNS, *_SUM_COLUMNS
    )
    spells = complete_spells.union(
        _merge_across_partitions(fragments.filter(is_at_boundary)).select(
            complete_spells.columns
        )
    )
    return spells.selectExpr(
        *_SPELL_COLUMNS, "bills", "(cents + excess) / 100 AS amount"
    )


def compute_survival_curves(spells: DataFrame) -> DataFrame:
    """Estimate the share of spells that outlast each length, by status (Kaplan and Meier, 1958).

    Of the `spells` with exactly this many `bills`, some have `ended` and the rest are censored.
    `at_risk` counts those that reached this length and had a next bill. `end_rate` is the hazard:
    the probability that this next bill has the opposite status, or null if none is at risk.
    `survival` is the cumulative product of the probabilities of continuing.

    The windows stay small: one row per length, and n bills give under sqrt(2n) distinct lengths.
    """
    length_counts = spells.groupBy("is_paid", "bills").agg(
        F.count("*").alias("spells"), F.count("ended_on").alias("ended")
    )
    status_window = Window.partitionBy("is_paid")
    longer_spells = F.sum("spells").over(
        status_window.orderBy(F.desc("bills"))
    ) - F.col("spells")
    risk_sets = length_counts.withColumn("at_risk", longer_spells + F.col("ended"))
    hazard_rates = risk_sets.withColumn("end_rate", F.try_divide("ended", "at_risk"))
    continuation_rate = F.expr("1 - ifnull(end_rate, 0)")
    return hazard_rates.withColumn(
        "survival", F.product(continuation_rate).over(status_window.orderBy("bills"))
    )


def _merge_across_partitions(fragments: DataFrame) -> DataFrame:
    """Merge fragments of the same spell that were split by a partition boundary."""
    account_window = Window.partitionBy(DOCUMENT_COLUMN).orderBy(
        "first_date", "first_bill"
    )
    continues_spell = F.col("opens_task") & F.lag("is_paid").over(
        account_window
    ).eqNullSafe(F.col("is_paid"))
    end_date = F.when(F.col("closes_task"), F.lead("first_date").over(account_window))
    flagged = fragments.withColumns(
        {"is_new": ~continues_spell, "ended_on": F.coalesce(end_date, "ended_on")}
    )
    numbered = flagged.withColumn("spell", F.count_if("is_new").over(account_window))
    sort_key = F.struct("first_date", "first_bill")
    return numbered.groupBy(DOCUMENT_COLUMN, "spell", "is_paid").agg(
        *(
            F.min_by(name, sort_key).alias(name)
            for name in ("first_bill", "first_date")
        ),
        *(F.max_by(name, sort_key).alias(name) for name in ("last_date", "ended_on")),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def _build_partition_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield fragments, buffering each batch's last one because the next batch may continue it."""
    buffered = []
    for batch in filter(len, batches):
        bill_fragments = _bills_to_fragments(batch, opens_task=not buffered)
        carried_over = [
            fragment.select(bill_fragments.column_names) for fragment in buffered
        ]
        fragments = _merge_adjacent_fragments(
            pa.concat_batches([*carried_over, bill_fragments])
        )
        buffered = [fragments[-1:]]
        yield fragments[:-1]
    yield from buffered


def _bills_to_fragments(bills: pa.RecordBatch, opens_task: bool) -> pa.RecordBatch:
    """Convert each bill into a single-bill fragment."""
    columns = {
        name: bills[name] for name in (DOCUMENT_COLUMN, "is_paid", "cents", "excess")
    }
    for prefix in ("first", "last"):
        columns |= {
            f"{prefix}_bill": bills["id_transacao"],
            f"{prefix}_date": bills["dt_transacao"],
        }
    columns["bills"] = np.ones(len(bills), np.int64)
    columns["opens_task"] = opens_task & (np.arange(len(bills)) == 0)
    return pa.record_batch(columns)


def _merge_adjacent_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate sorted fragments and merge adjacent ones with the same account and status."""
    fragments = fragments.filter(
        np.any(
            [
                changes(fragments[name])
                for name in (DOCUMENT_COLUMN, *_LAST_FRAGMENT_COLUMNS)
            ],
            0,
        )
    )
    is_account_start = changes(fragments[DOCUMENT_COLUMN])
    (starts,) = (is_account_start | changes(fragments["is_paid"])).nonzero()
    next_starts = np.append(starts[1:], len(fragments))
    is_account_end = np.append(is_account_start, True)[next_starts]
    return pa.record_batch(
        {
            **{name: fragments[name].take(starts) for name in _FIRST_FRAGMENT_COLUMNS},
            **{
                name: fragments[name].take(next_starts - 1)
                for name in _LAST_FRAGMENT_COLUMNS
            },
            **{
                name: np.add.reduceat(fragments[name].to_numpy(), starts)
                for name in _SUM_COLUMNS
            },
            "ended_on": fragments["first_date"].take(
                pa.array(next_starts, mask=is_account_end)
            ),
            "closes_task": next_starts == len(fragments),
        }
    )
