"""Test loyalty and payment streaks against a pure-Python reference. All bills are synthetic."""

import random
from collections import defaultdict
from datetime import date
from itertools import groupby

import pytest

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.operators.small_tables import create_literal_table
from payrank.operators.streaks import measure_streaks, summarize_bill_chunks
from payrank.sources.tables import DELIVERED_BILLS
from tests.support.datasets import (
    EDGE_CASE_DATES,
    PAID,
    UNPAID,
    UNPAID_DECOMPOSED,
    make_bill,
)

STREAK_TYPE_BY_STATUS = {PAID: "paid", UNPAID: "unpaid", UNPAID_DECOMPOSED: "unpaid"}


def compute_reference_streaks(bills, run_date):
    bills_by_account = defaultdict(list)
    for bill_id, document, day, _, status, _ in set(bills):
        if document is not None and day and date(2010, 1, 1) <= day <= run_date:
            bills_by_account[document].append((day, bill_id, status))
    for document, account_bills in bills_by_account.items():
        billed_months = {(day.year, day.month) for day, *_ in account_bills}
        loyalty = [0]
        for month in range(2010 * 12, run_date.year * 12 + run_date.month):
            loyalty.append(
                loyalty[-1] + 1 if (month // 12, month % 12 + 1) in billed_months else 0
            )
        kinds = [
            STREAK_TYPE_BY_STATUS[status]
            for *_, status in sorted(account_bills)
            if status in STREAK_TYPE_BY_STATUS
        ]
        runs = [("paid", 0), ("unpaid", 0)] + [
            (kind, len([*run])) for kind, run in groupby(kinds)
        ]
        longest = (
            max(n for run_kind, n in runs if run_kind == kind)
            for kind in ("paid", "unpaid")
        )
        yield document, max(loyalty), loyalty[-1], *longest, runs[-1][1] * (
            runs[-1][0] == "unpaid"
        )


def make_skewed_streak_bills():
    """Generate bills with long streaks and a hot key: one account has a third of them, on three days."""
    rng, bills, status = random.Random(5), [], PAID
    billing_dates = [
        date(2022 + i // 12, i % 12 + 1, rng.randint(1, 28)) for i in range(21)
    ]
    accounts = [rng.choice([None, "", *map(str, range(150))]) for _ in range(4_000)]
    for index, account in enumerate(sorted(accounts, key=str) + ["wholesale"] * 2_000):
        is_hot_key = account == "wholesale"
        if rng.random() < (0.004 if is_hot_key else 0.3):
            status = rng.choice([*STREAK_TYPE_BY_STATUS, PAID, None, "CANCELADO"])
        day = rng.choice(
            billing_dates[-3:] if is_hot_key else billing_dates * 3 + EDGE_CASE_DATES
        )
        bills += [make_bill(index * 7, account, status=status, day=day)] * rng.choice(
            [1, 1, 1, 2, 30]
        )
    rng.shuffle(bills)
    return bills


@pytest.mark.parametrize(
    ("batch", "run_date"), [(23, DEFAULT_RUN_DATE), (10_000, date(2023, 8, 15))]
)
def test_streaks_match_reference_for_any_batch_size(spark, configure, batch, run_date):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    bills = make_skewed_streak_bills()

    streaks_df = measure_streaks(
        create_literal_table(spark, bills, DELIVERED_BILLS.ddl), run_date
    )

    assert sorted(map(tuple, streaks_df.collect())) == sorted(
        compute_reference_streaks(bills, run_date)
    )


def test_bills_with_same_account_and_day_are_distributed_across_all_tasks(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [make_bill(bill_id, "wholesale", status=UNPAID) for bill_id in range(8_000)]
    bills_df = create_literal_table(spark, rows, DELIVERED_BILLS.ddl)

    chunk_sizes = (
        summarize_bill_chunks(bills_df, DEFAULT_RUN_DATE)
        .select("task", "summary.bills")
        .collect()
    )

    assert len(dict(chunk_sizes)) == 8 and max(dict(chunk_sizes).values()) < 1_500
    assert measure_streaks(bills_df, DEFAULT_RUN_DATE).first() == (
        "wholesale",
        1,
        0,
        0,
        8_000,
        8_000,
    )
