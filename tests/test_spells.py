"""Tests for spells and survival curves against reference results. All bills are synthetic."""

import random
from datetime import date
from itertools import groupby

import pytest

from payrank.conventions import DEFAULT_RUN_DATE, PAID, UNPAID
from payrank.operators.small_tables import create_literal_table
from payrank.operators.spells import list_spells, compute_survival_curves
from payrank.sources.tables import BILLS


def make_long_spell_bills():
    """Generate small accounts with short spells and a large account whose spells span partitions."""
    rng, bills, status = random.Random(8), [], PAID
    documents = [rng.choice([None, "", *map(str, range(90))]) for _ in range(900)]
    for bill_id, document in enumerate(documents + ["wholesale"] * 900):
        if bill_id in (1_000, 1_001, 1_700) or bill_id < 900 and rng.random() < 0.4:
            status = PAID if status == UNPAID else UNPAID
        month = rng.randint(1, 11) if bill_id < 900 else bill_id // 200
        recorded_status = rng.choice([status] * 8 + [None, "CANCELADO"])
        amount = rng.choice([None, 0.25, 7.0])
        row = (f"{bill_id:04}", document, date(2023, month, 1), amount, recorded_status)
        bills += [row] * rng.choice([1, 1, 1, 2, 20])
    rng.shuffle(bills)
    return bills


def compute_reference_spells(bills):
    valid_bills = {
        row for row in bills if row[1] is not None and row[4] in (PAID, UNPAID)
    }
    rows = [
        (document, bill_date, bill_id, amount, status)
        for bill_id, document, bill_date, amount, status in valid_bills
    ]
    sorted_rows = sorted(row for row in rows if row[1] <= DEFAULT_RUN_DATE)
    for document, customer_rows in groupby(sorted_rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(customer_rows, lambda row: row[4])]
        for run, ended_on in zip(
            runs, [*(next_run[0][1] for next_run in runs[1:]), None]
        ):
            _, dates, bill_ids, amounts, statuses = zip(*run)
            total = sum(filter(None, amounts), 0.0)
            yield document, bill_ids[0], PAID in statuses, dates[0], dates[
                -1
            ], ended_on, len(run), total


def test_spells_are_merged_across_partition_and_batch_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    bills = make_long_spell_bills()

    spells = list_spells(
        create_literal_table(spark, bills, BILLS.ddl), DEFAULT_RUN_DATE
    ).collect()

    assert sorted(map(tuple, spells)) == sorted(compute_reference_spells(bills))
    assert max(spell.bills for spell in spells) > 500


def test_censored_spell_is_at_risk_only_while_next_bill_is_observed(spark):
    end_date = date(2023, 5, 1)
    unpaid_spells = [(1, end_date), (1, end_date), (1, None), (2, end_date), (4, None)]
    rows = [(False, *spell) for spell in unpaid_spells] + [(True, 3, end_date)]
    spells_df = create_literal_table(
        spark, rows, "is_paid boolean, bills bigint, ended_on date"
    )

    assert sorted(map(tuple, compute_survival_curves(spells_df).collect())) == [
        (False, 1, 3, 2, 4, 0.5, 0.5),
        (False, 2, 1, 1, 2, 0.5, pytest.approx(0.25)),
        (False, 4, 1, 0, 0, None, pytest.approx(0.25)),
        (True, 3, 1, 1, 1, 1.0, 0.0),
    ]
