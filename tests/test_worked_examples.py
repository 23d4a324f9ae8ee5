"""Tests against hand-calculated results for three synthetic customers.

        points                       score  nearest profile
good    1    1     1     1    1      1      veteran (OURO)
mixed   0    0.25  0.25  0.5  0.25   1/6    debtor (BRONZE)
bad     0.5  0     0     0    0      0      debtor (BRONZE)
"""

from datetime import date, datetime

import pytest
from pytest import approx

from payrank.plans import billing, discounts, offer_jobs, scores
from payrank.sources.tables import PERSON_RAW
from tests.support import datasets
from tests.support.comparing import json_lines
from tests.support.datasets import (
    PAID,
    UNPAID,
    UNPAID_DECOMPOSED,
    make_bill,
    make_change_event,
    person,
)
from tests.support.workbooks import make_workbook

BILLS = [
    *(make_bill(bill_id, "good") for bill_id in range(4)),
    make_bill(4, "mixed"),
    make_bill(5, "mixed", 300.0, UNPAID),
    make_bill(6, "bad", 200.0, UNPAID),
    make_bill(7, "bad", 200.0, UNPAID_DECOMPOSED),
    make_bill(8, "bad", 999.0, "PENDENTE"),
]

# The override for "good" is withdrawn; the one for "bad" is not replaced by the later invalid rate.
OVERRIDES = [
    (4, "good", 0.2, datetime(2023, 10, 1)),
    (3, "good", None, datetime(2023, 10, 2)),
    (2, "bad", 0.25, datetime(2023, 10, 1)),
    (1, "bad", 15.0, datetime(2023, 10, 2)),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, *args, **tables):
        persons = [
            person("good", state="aa"),
            person("mixed", "Bia"),
            person("bad", state=None),
        ]
        default_tables = dict(
            person_raw=persons, billing_transactions=BILLS, discount_overrides=OVERRIDES
        )
        data = datasets.build(tmp_path / "tables", **default_tables | tables)
        return sorted(map(tuple, plan(spark, data.path, *args).collect()))

    return run_plan


def test_suggested_discount_uses_first_matching_rule(run):
    assert run(discounts.suggested_discount) == [
        ("bad", 0.0, "BRONZE", None, None),
        ("good", 1.0, "OURO", 2, 0.45),
        ("mixed", approx(1 / 6), "BRONZE", 4, 0.05),
    ]


def test_valid_manual_override_takes_precedence_in_offer_price(run):
    assert run(discounts.effective_discount) == [
        ("bad", "BRONZE", None, 0.25, 0.25, "manual", 400.0, 300.0),
        ("good", "OURO", 0.45, None, 0.45, "suggested", 0.0, 0.0),
        ("mixed", "BRONZE", 0.05, None, 0.05, "suggested", 300.0, 285.0),
    ]


def test_worklist_contains_only_debtors_ranked_by_debt_descending(run):
    assert [(*row[:4], *row[-3:]) for row in run(discounts.negotiation_worklist)] == [
        ("BRONZE", 1, "bad", "Ana B Teste", 400.0, 0.25, 300.0),
        ("BRONZE", 2, "mixed", "Bia B Teste", 300.0, 0.05, 285.0),
    ]


def test_strict_summary_propagates_nulls_only_to_affected_aggregates(run):
    bills_with_nulls = [
        make_bill(9, "good", 1.0, None),
        make_bill(10, "mixed", None),
        make_bill(11, "bad", None, "PENDENTE"),
    ]
    assert run(
        billing.customer_summary_strict, billing_transactions=BILLS + bills_with_nulls
    ) == [
        ("bad", 4, 0, 0.0, 2, 400.0),
        ("good", 5, None, None, None, None),
        ("mixed", 3, 2, None, 1, 300.0),
    ]


def test_custom_indicators_filter_by_status_and_age(run):
    # All bills are 1,368 days old.
    specs = [
        ("owed", "count", UNPAID_DECOMPOSED, 1369, False),
        ("young", "mean", None, 1368, True),
    ]
    assert run(scores.custom_indicator_points, indicator_specs=specs) == [
        ("bad", "owed", 2.0, 0.0),
        ("bad", "young", None, None),
        ("good", "owed", 0.0, 1.0),
        ("good", "young", None, None),
        ("mixed", "owed", 1.0, 0.5),
        ("mixed", "young", None, None),
    ]


def test_scores_are_normalized_per_state(run):
    assert run(scores.score_by_state) == [
        ("bad", "NA", 0.0, None, None),
        ("good", "AA", 1.0, 5.0, 1.0),
        ("mixed", "AA", approx(1 / 6), 0.0, 0.0),
    ]


def test_settling_bill_increases_score(run):
    updates = [make_change_event(1, make_bill(5, "mixed", 300.0, PAID), minute=0)]
    assert run(scores.score_change_after_updates, billing_updates=updates) == [
        ("bad", 400.0, 400.0, 0.0, 0.0, "same"),
        ("good", 0.0, 0.0, 1.0, 1.0, "same"),
        ("mixed", 300.0, 0.0, approx(1 / 6), approx(2 / 3), "up"),
    ]


def test_backtest_scores_historical_bills_and_evaluates_on_holdout(run):
    holdout = [("good", PAID), ("bad", PAID), ("bad", UNPAID)]
    bills = [
        make_bill(9 + i, document, 9e3, status, date(2023, 1, 1))
        for i, (document, status) in enumerate(holdout)
    ]
    assert run(scores.score_backtest, billing_transactions=BILLS + bills) == [
        (1, 1, 1.0, 1, 0, 0.0),
        (4, 1, approx(1 / 6), 0, 0, None),
        (7, 1, 0.0, 2, 1, 0.5),
    ]


def make_uploads(*persons):
    contents = [make_workbook([PERSON_RAW.columns, *persons]), None]
    return [
        (file_id, "persons.xlsx", datetime(2023, 9, 1), content)
        for file_id, content in enumerate(contents)
    ]


def test_refresh_issues_keeps_and_withdraws_offers_idempotently(spark, run, tmp_path):
    updates = [
        make_change_event(1, make_bill(5, "mixed", 300.0, PAID), minute=0),
        make_change_event(2, make_bill(9, "new", 100.0, UNPAID), minute=0),
    ]
    tables = {
        "person_workbooks": make_uploads(person("new", "Caio"), person("bad", "Dora")),
        "billing_transactions": BILLS + BILLS[5:7],
        "billing_updates": updates * 2,
    }
    job = offer_jobs.portfolio_refresh_job
    output_dir = f"{tmp_path}/out"

    first_result = run(job, output_dir, **tables)

    assert run(job, output_dir, **tables) == first_result
    assert [(*row[:2], *row[6:]) for row in first_result] == [
        ("bad", "Dora B Teste", 0.25, 400.0, 300.0, 0.25, 400.0, "keep"),
        ("good", "Ana B Teste", 0.45, 0.0, 0.0, 0.45, 0.0, "none"),
        ("mixed", "Bia B Teste", 0.3, 0.0, 0.0, 0.05, 300.0, "withdraw"),
        ("new", "Caio B Teste", 0.1, 100.0, 90.0, None, None, "issue"),
    ]
    exported = json_lines(tmp_path / "out" / "offers")
    assert sorted(offer["action"] for offer in exported) == ["issue", "withdraw"]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1

    tables["billing_updates"].append(
        make_change_event(3, make_bill(6, "bad", 250.0, UNPAID), minute=1)
    )
    repriced, *_ = run(job, output_dir, **tables)
    assert repriced[7:] == (450.0, 337.5, 0.25, 400.0, "reprice")


def test_new_customers_are_scored_using_only_persisted_model(run, tmp_path):
    bills = [
        make_bill(9, "rich", 800.0),
        *(make_bill(10 + i, "rich", 0.0) for i in range(3)),
    ]
    bills += [
        make_bill(20, "firm", 0.0),
        make_bill(21, "firm", 200.0, UNPAID),
        make_bill(22, "unknown"),
    ]
    tables = {
        "person_workbooks": make_uploads(
            person("rich"), person("rich"), person("good")
        ),
        "manual_customers": [("firm", "Firma", None, None, None)],
    }
    expected = [
        (
            "firm",
            0.0,
            0.25,
            0.0,
            0.5,
            0.5,
            1.25,
            approx(1 / 6),
            False,
            4,
            "BRONZE",
            0.05,
        ),
        ("rich", 1.0, 1.0, 2.0, 1.0, 1.0, 6.0, 1.0, True, 7, "OURO", 0.45),
    ]

    job = offer_jobs.newcomer_scoring_job
    output_dir = f"{tmp_path}/out"
    assert (
        run(job, output_dir, billing_transactions=BILLS + bills, **tables) == expected
    )
    assert (
        run(
            job, output_dir, f"{output_dir}/model", billing_transactions=bills, **tables
        )
        == expected
    )
    assert len(json_lines(f"{output_dir}/newcomers")) == 2
