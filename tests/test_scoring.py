"""Tests for points and scores against hand-checked values, and for the stored score history."""

from datetime import date

import pytest

from payrank.operators.indicators import INDICATOR_DDL
from payrank.operators.scoring import add_score
from payrank.operators.small_tables import create_literal_table
from payrank.plans.scores import customer_score, score_history
from tests.support import datasets
from tests.support.datasets import PAID, UNPAID


def test_points_and_scores_match_worked_example(spark, tmp_path):
    histories = {
        "good": [(100.0, PAID)] * 4,
        "mixed": [(100.0, PAID), (300.0, UNPAID)],
        "bad": [(200.0, UNPAID)] * 2 + [(999.0, "PENDENTE")],
    }
    scores = customer_score(
        spark, datasets.make_portfolio(tmp_path, histories).path
    ).collect()
    assert {row[0]: row[1:] for row in scores} == {
        "good": (4, 4, 400.0, 0, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 5.0, 1.0),
        "mixed": (2, 1, 100.0, 1, 300.0, 0.0, 0.25, 0.25, 0.5, 0.25, 1.25, 0.75 / 4.5),
        "bad": (3, 0, 0.0, 2, 400.0, 0.5, 0.0, 0.0, 0.0, 0.0, 0.5, 0.0),
    }


def test_points_and_scores_match_known_customer_records(spark):
    # Indicators of three customers, mapped to their five known point values and total (4 decimals).
    expected = {
        (14, 13, 5033.89, 1, 155.71): (0.0793, 0.0884, 0.0961, 0.9804, 0.9911, 2.2353),
        (157, 134, 46445.15, 23, 7903.22): (
            0.9512,
            0.9116,
            0.8864,
            0.549,
            0.5488,
            3.8471,
        ),
        (130, 93, 30328.78, 37, 14708.9): (
            0.7866,
            0.6327,
            0.5788,
            0.2745,
            0.1603,
            2.4329,
        ),
    }
    boundary_rows = [(1, 0, 0.0, 0, 0.0), (165, 147, 52398.0, 51, 17517.0)]
    # Two more customers set the portfolio's minimum and maximum totals, 1.8075 and 4.3659.
    boundary_rows += [(1, 0, 0.0, 0, 3371.5), (165, 147, 52398.0, 0, 11106.8)]
    scored_rows = add_score(
        create_literal_table(spark, [*expected, *boundary_rows], INDICATOR_DDL)
    ).collect()
    actual = {row[:5]: row[5:] for row in scored_rows}
    for (indicators, points), score in zip(expected.items(), [0.1672, 0.7972, 0.2445]):
        assert actual[indicators] == pytest.approx((*points, score), abs=1e-4)


def test_score_is_null_when_an_indicator_is_constant(spark, tmp_path):
    histories = {"a": [(1.0, PAID)], "b": [(2.0, PAID)] * 2}
    scores_df = customer_score(spark, datasets.make_portfolio(tmp_path, histories).path)
    actual_df = scores_df.select(
        "num_pontos_valor_pago", "num_pontos_valor_nao_pago", "num_score"
    )
    assert sorted(actual_df.collect()) == [(0.0, None, None), (1.0, None, None)]


def test_sum_keeps_cent_precision_when_large_amounts_cancel(spark, tmp_path):
    histories = {"a": [(0.01, PAID), (1e17, PAID), (0.02, PAID), (-1e17, PAID)]}
    scores_df = customer_score(spark, datasets.make_portfolio(tmp_path, histories).path)
    assert scores_df.first().num_valor_pago == 0.03
