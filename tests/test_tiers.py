"""Test that tiers satisfy their invariants and match the optimal breaks found by brute force."""

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from payrank.conventions import TIER_LABELS
from payrank.operators.indicators import Indicator
from payrank.operators.small_tables import create_literal_table
from payrank.operators.tiers import add_tiers
from payrank.plans import tiers
from tests.support import brute_force, datasets, laws
from tests.support.comparing import records

PORTFOLIOS = ["sf0.01", "awkward", "stretched", "two_kinds", "identical", "empty"]
on_all_portfolios = pytest.mark.datasets(*PORTFOLIOS)


def get_tier_rank(label):
    return TIER_LABELS.index(label) + 1


def compute_tier_ranks(spark, values, num_tiers):
    df = create_literal_table(spark, [(value,) for value in values], "num_value double")
    tiered_df = add_tiers(
        df, range(1, num_tiers + 1), [Indicator("value", higher_is_better=False)]
    )
    return np.array([rank for _, rank in tiered_df.collect()])


@pytest.mark.parametrize("seed", range(3))
def test_tiers_minimize_sum_of_squares(spark, seed):
    values = np.sort(np.random.default_rng(seed).lognormal(size=40).round(1))

    def compute_cost(labels):
        return brute_force.sum_of_squares(values, labels)

    min_cost = min(
        compute_cost(np.searchsorted(breaks, values))
        for breaks in combinations(np.unique(values), 2)
    )
    assert compute_cost(compute_tier_ranks(spark, values, 3)) == pytest.approx(min_cost)


@pytest.mark.parametrize("outliers", [[], [1e15], [-1e15, 1e9]])
@pytest.mark.parametrize("count", [1, 3, 7])
def test_tiers_converge_exactly_on_large_input_with_outliers(spark, count, outliers):
    values = [*np.random.default_rng(1).gamma(2, 500, 30_000).round(2), *outliers]
    laws.assert_valid_tiers(
        values, compute_tier_ranks(spark, values, count), count, higher_is_better=False
    )


@pytest.mark.datasets("two_kinds")
def test_migration_marks_all_customers_new_without_prior_bills(spark, data):
    migrations_df = tiers.tier_migration(spark, data.path, run_date=date(2020, 6, 30))
    assert [row[-3:] for row in migrations_df.collect()] == [(None, None, "new")] * 20
