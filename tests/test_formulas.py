"""Tests for user-defined indicator formulas."""

import pytest

from payrank.errors import InputError
from payrank.plans.scores import formula_score


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        ("count(*)", "must start with a name"),
        ("Largest_Debt = count(*)", "must start with a name"),
        ("num_score = count(*)", "must start with a name"),
        ("plain = amount", "plain is no numeric aggregate"),
        ("typo = sum(amuont)", "typo is no numeric aggregate"),
        ("open = sum(", "open is no numeric aggregate"),
    ],
)
def test_invalid_formula_fails_fast_with_descriptive_error(
    spark, data, definition, complaint
):
    with pytest.raises(InputError, match=complaint):
        formula_score(spark, data.path, higher=[definition])
