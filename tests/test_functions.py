"""Edge case tests for individual column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from payrank.functions import dates, draws, numbers, text
from payrank.operators.small_tables import create_literal_table
from tests.support.datasets import INFINITY, NAN


@pytest.fixture
def check(spark):
    def assert_results(expression, data_type, cases):
        input_df = create_literal_table(
            spark, [(value,) for value, _ in cases], f"x {data_type}"
        )
        assert [actual for (actual,) in input_df.select(expression).collect()] == [
            y for _, y in cases
        ]

    return assert_results


def test_to_cents_rounds_half_away_from_zero(check):
    cases = [
        (19.99, 1999),
        (0.125, 13),
        (-0.125, -13),
        (1.005, 101),
        (2.674999, 267),
        (1e20, 1e22),
    ]
    null_cases = [(amount, None) for amount in (None, NAN, INFINITY, -INFINITY)]
    check(numbers.to_cents("x"), "double", cases + null_cases)


def test_round_half_even_rounds_ties_to_even(check):
    cases = [
        (0.03125, 0.0312),
        (0.09375, 0.0938),
        (0.549, 0.549),
        (1e305, 1e305),
        (NAN, None),
    ]
    check(numbers.round_half_even("x", 4), "double", cases)


def test_deterministic_sum_is_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("sin(id) * 1000 AS x")
    sums = {
        df.repartition(n).agg(numbers.deterministic_sum("x")).first()[0]
        for n in (1, 3, 17)
    }
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(df.agg(F.sum("x")).first()[0], abs=1e-8)


def test_parse_leading_date_parses_only_valid_prefixes(check):
    valid = ["1/5/1990", "01/05/1990", "01/05/1990 10:00:00", "1/5/19901"]
    invalid = [
        "2/30/1990",
        "25/12/1979",
        "7/4/86",
        "1984-07-19",
        " 1/5/1990",
        "1/1/0000",
        "",
        None,
    ]
    cases = [(value, date(1990, 1, 5)) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(
        dates.parse_leading_date("x"),
        "string",
        [*cases, ("2/29/2000", date(2000, 2, 29))],
    )


def test_age_uses_365_day_years(check):
    cases = [
        (date(2023, 9, 30), 0),
        (date(2023, 10, 1), -1),
        (date(1983, 10, 5), 40),
        (None, None),
    ]
    check(dates.age_in_years(F.col("x"), date(2023, 9, 30)), "date", cases)


def test_calendar_is_derived_from_run_date():
    assert dates.count_calendar_months(date(2023, 9, 30)) == 165
    assert dates.get_year_end_dates(date(2011, 12, 31)) == [
        date(2010, 12, 31),
        date(2011, 12, 31),
    ]
    assert dates.subtract_one_year(date(2024, 2, 29)) == date(2023, 2, 28)
    with pytest.raises(ValueError):
        dates.count_calendar_months(date(2009, 12, 31))


def test_normalize_nfc_composes_combining_marks(check):
    cases = [
        ("NA\u0303O", "NÃO"),
        ("e\u0302\u0323", "ệ"),
        ("a", "a"),
        ("", ""),
        (None, None),
    ]
    check(text.normalize_nfc(F.col("x")), "string", cases)


def test_is_blank_matches_only_null_empty_or_spaces(check):
    cases = [(None, True), ("", True), ("  ", True), ("\t", False), (" a", False)]
    check(text.is_blank("x"), "string", cases)


def test_weighted_choice_frequencies_match_weights(spark):
    choice = draws.weighted_choice(
        draws.seeded_hash(1, "test", "id"), {"a": 1, "b": 3, "c": 6}
    )
    counts = dict(spark.range(100_000).groupBy(choice).count().collect())
    assert counts == pytest.approx({"a": 10_000, "b": 30_000, "c": 60_000}, abs=700)


def test_equals_nfc_matches_canonically_equivalent_strings(check):
    variants = ["ệ", "ệ", "ệ", "ệ", "ệ"]
    for suffix, alt_suffix in [(".K", ".K"), (".ÇÃÉ", ".ÇÃÉ")]:
        cases = [
            (head + tail, True) for head in variants for tail in (suffix, alt_suffix)
        ]
        cases += [(f"ê{suffix}", False), (f"ệ{suffix}\n", False), (None, None)]
        check(text.equals_nfc("x", variants[1] + suffix), "string", cases)
