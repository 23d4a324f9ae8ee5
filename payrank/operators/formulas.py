"""User-defined indicators written as SQL aggregates over an account's bills.

A formula can reference the bill columns plus `is_paid`, `is_unpaid`, `amount` (rounded to cents,
null unless finite) and `age` (days before the run date). All formulas are evaluated in one pass.
They run with the job's privileges, so they are passed as job arguments and never read from a table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.errors import InputError
from payrank.functions.numbers import finite_or_null
from payrank.operators.custom_indicators import sum_available_points
from payrank.operators.indicators import Indicator, classify_bills, filter_registered
from payrank.operators.scoring import SCORE, TOTAL, add_points, scale_total

HIGHER_IS_BETTER_FORMULAS = (
    "paid_share = try_divide(count_if(is_paid), count_if(is_paid OR is_unpaid))",
)
LOWER_IS_BETTER_FORMULAS = (
    "largest_debt = max(IF(is_unpaid, amount, 0))",
    "recent_misses = count_if(is_unpaid AND age BETWEEN 0 AND 364)",
)


def score_by_formulas(
    bills: DataFrame,
    persons: DataFrame,
    run_date: date,
    higher_is_better: Sequence[str] = HIGHER_IS_BETTER_FORMULAS,
    lower_is_better: Sequence[str] = LOWER_IS_BETTER_FORMULAS,
) -> DataFrame:
    """Evaluate each `name = aggregate` formula per customer, and add total points and the score.

    Values that are null, non-finite or constant across all customers contribute no points.
    """
    enriched_bills = classify_bills(bills).withColumns(
        {
            "amount": F.expr("IF(has_amount, (cents + excess) / 100, NULL)"),
            "age": F.datediff(F.lit(run_date), "dt_transacao"),
        }
    )
    grouped = enriched_bills.groupBy(DOCUMENT_COLUMN)
    indicators = {}
    aggregates = []
    for index, definition in enumerate([*higher_is_better, *lower_is_better]):
        name, _, formula = map(str.strip, definition.partition("="))
        if not name.isidentifier() or name.lower() in (
            DOCUMENT_COLUMN,
            TOTAL,
            SCORE,
            *indicators,
        ):
            raise InputError(
                f"{definition!r} must start with a name of its own and an equals sign"
            )
        indicators[name.lower()] = indicator = Indicator(
            f"formula_{index}", index < len(higher_is_better)
        )
        try:
            aggregates.append(F.expr(formula).cast("double").alias(indicator.column))
            grouped.agg(aggregates[-1])
        except (AnalysisException, ParseException) as error:
            raise InputError(
                f"{name} is no numeric aggregate: {error.getMessage()}"
            ) from None

    finite_columns = {
        indicator.column: finite_or_null(indicator.column)
        for indicator in indicators.values()
    }
    values = filter_registered(
        grouped.agg(F.count("*"), *aggregates), persons
    ).withColumns(finite_columns)
    points = add_points(values, list(indicators.values()))
    scored = scale_total(points, sum_available_points(list(indicators.values())))
    aliased_columns = (
        F.col(indicator.column).alias(name) for name, indicator in indicators.items()
    )
    return scored.select(DOCUMENT_COLUMN, *aliased_columns, TOTAL, SCORE)
