"""Standard, extended, user-defined and historical customer scores, and related reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import DEFAULT_RUN_DATE, DOCUMENT_COLUMN
from payrank.functions.dates import get_year_end_dates
from payrank.operators.custom_indicators import (
    unpivot_points,
    score_on_available_points,
)
from payrank.operators.features import with_demographics
from payrank.operators.formulas import (
    HIGHER_IS_BETTER_FORMULAS,
    LOWER_IS_BETTER_FORMULAS,
    score_by_formulas,
)
from payrank.operators.history import compute_indicators_as_of
from payrank.operators.indicators import (
    INDICATOR_COLUMNS,
    filter_registered,
    compute_indicators,
    to_indicators,
)
from payrank.operators.ledger import compute_totals_before_and_after
from payrank.operators.reports import (
    backtest,
    compare_with_bureau,
    summarize_demographics,
    estimate_quantiles,
)
from payrank.operators.scoring import (
    SCORE,
    TOTAL,
    add_points,
    add_score,
    add_score_per_group,
    compare_scores,
    rank_scores,
    score_with_loyalty,
)
from payrank.operators.streaks import score_with_streaks
from payrank.plans import inputs
from payrank.sources.tables import (
    BILL_CHANGES,
    BILLS,
    FINANCIAL_HEALTH,
    PERSON_RAW,
    replace_partitions,
)
from payrank.workspace import resolve_output_folder, run_concurrently


def customer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every registered customer from 0 (critical) to 1 (excellent)."""
    return inputs.scores(spark, data_dir)


def billing_only_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every billed account using only the bills, for users without a person register."""
    return add_score(compute_indicators(BILLS.read(spark, data_dir)))


def custom_indicator_points(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute user-defined indicators and scale each to points in its configured direction."""
    indicators, definitions = inputs.load_custom_indicators(spark, data_dir, run_date)
    return unpivot_points(add_points(indicators, definitions), definitions)


def custom_indicator_score(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score customers on user-defined indicators instead of the standard five."""
    indicators, definitions = inputs.load_custom_indicators(spark, data_dir, run_date)
    return score_on_available_points(add_points(indicators, definitions), definitions)


def ltv_tenure_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers on the standard five indicators plus lifetime value and loyalty time."""
    bills = BILLS.read(spark, data_dir)
    financial_health = FINANCIAL_HEALTH.read(spark, data_dir)
    return score_with_loyalty(
        bills, inputs.read_registered_documents(spark, data_dir), financial_health
    )


def formula_score(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    higher: Sequence[str] = HIGHER_IS_BETTER_FORMULAS,
    lower: Sequence[str] = LOWER_IS_BETTER_FORMULAS,
) -> DataFrame:
    """Score customers on indicators defined as `name = SQL aggregate over bills`.

    Higher values are better for the formulas in `higher`, and lower values for those in `lower`.
    """
    bills = BILLS.read(spark, data_dir)
    persons = inputs.read_registered_documents(spark, data_dir)
    return score_by_formulas(bills, persons, run_date, higher, lower)


def streak_score(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Extend the score with continuous tenure, longest paid streak and current unpaid streak."""
    bills = BILLS.read(spark, data_dir)
    return score_with_streaks(
        bills, inputs.read_registered_documents(spark, data_dir), run_date
    )


def score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    cutoffs: Sequence[date] = (),
) -> DataFrame:
    """Backfill score snapshots as of each cutoff, by default every year-end and the run date.

    Writes `score_history`, partitioned by cutoff. Partitions for other cutoffs are preserved.
    """
    cutoffs = cutoffs or get_year_end_dates(run_date)
    persons = inputs.read_registered_documents(spark, data_dir)
    indicators = compute_indicators_as_of(BILLS.read(spark, data_dir), persons, cutoffs)
    scored = add_score_per_group(indicators, "as_of")
    snapshots = scored.select(
        "as_of", DOCUMENT_COLUMN, *INDICATOR_COLUMNS, TOTAL, SCORE
    )
    path = f"{resolve_output_folder(spark, output_dir, 'score_history')}/score_history"
    return replace_partitions(snapshots, path, "as_of", cutoffs)


def score_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers relative to others in their state, and include their overall score."""
    scored = inputs.scores(spark, data_dir)
    enriched = with_demographics(
        scored, PERSON_RAW.read(spark, data_dir), DEFAULT_RUN_DATE
    )
    indicators = enriched.selectExpr(
        DOCUMENT_COLUMN, "nm_uf", f"{SCORE} AS overall", *INDICATOR_COLUMNS
    )
    return add_score_per_group(indicators, "nm_uf").selectExpr(
        DOCUMENT_COLUMN,
        "nm_uf",
        f"overall AS {SCORE}",
        f"{TOTAL} AS state_total",
        f"{SCORE} AS state_score",
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by descending score and assign deciles."""
    return rank_scores(inputs.scores(spark, data_dir))


def score_change_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's debt and score before and after applying the bill changes."""
    persons = inputs.read_registered_documents(spark, data_dir)
    totals_before, totals_after = compute_totals_before_and_after(
        BILLS.read(spark, data_dir), BILL_CHANGES.read(spark, data_dir)
    )

    def score_totals(totals: DataFrame) -> DataFrame:
        return add_score(filter_registered(to_indicators(totals), persons))

    return compare_scores(
        *run_concurrently(
            spark,
            lambda: score_totals(totals_before),
            lambda: score_totals(totals_after),
        )
    )


def demographic_score_profile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarize score and debt by gender, age band and state."""
    persons = PERSON_RAW.read(spark, data_dir)
    return summarize_demographics(
        with_demographics(inputs.scores(spark, data_dir), persons, run_date)
    )


def bureau_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score and payment history with the credit bureau's score and debt flag."""
    return compare_with_bureau(
        inputs.scores(spark, data_dir), FINANCIAL_HEALTH.read(spark, data_dir)
    )


def score_backtest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Backtest the previous year-end's score deciles against subsequent, out-of-sample payments."""
    bills = BILLS.read(spark, data_dir)
    persons = inputs.read_registered_documents(spark, data_dir)
    return backtest(bills, persons, date(run_date.year - 1, 12, 31), run_date)


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each indicator and the score, for binning and outlier detection."""
    return estimate_quantiles(
        inputs.scores(spark, data_dir), [*INDICATOR_COLUMNS, SCORE]
    )
