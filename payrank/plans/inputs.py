"""Intermediate tables shared as inputs by many plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.custom_indicators import (
    CustomIndicator,
    compute_custom_indicators,
    read_custom_indicators,
)
from payrank.operators.discounts import apply_overrides, price_offers, suggest_rates
from payrank.operators.features import (
    select_feature_vectors,
    with_categories,
    with_features,
)
from payrank.operators.indicators import filter_registered, compute_indicators
from payrank.operators.persons import select_registered_documents
from payrank.operators.profiles import Profile, assign_profiles, read_profiles
from payrank.operators.scoring import add_points, add_score
from payrank.sources.tables import (
    BILLS,
    DISCOUNT_OVERRIDES,
    DISCOUNT_RULES,
    FINANCIAL_HEALTH,
    INDICATOR_SPECS,
    PERSON_RAW,
    SEGMENT_PROFILES,
    publish,
)
from payrank.sources.workbooks import parse_workbooks, read_uploads


def read_raw_register(
    spark: SparkSession, data_dir: str, job_dir: str, workbooks: bool
) -> DataFrame:
    """Read raw person records from the source table or, if `workbooks` is set, uploaded workbooks.

    Workbooks that fail to parse are recorded in `quarantine`.
    """
    if not workbooks:
        return PERSON_RAW.read(spark, data_dir)
    parsed = parse_workbooks(read_uploads(spark, data_dir))
    publish(parsed.quarantine, f"{job_dir}/quarantine")
    return parsed.persons


def read_registered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document of every row in the person register."""
    return select_registered_documents(PERSON_RAW.read(spark, data_dir))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document of every customer, meaning anyone both registered and billed."""
    billed_documents = BILLS.read(spark, data_dir).select(DOCUMENT_COLUMN).distinct()
    return filter_registered(
        billed_documents, read_registered_documents(spark, data_dir)
    )


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five indicators."""
    return filter_registered(
        compute_indicators(BILLS.read(spark, data_dir)),
        read_registered_documents(spark, data_dir),
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's indicators, points, total and score."""
    return add_score(indicators(spark, data_dir))


def load_custom_indicators(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, list[CustomIndicator]]:
    """Return each customer's user-defined indicator values, along with the definitions."""
    definitions = read_custom_indicators(INDICATOR_SPECS.read(spark, data_dir))
    values = compute_custom_indicators(
        BILLS.read(spark, data_dir), definitions, run_date
    )
    return (
        filter_registered(values, read_registered_documents(spark, data_dir)),
        definitions,
    )


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's feature vector of five indicator points."""
    return select_feature_vectors(add_points(indicators(spark, data_dir)))


def categorized(df: DataFrame, data_dir: str, run_date: date) -> DataFrame:
    """Enrich the given customers with gender, age band, state and market debt."""
    spark = df.sparkSession
    persons = PERSON_RAW.read(spark, data_dir)
    financial_health = FINANCIAL_HEALTH.read(spark, data_dir)
    return with_categories(df, persons, financial_health, run_date)


def load_profiles(spark: SparkSession, data_dir: str) -> list[Profile]:
    """Load the stored segment profiles."""
    return read_profiles(SEGMENT_PROFILES.read(spark, data_dir))


def build_suggestions(scored: DataFrame, data_dir: str) -> DataFrame:
    """Add the nearest profile and suggested discount rate to scored customers."""
    spark = scored.sparkSession
    segmented = assign_profiles(with_features(scored), load_profiles(spark, data_dir))
    return suggest_rates(segmented, DISCOUNT_RULES.read(spark, data_dir))


def build_offers(scored: DataFrame, data_dir: str) -> DataFrame:
    """Build the suggested rates, apply manual overrides and price each settlement offer."""
    overrides = DISCOUNT_OVERRIDES.read(scored.sparkSession, data_dir)
    return price_offers(apply_overrides(build_suggestions(scored, data_dir), overrides))


def load_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score, profile, rates and settlement offer."""
    return build_offers(scores(spark, data_dir), data_dir)
