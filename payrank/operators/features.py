"""Per-customer clustering features: a vector of points and four categorical columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.errors import InputError
from payrank.functions.text import normalize_nfc, or_missing
from payrank.operators.indicators import INDICATORS, Indicator
from payrank.operators.persons import normalize_persons_wide

FEATURES = "features"
CATEGORY_COLUMNS = ["nm_genero", "age_band", "nm_uf", "market_debt"]

# Age band labels, keyed by inclusive lower bound.
AGE_BANDS = {0: "0-29", 30: "30-44", 45: "45-59", 60: "60+"}


def with_features(
    points: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Assemble the points into a feature vector. Null points (constant indicators) become 0."""
    elements = ", ".join(
        f"coalesce({indicator.points}, 0D)" for indicator in indicators
    )
    return points.withColumn(
        FEATURES, F.expr(f"array({elements})").cast("array<double>")
    )


def select_feature_vectors(points: DataFrame) -> DataFrame:
    """Select only each customer's document and feature vector."""
    return with_features(points).select(DOCUMENT_COLUMN, FEATURES)


def require_unique_key(df: DataFrame, key: str = DOCUMENT_COLUMN) -> None:
    """Raise `InputError` if the key column has null or duplicate values."""
    invalid_keys = df.groupBy(key).count().filter(f"count > 1 OR {key} IS NULL")
    if not invalid_keys.isEmpty():
        raise InputError(
            f"{invalid_keys.count()} value(s) of {key} are null or repeated"
        )


def with_demographics(
    customers: DataFrame, raw_persons: DataFrame, run_date: date
) -> DataFrame:
    """Add gender, age band and state, each from the customer's minimum non-null value, or NA."""
    demographics = (
        normalize_persons_wide(raw_persons, run_date)
        .groupBy(DOCUMENT_COLUMN)
        .agg(
            F.expr("min(nm_genero) AS gender"),
            F.expr("min(num_idade) AS age"),
            F.expr("min(upper(nm_uf)) AS state"),
        )
    )
    bands_descending = reversed(AGE_BANDS.items())
    when_clauses = " ".join(
        f"WHEN age >= {min_age} THEN '{band}'" for min_age, band in bands_descending
    )
    return customers.join(demographics, DOCUMENT_COLUMN, "left").select(
        *customers.columns,
        or_missing("gender").alias("nm_genero"),
        or_missing(F.expr(f"CASE {when_clauses} END")).alias("age_band"),
        or_missing("state").alias("nm_uf"),
    )


def market_debt_category() -> Column:
    """Return the credit bureau's debt flag, upper-cased and NFC-normalized, or NA if missing."""
    return or_missing(normalize_nfc(F.upper("nm_possui_dividas_mercado"))).alias(
        "market_debt"
    )


def with_categories(
    customers: DataFrame, raw_persons: DataFrame, health: DataFrame, run_date: date
) -> DataFrame:
    """Add the four categorical columns, which are never null."""
    enriched = with_demographics(customers, raw_persons, run_date)
    return enriched.join(health, DOCUMENT_COLUMN, "left").select(
        *enriched.columns, market_debt_category()
    )
