"""Plans that segment customers by stored profile and derive discounts and settlement offers."""

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.discounts import get_top_debtors, summarize_offer_costs
from payrank.operators.profiles import assign_profiles
from payrank.operators.scoring import SCORE
from payrank.plans import inputs
from payrank.plans.persons import person_normalize


def profile_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest stored profile in the feature space of indicator points."""
    assigned = assign_profiles(
        inputs.vectors(spark, data_dir), inputs.load_profiles(spark, data_dir)
    )
    return assigned.select(
        DOCUMENT_COLUMN, "id_perfil", "nm_perfil", "nm_segmento", "distance"
    )


def suggested_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's suggested discount rate in the rules table by score and segment."""
    suggestions = inputs.build_suggestions(inputs.scores(spark, data_dir), data_dir)
    return suggestions.select(
        DOCUMENT_COLUMN, SCORE, "nm_segmento", "id_regra", "suggested_rate"
    )


def effective_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual overrides to the suggested rates and price each settlement offer."""
    rate_columns = ["suggested_rate", "manual_rate", "rate", "rate_source"]
    offers = inputs.load_offers(spark, data_dir)
    return offers.select(
        DOCUMENT_COLUMN, "nm_segmento", *rate_columns, "debt", "offer_amount"
    )


def discount_cost_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the offers' discount cost and collectable amount by segment and rate source."""
    return summarize_offer_costs(inputs.load_offers(spark, data_dir))


def negotiation_worklist(
    spark: SparkSession, data_dir: str, per_segment: int = 100
) -> DataFrame:
    """Build a call list of each segment's top debtors, with their contact details and offers."""
    persons = person_normalize(spark, data_dir)
    return get_top_debtors(inputs.load_offers(spark, data_dir), persons, per_segment)
