"""Settlement offers: discount rates suggested by segment and score, with manual overrides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import to_cents, deterministic_sum, sql_double
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import top_n_per_group, get_latest_per_key
from payrank.operators.persons import CONTACT_COLUMNS, deduplicate_contacts
from payrank.operators.scoring import SCORE
from payrank.operators.small_tables import collect_bounded
from payrank.workspace import materialize


def suggest_rates(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `id_regra` and `suggested_rate` from the first rule matching segment and score, if any.

    The rules compile to one CASE expression, so there is no join and overlapping rules cannot
    duplicate rows.
    """
    sorted_rules = sorted(
        collect_bounded(rules, "discount rules"), key=lambda rule: rule.id_regra
    )
    segments = sorted({rule.nm_segmento for rule in sorted_rules})
    when_clauses = [
        f"WHEN segment_number = {segments.index(rule.nm_segmento) + 1} "
        f"AND {SCORE} >= {sql_double(rule.num_score_de)} "
        f"AND {SCORE} <= {sql_double(rule.num_score_ate)} "
        f"THEN struct({rule.id_regra}L, {sql_double(rule.num_taxa)})"
        for rule in sorted_rules
    ]
    rule_expr = (
        f"CASE {' '.join(when_clauses)} END"
        if when_clauses
        else "struct(bigint(NULL), double(NULL))"
    )
    segment_number = F.array_position(
        F.lit(segments).cast("array<string>"), F.col("nm_segmento")
    )
    return customers.withColumn("segment_number", segment_number).selectExpr(
        *customers.columns, f"inline(array({rule_expr})) AS (id_regra, suggested_rate)"
    )


def apply_overrides(suggested: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add `manual_rate`, the latest valid override, and `rate`, which falls back to the suggestion.

    Overrides outside 0..1 are ignored. An override with a null rate clears earlier ones.
    """
    valid_overrides = overrides.filter("num_taxa IS NULL OR num_taxa BETWEEN 0 AND 1")
    latest_overrides = get_latest_per_key(
        valid_overrides, DOCUMENT_COLUMN, ["ts_ajuste", "id_ajuste"]
    )
    manual_rates = latest_overrides.selectExpr(
        DOCUMENT_COLUMN, "num_taxa AS manual_rate"
    )
    return suggested.join(manual_rates, DOCUMENT_COLUMN, "left").selectExpr(
        "*", "coalesce(manual_rate, suggested_rate) AS rate"
    )


def price_offers(rated: DataFrame) -> DataFrame:
    """Add `rate_source`, `debt` and `offer_amount`. If there is no rate, the full debt is due."""
    rate_source_expr = """
        CASE WHEN manual_rate IS NOT NULL THEN 'manual'
             WHEN suggested_rate IS NOT NULL THEN 'suggested'
             ELSE 'none' END"""
    priced = rated.withColumns(
        {
            "rate": F.expr("coalesce(rate, 0D)"),
            "rate_source": F.expr(rate_source_expr),
            "debt": F.expr("greatest(num_valor_nao_pago, 0D)"),
        }
    )
    return priced.selectExpr("*", "debt * (1 - rate) AS offer_amount")


def compare_offers(
    before: DataFrame, after: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return contact details, new and old terms, and an `action` per customer in either table.

    A customer has an offer if their debt is positive. `persons` must be unique by document.
    """
    action_expr = """
        CASE WHEN debt > 0 AND debt_before > 0
                 THEN IF(rate = rate_before AND debt = debt_before, 'keep', 'reprice')
             WHEN debt > 0 THEN 'issue'
             WHEN debt_before > 0 THEN 'withdraw'
             ELSE 'none' END AS action"""
    new_terms = after.select(
        DOCUMENT_COLUMN, SCORE, "nm_segmento", "rate", "debt", "offer_amount"
    )
    old_terms = before.selectExpr(
        DOCUMENT_COLUMN, "rate AS rate_before", "debt AS debt_before"
    )
    contacts = persons.select(DOCUMENT_COLUMN, "nm_nome", "nm_email", "nm_telefone")
    return contacts.join(
        new_terms.join(old_terms, DOCUMENT_COLUMN, "full"), DOCUMENT_COLUMN, "right"
    ).selectExpr("*", action_expr)


def summarize_offer_costs(offers: DataFrame) -> DataFrame:
    """Aggregate debtors' discount costs and offer amounts by segment and rate source."""
    totals = (
        offers.filter("debt > 0")
        .groupBy("nm_segmento", "rate_source")
        .agg(
            F.count("*").alias("debtors"),
            (F.sum(to_cents("debt")) / 100).alias("total_debt"),
            deterministic_sum("debt * rate").alias("discount_cost"),
            deterministic_sum("offer_amount").alias("offer_total"),
            deterministic_sum("debt * coalesce(suggested_rate, 0D)").alias(
                "suggested_cost"
            ),
        )
    )
    return totals.selectExpr("*", "discount_cost / total_debt AS weighted_rate")


def get_top_debtors(
    offers: DataFrame, persons: DataFrame, per_segment: int
) -> DataFrame:
    """Return the largest debtors per segment, with deduplicated contact details and offer terms."""
    term_columns = ["debt", "rate", "offer_amount"]
    debtors = offers.filter("debt > 0").select(
        "nm_segmento", DOCUMENT_COLUMN, *term_columns
    )
    sort_order = [F.desc("debt"), DOCUMENT_COLUMN]
    top_debtors = materialize(
        top_n_per_group(debtors, ["nm_segmento"], sort_order, per_segment)
    )
    contacts = deduplicate_contacts(
        join_lookup(
            persons, top_debtors.select(DOCUMENT_COLUMN), DOCUMENT_COLUMN, "left_semi"
        )
    )
    return top_debtors.join(contacts, DOCUMENT_COLUMN).select(
        "nm_segmento", "position", DOCUMENT_COLUMN, *CONTACT_COLUMNS, *term_columns
    )
