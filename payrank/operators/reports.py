"""Portfolio summaries, score validation reports and customer record lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import to_cents, finite_or_null, sql_double
from payrank.operators.features import market_debt_category
from payrank.operators.indicators import (
    filter_registered,
    aggregate_bills,
    to_indicators,
)
from payrank.operators.joins import join_lookup
from payrank.operators.ordering import median_per_group
from payrank.operators.scoring import SCORE, add_score, rank_scores
from payrank.workspace import materialize

BUREAU_BAND_WIDTH = 100

QUANTILE_PROBABILITIES = (0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def summarize_demographics(enriched_df: DataFrame) -> DataFrame:
    """Aggregate customer count, mean and exact median score, and amounts by gender, age band and state."""
    group_columns = ["nm_genero", "age_band", "nm_uf"]
    metric_columns = [SCORE, "num_valor_pago", "num_valor_nao_pago"]
    customers = materialize(
        enriched_df.select(DOCUMENT_COLUMN, *group_columns, *metric_columns)
    )
    totals = customers.groupBy(*group_columns).agg(
        F.count("*").alias("customers"),
        F.avg(SCORE).alias("mean_score"),
        (F.sum(to_cents("num_valor_pago")) / 100).alias("paid_amount"),
        (F.sum(to_cents("num_valor_nao_pago")) / 100).alias("unpaid_amount"),
    )
    medians = median_per_group(
        customers, group_columns, SCORE, "median_score", row_id=DOCUMENT_COLUMN
    )
    return totals.join(medians, group_columns, "left").select(
        *group_columns,
        "customers",
        "mean_score",
        "median_score",
        "paid_amount",
        "unpaid_amount",
    )


def compare_with_bureau(scored_df: DataFrame, health: DataFrame) -> DataFrame:
    """Own score, lifetime value and share of unpaid bills by the bureau's score band and flag."""
    band_sql = (
        f"num_score_serasa - pmod(num_score_serasa, {BUREAU_BAND_WIDTH}) AS bureau_band"
    )
    joined_df = scored_df.join(health, DOCUMENT_COLUMN, "left").select(
        "*", F.expr(band_sql), market_debt_category()
    )
    return joined_df.groupBy("bureau_band", "market_debt").agg(
        F.count("*").alias("customers"),
        F.avg(SCORE).alias("mean_score"),
        F.avg(finite_or_null("num_ltv")).alias("mean_ltv"),
        F.expr("sum(num_transacoes_nao_paga) / sum(num_transacoes) AS unpaid_share"),
    )


def backtest(
    bills: DataFrame, persons: DataFrame, cutoff: date, run_date: date
) -> DataFrame:
    """Score customers as of `cutoff` and report the unpaid rate of later bills for each decile."""
    is_later = (F.col("dt_transacao") > cutoff).alias("is_later")
    by_period = aggregate_bills(
        bills.filter(F.col("dt_transacao") <= run_date), [DOCUMENT_COLUMN, is_later]
    )
    bill_totals = materialize(filter_registered(by_period, persons))
    ranked_df = rank_scores(
        add_score(to_indicators(bill_totals.filter("NOT is_later")))
    )
    outcomes = ranked_df.filter("decile IS NOT NULL").join(
        bill_totals.filter("is_later"), DOCUMENT_COLUMN, "left"
    )
    deciles = outcomes.groupBy("decile").agg(
        F.count("*").alias("customers"),
        F.avg(SCORE).alias("mean_score"),
        F.expr("coalesce(sum(num_transacoes), 0) AS later_bills"),
        F.expr("coalesce(sum(num_transacoes_nao_paga), 0) AS later_unpaid_bills"),
    )
    unpaid_share = F.try_divide("later_unpaid_bills", "later_bills")
    return deciles.withColumn("later_unpaid_share", unpaid_share)


def estimate_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
) -> DataFrame:
    """Estimate each metric's quantiles using mergeable sketches. Results are exact at 0 and 1."""
    probabilities_sql = f"array({', '.join(map(sql_double, probabilities))})"
    summaries = [
        f"""struct('{metric}' AS metric, count({metric}) AS customers,
            double(min({metric})) AS least, double(max({metric})) AS greatest,
            percentile_approx(double({metric}), {probabilities_sql}, {QUANTILE_ACCURACY}) AS estimates)"""
        for metric in metrics
    ]
    value_sql = "CASE probability WHEN 0 THEN least WHEN 1 THEN greatest ELSE estimates[level] END"
    return (
        df.selectExpr(f"array({', '.join(summaries)}) AS summaries")
        .selectExpr("inline(summaries)")
        .selectExpr("*", f"posexplode({probabilities_sql}) AS (level, probability)")
        .selectExpr("metric", "probability", "customers", f"{value_sql} AS value")
    )


def lookup_customer_records(
    requests: DataFrame, persons: DataFrame, health: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return contact details, financial health and score for each request and matching person row.

    Columns from a source without a match are null. All joins tolerate key skew from documents
    that appear many times in `requests` or `persons`.
    """
    request_keys = requests.select("id_pedido", DOCUMENT_COLUMN)
    documents = materialize(request_keys.select(DOCUMENT_COLUMN).distinct())
    details = persons.select(
        DOCUMENT_COLUMN, "nm_nome", "nm_endereco_completo", "nm_email", "nm_telefone"
    )
    contacts = materialize(
        join_lookup(details, documents, DOCUMENT_COLUMN, "left_semi")
    )

    matched_df = join_lookup(request_keys, contacts, DOCUMENT_COLUMN, "inner")
    unmatched_df = join_lookup(
        request_keys,
        contacts.select(DOCUMENT_COLUMN).distinct(),
        DOCUMENT_COLUMN,
        "left_anti",
    )
    request_contacts = matched_df.unionByName(unmatched_df, allowMissingColumns=True)

    metrics = documents.join(health, DOCUMENT_COLUMN, "left").join(
        scores, DOCUMENT_COLUMN, "left"
    )
    records = join_lookup(request_contacts, metrics, DOCUMENT_COLUMN)
    return records.select(
        "id_pedido", *details.columns, *metrics.drop(DOCUMENT_COLUMN).columns
    )
