"""Gold, silver and bronze tiers per indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_RUN_DATE, DOCUMENT_COLUMN
from payrank.functions.dates import subtract_one_year
from payrank.operators.custom_indicators import unpivot_ranks
from payrank.operators.indicators import (
    merge_totals,
    filter_registered,
    aggregate_bills,
    to_indicators,
)
from payrank.operators.tiers import (
    build_decision_table,
    fit_tiers,
    build_score_card,
    compute_tier_movements,
    unpivot_tiers,
    tiers_from_table,
)
from payrank.plans import inputs
from payrank.sources.tables import BILLS, publish
from payrank.workspace import materialize, resolve_output_folder


def customer_score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard with each customer's indicators, tiers, points, total and score."""
    return build_score_card(inputs.scores(spark, data_dir))


def indicator_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each indicator independently and label the clusters gold, silver and bronze."""
    return unpivot_tiers(materialize(inputs.indicators(spark, data_dir)))


def tier_decision_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each indicator's tiers from best to worst, with size, mean and range of values."""
    return build_decision_table(
        spark, fit_tiers(materialize(inputs.indicators(spark, data_dir)))
    )


def custom_indicator_tiers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    tiers: int = 5,
) -> DataFrame:
    """Bucket each user-defined indicator into the given number of ordered tiers."""
    indicators, definitions = inputs.load_custom_indicators(spark, data_dir, run_date)
    return unpivot_ranks(materialize(indicators), definitions, tiers)


def tier_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Fit tiers as of one year before the run date, apply them to current data and report changes.

    Writes the fitted tiers to `tier_model`, and assigns current tiers from that table.
    """
    is_old = (F.col("dt_transacao") <= subtract_one_year(run_date)).alias("is_old")
    totals_by_period = aggregate_bills(
        BILLS.read(spark, data_dir), [DOCUMENT_COLUMN, is_old]
    )
    totals = materialize(
        filter_registered(
            totals_by_period, inputs.read_registered_documents(spark, data_dir)
        )
    )
    previous = to_indicators(totals.filter("is_old"))
    current = to_indicators(merge_totals(totals))

    path = f"{resolve_output_folder(spark, output_dir, 'tier_migration')}/tier_model"
    decision_table = publish(
        build_decision_table(spark, fit_tiers(previous)).coalesce(1), path
    )
    return compute_tier_movements(previous, current, tiers_from_table(decision_table))
