"""Plans that aggregate, store, number and sample bills, and generate synthetic data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_RUN_DATE, DEFAULT_SEED, DOCUMENT_COLUMN
from payrank.operators.history import (
    compute_monthly_totals,
    compute_cumulative_indicators,
    estimate_trailing_active_customers,
)
from payrank.operators.indicators import compute_indicators, compute_indicators_strict
from payrank.operators.ledger import BILL_ID, split_by_time, validate_bills
from payrank.operators.ordering import with_row_number
from payrank.operators.sampling import sample_bills_per_customer
from payrank.operators.spells import list_spells, compute_survival_curves
from payrank.operators.streaks import measure_streaks
from payrank.operators.synthetic import synthesize_bills, synthesize_financial_health
from payrank.plans import inputs
from payrank.sources.tables import BILL_CHANGES, BILLS, publish
from payrank.stores.ledger import BillLedger, StoredSummary
from payrank.workspace import resolve_output_folder, run_concurrently


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills per document: total, paid and unpaid counts, and paid and unpaid amounts."""
    return compute_indicators(BILLS.read(spark, data_dir))


def customer_summary_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills per document, propagating a null status or amount to the results."""
    return compute_indicators_strict(BILLS.read(spark, data_dir))


def payment_streaks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each account's consecutive months as a customer, and its paid and unpaid streaks."""
    return measure_streaks(BILLS.read(spark, data_dir), run_date)


def payment_spells(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List each account's runs of consecutive paid or unpaid bills, with dates and amounts."""
    return list_spells(BILLS.read(spark, data_dir), run_date)


def spell_survival(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the probability of resuming payment after n unpaid bills, and vice versa."""
    return compute_survival_curves(payment_spells(spark, data_dir, run_date))


def billing_ledger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the input bills, returning both accepted and rejected rows.

    Writes accepted bills to `ledger`, partitioned by month, and rejected bills to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "billing_ledger_load")
    # Each filter is pushed below the shuffle, so reading twice is cheaper than a checkpoint.
    bills = validate_bills(BILLS.read_checked(spark, data_dir))
    is_accepted = F.col("reject_reason").isNull()
    ledger, quarantine = run_concurrently(
        spark,
        lambda: publish(
            bills.filter(is_accepted),
            f"{folder}/ledger",
            ["ledger_month"],
            rebalance=False,
        ),
        lambda: publish(bills.filter(~is_accepted), f"{folder}/quarantine"),
    )
    return ledger.unionByName(quarantine)


def billing_ledger_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge settlements, corrections, new bills and deletions into the stored `ledger`.

    The first run in an output directory initializes the ledger from the input bills.
    """
    ledger = BillLedger(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'billing_ledger_merge')}/ledger",
    )
    ledger.start(BILLS.read(spark, data_dir))
    ledger.merge(BILL_CHANGES.read(spark, data_dir))
    return ledger.bills()


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Incrementally refresh `summary` from batches of changes, updating only affected documents.

    The first run in an output directory initializes `ledger` and `summary` from the input bills.
    """
    folder = resolve_output_folder(spark, output_dir, "summary_incremental_refresh")
    ledger = BillLedger(spark, f"{folder}/ledger")
    summary = StoredSummary(spark, f"{folder}/summary")
    ledger.start(BILLS.read(spark, data_dir))
    summary.catch_up(ledger)
    for changes in split_by_time(BILL_CHANGES.read(spark, data_dir), batches):
        ledger.merge(changes)
        summary.catch_up(ledger)
    return summary.indicators()


def monthly_billing_calendar(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the five indicators and the billed documents per month, including empty months."""
    return compute_monthly_totals(BILLS.read(spark, data_dir), run_date)


def customer_month_history(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute monthly running totals of each document's five indicators, with no gaps."""
    return compute_cumulative_indicators(BILLS.read(spark, data_dir), run_date)


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 12,
) -> DataFrame:
    """Estimate distinct counts of billed documents and those with unpaid bills per trailing window."""
    return estimate_trailing_active_customers(
        BILLS.read(spark, data_dir), run_date, months
    )


def transaction_row_id(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each billing row a gapless row number, as a string, ordered by document, date and bill id.

    Writes the bills in that order to `sorted_bills`, from where they are read only once.
    """
    folder = resolve_output_folder(spark, output_dir, "transaction_row_id")
    order = [
        F.asc_nulls_last(column)
        for column in (DOCUMENT_COLUMN, "dt_transacao", BILL_ID)
    ]
    # A row's position in the input files is stable across retries, and as a tie-breaker it lets
    # range partitioning split heavily duplicated keys.
    bills = BILLS.read(spark, data_dir).withColumn(
        "place", F.monotonically_increasing_id()
    )
    write_sorted = partial(publish, path=f"{folder}/sorted_bills")
    numbered = with_row_number(bills, [*order, "place"], "position", write_sorted)
    return numbered.selectExpr("string(position) AS row_id", *BILLS.columns)


def customer_bill_sample(
    spark: SparkSession, data_dir: str, size: int = 12, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible sample of each document's bills, without replacement, sorted by date."""
    return sample_bills_per_customer(BILLS.read(spark, data_dir), size, seed)


def synthetic_billing_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate synthetic monthly bills for every registered document."""
    return synthesize_bills(
        inputs.read_registered_documents(spark, data_dir), run_date, seed
    )


def synthetic_financial_health(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic credit bureau data for every registered document."""
    return synthesize_financial_health(
        inputs.read_registered_documents(spark, data_dir), seed
    )
