"""Streaming jobs that maintain tables from bills or bill change events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.history import bill_month
from payrank.operators.indicators import (
    INDICATOR_DDL,
    POINT_COLUMNS,
    filter_registered,
    compute_indicators,
    aggregate_bills,
    to_indicators,
)
from payrank.operators.ledger import BILL_ID
from payrank.operators.scoring import SCORE, TOTAL, add_score
from payrank.plans import inputs
from payrank.sources.tables import BILL_CHANGES, BILLS, DELIVERED_BILLS
from payrank.stores.keyed import KeyedTable, StepFolders
from payrank.stores.ledger import BillLedger, StoredDebtors
from payrank.streaming.arrivals import (
    DEFAULT_BATCHES,
    read_table_stream,
    run_available_now,
)
from payrank.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

SUMMARY_DDL = f"{DOCUMENT_COLUMN} string, {INDICATOR_DDL}"
MONTHS_DDL = f"month_start date, {INDICATOR_DDL}, late_rows bigint"
SCORES_DDL = SUMMARY_DDL + "".join(
    f", {name} double" for name in (*POINT_COLUMNS, TOTAL, SCORE)
)


def _upsert_writer(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    return aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)


def summary_writer(bills: DataFrame, summary: KeyedTable) -> DataStreamWriter:
    """Upsert the indicators of the documents billed in each micro-batch."""
    return _upsert_writer(summary, compute_indicators(bills))


def monthly_totals_writer(bills: DataFrame, months: KeyedTable) -> DataStreamWriter:
    """Upsert the totals of every month affected by a micro-batch, regardless of its age."""
    late_row_count = F.expr(
        "count_if(date(ts_registro) > last_day(dt_transacao)) AS late_rows"
    )
    return _upsert_writer(
        months,
        to_indicators(aggregate_bills(bills, [bill_month()], also=[late_row_count])),
    )


def deduplicating_writer(bills: DataFrame, sink: StepFolders) -> DataStreamWriter:
    """Append only the bills that are not already in the sink.

    Deduplicating against the written files avoids keeping every ID in a state store indefinitely.
    Duplicates share the original's recording timestamp, so Parquet can skip files of other periods.
    """

    def append_new_bills(batch_df: DataFrame, batch_id: int) -> None:
        distinct_df, ts_range = materialize_with_metrics(
            batch_df.distinct(),
            first=F.expr("string(min(ts_registro))"),
            last=F.expr("string(max(ts_registro))"),
        )
        min_ts, max_ts = (
            F.lit(ts_range[bound]).cast("timestamp_ntz") for bound in ("first", "last")
        )
        existing_df = sink.read().filter(F.col("ts_registro").between(min_ts, max_ts))
        sink.write(
            distinct_df.join(existing_df.select(BILL_ID), BILL_ID, "left_anti"),
            batch_id,
        )

    return bills.writeStream.foreachBatch(append_new_bills)


def open_debt_writer(
    changes_df: DataFrame, ledger: BillLedger, debtors: StoredDebtors
) -> DataStreamWriter:
    """Merge each micro-batch of changes into an initialized ledger and refresh the debtors."""

    def apply_changes(batch_df: DataFrame, _: int) -> None:
        ledger.merge(batch_df)
        debtors.catch_up(ledger)

    return changes_df.writeStream.foreachBatch(apply_changes)


def score_writer(
    bills: DataFrame, persons: DataFrame, snapshots: StepFolders
) -> DataStreamWriter:
    """Write a full score snapshot per micro-batch, since a new min or max rescales every score."""

    def write_snapshot(summary: DataFrame, batch_id: int) -> None:
        snapshots.write(
            add_score(filter_registered(materialize(summary), persons)), batch_id
        )

    return (
        compute_indicators(bills)
        .writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
    )


def stream_customer_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each document's five indicators in `summary` as bills arrive."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_customer_summary")
    summary = KeyedTable(spark, f"{job_dir}/summary", DOCUMENT_COLUMN, SUMMARY_DDL)
    bills = read_table_stream(spark, BILLS, data_dir, job_dir, batches)
    run_available_now(summary_writer(bills, summary), job_dir)
    return summary.read()


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the totals in `months`, restating past months for late-arriving bills."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_monthly_totals")
    months = KeyedTable(spark, f"{job_dir}/months", "month_start", MONTHS_DDL)
    bills = read_table_stream(spark, DELIVERED_BILLS, data_dir, job_dir, batches)
    run_available_now(monthly_totals_writer(bills, months), job_dir)
    return months.read()


def stream_billing_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Write each bill to `bills` exactly once, no matter how late a duplicate arrives."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_billing_dedup")
    sink = StepFolders(spark, f"{job_dir}/bills", DELIVERED_BILLS.ddl)
    bills = read_table_stream(spark, DELIVERED_BILLS, data_dir, job_dir, batches)
    run_available_now(deduplicating_writer(bills, sink), job_dir)
    return sink.read().drop("step")


def stream_open_debt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update `debtors` and their open bills from out-of-order change events."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_open_debt")
    ledger = BillLedger(spark, f"{job_dir}/ledger")
    debtors = StoredDebtors(spark, f"{job_dir}/debtors")
    ledger.start(BILLS.read(spark, data_dir))
    debtors.catch_up(ledger)
    changes_df = read_table_stream(spark, BILL_CHANGES, data_dir, job_dir, batches)
    run_available_now(open_debt_writer(changes_df, ledger, debtors), job_dir)
    return debtors.debts()


def stream_score_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Write a portfolio-wide snapshot to `scores` after each micro-batch and return the latest."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_score_refresh")
    snapshots = StepFolders(spark, f"{job_dir}/scores", SCORES_DDL)
    bills = read_table_stream(spark, BILLS, data_dir, job_dir, batches)
    run_available_now(
        score_writer(
            bills, inputs.read_registered_documents(spark, data_dir), snapshots
        ),
        job_dir,
    )
    return snapshots.read(snapshots.steps()[-1:]).drop("step")
