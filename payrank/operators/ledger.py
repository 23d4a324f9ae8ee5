"""Bill validation, change data capture (CDC) and open debt aggregation."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import finite_or_null
from payrank.functions.text import is_blank
from payrank.operators.indicators import merge_totals, classify_bills, aggregate_bills
from payrank.operators.ordering import get_latest_per_key
from payrank.workspace import get_parallelism, materialize, stored, estimate_task_count

BILL_ID = "id_transacao"

# The latest change to a bill is the one with the greatest values in these columns.
CHANGE_ORDER = ["ts_alteracao", "id_alteracao"]

# Target number of bills per task for deduplication and debt aggregation.
BILLS_PER_TASK = 500_000


def validate_bills(bills: DataFrame) -> DataFrame:
    """Deduplicate bills, adding a `copies` count and either a `reject_reason` or a `ledger_month`.

    Nearly all bills are distinct, so they are range-partitioned by date and id before aggregating
    to bound memory per task. Each partition spans few months, so the result can be written by
    month without another shuffle.
    """
    reject_reason = (
        F.when(is_blank(DOCUMENT_COLUMN), "no_document")
        .when(F.col("dt_transacao").isNull(), "no_date")
        .when(finite_or_null("num_valor_cobranca").isNull(), "no_amount")
        .when(is_blank("nm_status_cobranca"), "no_status")
    )
    partitioned = bills.repartitionByRange(
        estimate_task_count(bills, BILLS_PER_TASK), "dt_transacao", BILL_ID
    )
    deduplicated = partitioned.groupBy(*bills.columns).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("reject_reason", reject_reason).selectExpr(
        "*",
        "IF(reject_reason IS NULL, trunc(dt_transacao, 'month'), NULL) AS ledger_month",
    )


def compute_totals_before_and_after(
    bills: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return per-document totals of the deduplicated bills, before and after applying changes."""
    latest_changes = stored(get_latest_per_key(changes, BILL_ID, CHANGE_ORDER))
    changed_ids = latest_changes.selectExpr(BILL_ID, "true AS overruled")
    flagged_bills = bills.distinct().join(changed_ids, BILL_ID, "left")
    before = materialize(aggregate_bills(flagged_bills, [DOCUMENT_COLUMN, "overruled"]))
    unchanged = before.filter("overruled IS NULL").drop("overruled")
    after = unchanged.unionByName(
        aggregate_bills(latest_changes.filter("NOT fl_excluida"))
    )
    return merge_totals(before), merge_totals(after)


def split_by_time(changes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the changes into `batches` consecutive time intervals of equal length."""
    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', ts_alteracao)"
    )
    min_micros, max_micros = changes.agg(
        F.min(epoch_micros), F.max(epoch_micros)
    ).first()
    if min_micros is not None:
        boundaries = [
            min_micros + (max_micros + 1 - min_micros) * index // batches
            for index in range(batches + 1)
        ]
        for start, end in pairwise(boundaries):
            yield changes.filter((epoch_micros >= start) & (epoch_micros < end))


def compute_daily_debt_deltas(bills: DataFrame, sign: int = 1) -> DataFrame:
    """Return a signed delta to the daily debt totals for each unpaid bill that has a document."""
    unpaid = classify_bills(bills).filter(
        f"is_unpaid AND {DOCUMENT_COLUMN} IS NOT NULL"
    )
    amount_exprs = [f"{sign} * {column} AS {column}" for column in ("cents", "excess")]
    return unpaid.selectExpr(
        DOCUMENT_COLUMN, "dt_transacao AS day", f"{sign}L AS bills", *amount_exprs
    )


def aggregate_open_debt(daily_deltas: DataFrame, size: int) -> DataFrame:
    """Compute the count, amount, oldest date and daily totals (`days`) of open bills per document.

    `days` has at most one entry per date and is used to find the oldest date after a bill is paid.
    `size` is an upper bound on the rows in `daily_deltas`. Few rows share a document and day, so
    they are repartitioned before aggregating to bound memory per task.
    """
    sums = [F.sum(name).alias(name) for name in ("bills", "cents", "excess")]
    num_partitions = max(get_parallelism(daily_deltas), size // BILLS_PER_TASK)
    daily_totals = (
        daily_deltas.repartition(num_partitions, DOCUMENT_COLUMN, "day")
        .groupBy(DOCUMENT_COLUMN, "day")
        .agg(*sums)
    )
    return (
        daily_totals.repartition(num_partitions, DOCUMENT_COLUMN)
        .groupBy(DOCUMENT_COLUMN)
        .agg(
            F.expr("sum(bills) AS open_bills"),
            F.expr("(sum(cents) + sum(excess)) / 100 AS open_amount"),
            F.expr("min(day) FILTER (WHERE bills > 0) AS oldest_date"),
            F.expr(
                "collect_list(struct(day, bills, cents, excess)) FILTER (WHERE bills > 0) AS days"
            ),
        )
    )
