"""Synthetic tables generated from a person register, to test scoring before real data exists."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN, PAID, UNPAID
from payrank.functions.dates import count_calendar_months, calendar_month
from payrank.functions.draws import (
    seeded_hash,
    uniform,
    generate_uniform_series,
    weighted_choice,
)
from payrank.operators.ordering import with_exclusive_cumsum
from payrank.workspace import spread

# Value ranges and category probabilities of the synthetic data.
BILL_AMOUNT_RANGE = (100, 600)
BILL_STATUS_SHARES = {PAID: 0.8, UNPAID: 0.2}
LIFETIME_VALUE_RANGE = (800, 8000)
BUREAU_SCORE_RANGE = (50, 1000)
MARKET_DEBT_SHARES = {"SIM": 0.05, "NÃO": 0.95}

# Each document explodes into roughly 80 bills.
DOCUMENTS_PER_TASK = 50_000


def _distinct_documents(persons: DataFrame) -> DataFrame:
    return (
        persons.select(DOCUMENT_COLUMN)
        .filter(F.col(DOCUMENT_COLUMN).isNotNull())
        .distinct()
    )


def _random_amount(row_hash: Column, low: float, high: float) -> Column:
    return F.rint(uniform(row_hash, low * 100, high * 100)) / 100


def _sample_distinct_months(row_hash: Column, count: Column, num_months: int) -> Column:
    """Uniformly sample `count` distinct month offsets below `num_months`, in ascending order."""

    @F.arrow_udf("array<int>")
    def sample_months(hashes: pa.Array, counts: pa.Array) -> pa.Array:
        permutations = generate_uniform_series(
            hashes.to_numpy(), np.arange(num_months)
        ).argsort(axis=1)
        _, month_offsets = np.nonzero(permutations < counts.to_numpy()[:, None])
        starts = np.concatenate([[0], np.cumsum(counts)])
        return pa.ListArray.from_arrays(
            starts.astype(np.int32), month_offsets.astype(np.int32)
        )

    return sample_months(row_hash, count)


def synthesize_bills(persons: DataFrame, run_date: date, seed: int) -> DataFrame:
    """Generate bills for each document in a random number of distinct calendar months.

    Bill ids are sequential by document and date. They come from a cumulative sum over the
    documents, so the bills themselves are never shuffled.
    """
    num_months = count_calendar_months(run_date)
    bill_count = F.rint(
        uniform(seeded_hash(seed, "bill count", DOCUMENT_COLUMN), 1, num_months)
    ).cast("int")
    bill_counts = _distinct_documents(persons).withColumn("bills", bill_count)
    with_id_offsets = with_exclusive_cumsum(
        bill_counts, [DOCUMENT_COLUMN], "bills", "earlier_bills"
    )

    sampled_months = _sample_distinct_months(
        seeded_hash(seed, "months", DOCUMENT_COLUMN), F.col("bills"), num_months
    )
    bills = spread(with_id_offsets, DOCUMENT_COLUMN, DOCUMENTS_PER_TASK).select(
        DOCUMENT_COLUMN,
        "earlier_bills",
        F.posexplode(sampled_months).alias("place", "month"),
    )

    status = weighted_choice(
        seeded_hash(seed, "status", DOCUMENT_COLUMN, "month"), BILL_STATUS_SHARES
    )
    amount = _random_amount(
        seeded_hash(seed, "amount", DOCUMENT_COLUMN, "month"), *BILL_AMOUNT_RANGE
    )
    return bills.select(
        F.expr("string(earlier_bills + place + 1) AS id_transacao"),
        DOCUMENT_COLUMN,
        calendar_month(F.col("month")).alias("dt_transacao"),
        amount.alias("num_valor_cobranca"),
        status.alias("nm_status_cobranca"),
    )


def synthesize_financial_health(persons: DataFrame, seed: int) -> DataFrame:
    """For every document, a random lifetime value, bureau score and market debt flag."""
    lifetime_value = _random_amount(
        seeded_hash(seed, "lifetime value", DOCUMENT_COLUMN), *LIFETIME_VALUE_RANGE
    )
    bureau_score = F.rint(
        uniform(seeded_hash(seed, "bureau score", DOCUMENT_COLUMN), *BUREAU_SCORE_RANGE)
    )
    debt_flag = weighted_choice(
        seeded_hash(seed, "market debt", DOCUMENT_COLUMN), MARKET_DEBT_SHARES
    )
    return _distinct_documents(persons).select(
        DOCUMENT_COLUMN,
        lifetime_value.alias("num_ltv"),
        bureau_score.cast("bigint").alias("num_score_serasa"),
        debt_flag.alias("nm_possui_dividas_mercado"),
    )
