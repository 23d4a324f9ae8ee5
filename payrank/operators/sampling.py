"""Seeded sampling without replacement, independent of row order and partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.draws import seeded_hash
from payrank.operators.ordering import top_n_per_group, with_row_number
from payrank.workspace import get_parallelism, materialize

# Sample keys are bucketed by this many leading bits to locate the sample cutoff.
SAMPLE_KEY_BUCKET_BITS = 12

# Heavily duplicated rows are spread across tasks in chunks of this size to avoid skew.
DUPLICATES_PER_CHUNK = 10_000


def sample_exact(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample exactly `fraction` of the rows, rounded down. Duplicates are sampled individually.

    Each row gets a seeded hash as its sample key, and the rows with the lowest keys are selected.
    A histogram of the keys locates the bucket containing the cutoff; only that bucket is sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {fraction}")
    sample_key = seeded_hash(seed, "sample", F.to_json(F.struct(*df.columns)), "_copy")
    keyed_df = materialize(
        _number_duplicates(df).select(*df.columns, sample_key.alias("_ticket"))
    )
    bucket = F.shiftright("_ticket", 64 - SAMPLE_KEY_BUCKET_BITS)
    histogram = sorted(keyed_df.groupBy(bucket).count().collect())

    remaining = math.floor(
        sum(count for _, count in histogram) * Fraction(str(fraction))
    )
    cutoff_bucket = 0
    for cutoff_bucket, count in histogram:
        if count >= remaining:
            break
        remaining -= count

    ranked_df = with_row_number(
        keyed_df.filter(bucket == cutoff_bucket), ["_ticket", *df.columns], "_at"
    )
    cutoff_sample = ranked_df.filter(F.col("_at") <= remaining)
    below_cutoff_df = keyed_df.filter(bucket < cutoff_bucket)
    return below_cutoff_df.select(df.columns).unionByName(
        cutoff_sample.select(df.columns)
    )


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add `_copy`, a 1-based index within each group of identical rows."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", F.expr(f"explode(sequence(1L, _copies, {DUPLICATES_PER_CHUNK}))")
    )
    skewed_chunks = chunks.filter(f"_copies > {DUPLICATES_PER_CHUNK}").repartition(
        get_parallelism(df), "_first"
    )
    balanced_chunks = chunks.filter(f"_copies <= {DUPLICATES_PER_CHUNK}").unionByName(
        skewed_chunks
    )
    copy_index_sql = f"explode(sequence(_first, least(_first + {DUPLICATES_PER_CHUNK - 1}, _copies))) AS _copy"
    return balanced_chunks.select(*df.columns, F.expr(copy_index_sql))


def sample_bills_per_customer(
    bills: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to `sample_size` distinct bills per document, numbered by date, with its `bill_count`."""
    distinct_bills = bills.filter(F.col(DOCUMENT_COLUMN).isNotNull()).distinct()
    random_order = [seeded_hash(seed, "bill", "id_transacao"), "id_transacao"]
    sampled_bills = top_n_per_group(
        distinct_bills, [DOCUMENT_COLUMN], random_order, sample_size
    )
    counts = distinct_bills.groupBy(DOCUMENT_COLUMN).agg(
        F.count("*").alias("bill_count")
    )
    date_window = Window.partitionBy(DOCUMENT_COLUMN).orderBy(
        F.asc_nulls_last("dt_transacao"), "id_transacao"
    )
    detail_columns = [column for column in bills.columns if column != DOCUMENT_COLUMN]
    return sampled_bills.join(counts, DOCUMENT_COLUMN).select(
        DOCUMENT_COLUMN,
        F.row_number().over(date_window).alias("position"),
        "bill_count",
        *detail_columns,
    )
