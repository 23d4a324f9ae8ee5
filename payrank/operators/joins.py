"""Skew-tolerant equi-joins for large tables, balanced even if one key has a third of the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrank.workspace import stored

# Hot keys are split into salt buckets of 1/TOTAL_SALT_BUCKETS of all rows, with a minimum size.
TOTAL_SALT_BUCKETS = 1_024
MIN_ROWS_PER_SALT = 500


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `rows`, possibly skewed on `key`, to a table of unknown size. Left columns come first.

    The table is written out before the join so Spark knows its size. Spark then either broadcasts
    it or splits the skewed partitions, which it only does when both join inputs are plain shuffles.
    """
    joined = rows.join(stored(table), key, how)
    return joined.selectExpr(*dict.fromkeys(rows.columns + joined.columns))


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the table's next join sends no data through the driver.

    Spark decides to broadcast from file sizes or estimates. Numeric tables are many times larger
    in memory than in Parquet, and a loop would rebroadcast them on every iteration.
    """
    return table.hint("merge")


def salted_semi_join(
    rows: DataFrame, keys: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Semi-join `rows`, which must be read directly from files, to `keys`, salting only hot keys.

    `key_counts` holds each key and its row count, so hot keys are identified without a scan.
    """
    num_buckets = _salt_bucket_count(key_counts)
    # Salt by position in the files: it is stable across retries and spreads even identical rows.
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.monotonically_increasing_id(), num_buckets).cast("int")
    )
    replicated_keys = keys.select(
        key, F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted_rows.join(
        stored(replicated_keys), [key, "_salt"], "left_semi"
    ).select(rows.columns)


def _salt_bucket_count(key_counts: DataFrame) -> Column:
    """Return the number of salt buckets for a row's key. At most about 500 keys get more than one."""
    key, count = map(F.col, key_counts.columns)
    total_rows = key_counts.agg(F.sum(count)).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, total_rows // TOTAL_SALT_BUCKETS)
    hot_keys = key_counts.filter(
        key.isNotNull() & (count >= 2 * rows_per_salt)
    ).collect()
    map_entries = [
        F.lit(item)
        for hot_key, row_count in hot_keys
        for item in (hot_key, row_count // rows_per_salt)
    ]
    return (
        F.coalesce(F.try_element_at(F.create_map(map_entries), key), F.lit(1))
        if hot_keys
        else F.lit(1)
    )
