"""Global row numbers, ranks and medians, without shuffling a whole table or group to one task.

Rows are range-partitioned, and each partition is offset by the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrank.operators.joins import join_lookup
from payrank.workspace import Store, materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    rows: DataFrame, order: SortOrder, name: str, store: Store = materialize
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    Tied rows land in the same partition, so the order should end with a tiebreaker column.
    For a large table, `store` should write Parquet so that counting reads no data columns.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = store(
        partitioned.select(
            *rows.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("_within"),
        )
    )
    with_offsets = _with_partition_offsets(indexed, F.count("*"))
    return with_offsets.selectExpr(*rows.columns, f"_earlier + _within + 1 AS {name}")


def with_exclusive_cumsum(
    rows: DataFrame, order: SortOrder, weight: str, name: str
) -> DataFrame:
    """Add the sum of `weight` over all preceding rows. The order must have no ties."""
    partitioned = rows.repartitionByRange(*order)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumsum = F.col("_earlier") + F.sum(weight).over(running_window) - F.col(weight)
    with_offsets = _with_partition_offsets(partitioned, F.sum(weight))
    return with_offsets.select(*rows.columns, cumsum.alias(name))


def _with_partition_offsets(partitioned: DataFrame, size: Column) -> DataFrame:
    """Add the partition offset `_earlier`. Only one row per partition is collected and broadcast."""
    sizes = partitioned.groupBy("_range").agg(size.alias("_size"))
    offsets = sizes.selectExpr(
        "_range", "sum(_size) OVER (ORDER BY _range) - _size AS _earlier"
    )
    return partitioned.join(F.broadcast(materialize(offsets)), "_range")


def with_rank_descending(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a descending rank: 1 plus the count of rows with a greater value, or null for nulls."""
    rows = rows.withColumn("_value", value)
    value_counts = rows.filter("_value IS NOT NULL").groupBy("_value").count()
    cumulative_counts = with_exclusive_cumsum(
        value_counts, [F.desc("_value")], "count", "_above"
    )
    ranks = cumulative_counts.selectExpr("_value", f"_above + 1 AS {name}")
    return join_lookup(rows, ranks, "_value").drop("_value")


def median_per_group(
    rows: DataFrame, keys: Sequence[str], value: str, name: str, row_id: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, even with huge groups or ties."""
    order = [*keys, value, row_id]
    numbered = with_row_number(
        rows.filter(F.col(value).isNotNull()).select(order), order, "_position"
    )
    endpoint_sums = numbered.groupBy(*keys).agg(
        F.expr("min(_position) + max(_position) AS _ends")
    )
    median_positions = endpoint_sums.selectExpr(
        "explode(array(_ends DIV 2, (_ends + 1) DIV 2)) AS _position"
    )
    median_rows = numbered.join(median_positions, "_position", "left_semi")
    return median_rows.groupBy(*keys).agg(F.avg(value).alias(name))


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    count: int,
    name: str = "position",
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1.

    Each input partition is reduced to its local top N, so a whole hot group never goes to one
    task. Spark does this automatically for counts up to `windowGroupLimitThreshold`.
    """
    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_row_number = F.row_number().over(
            Window.partitionBy(*keys, "_task").orderBy(*order)
        )
        numbered = rows.withColumn("_task", F.spark_partition_id()).withColumn(
            name, local_row_number
        )
        rows = numbered.filter(f"{name} <= {count}").drop("_task")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(f"{name} <= {count}")


def get_latest_per_key(rows: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by the `version` columns."""
    latest_first = [F.desc(column) for column in version]
    return top_n_per_group(rows, [key], latest_first, 1, "_age").drop("_age")
