"""Tests for join and ordering operators that avoid partition skew from hot keys and large ties."""

import statistics

import pytest
from pyspark.sql import functions as F

from payrank.operators import joins
from payrank.operators.ordering import (
    median_per_group,
    with_rank_descending,
    with_exclusive_cumsum,
)
from payrank.plans.billing import transaction_row_id
from tests.support import datasets
from tests.support.comparing import assert_same_rows


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, configure, how, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    key_expr = "CASE WHEN id < 100 THEN 0 WHEN id < 130 THEN 99 WHEN id > 150 THEN id % 50 END AS key"
    left_df = spark.range(300).selectExpr("id", key_expr)
    right_df = spark.range(70).selectExpr(
        "IF(id < 30, id, nullif(id % 3, 2)) AS key", "-id AS value"
    )

    joined_df = joins.join_lookup(left_df, right_df, "key", how)

    assert joined_df.columns[:2] == left_df.columns
    assert_same_rows(
        joined_df, left_df.join(right_df, "key", how).select(joined_df.columns)
    )


def test_join_lookup_avoids_skew_from_duplicate_hot_key_rows(
    spark, configure, uncoalesced
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(400_000, numPartitions=16).selectExpr(
        "IF(id % 999 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(90).groupBy(F.expr("id % 9 AS key")).count()
    assert largest_partition_share(joins.join_lookup(skewed_df, lookup_df, "key")) < 0.3


def test_salted_semi_join_distributes_matched_and_unmatched_hot_keys(
    spark, configure, uncoalesced
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(90_000, numPartitions=1).selectExpr(
        "IF(id % 3 < 2, id % 3, id) AS key"
    )
    keys_df = spark.range(1, 9).toDF("key")

    joined_df = joins.salted_semi_join(
        skewed_df, keys_df, "key", skewed_df.groupBy("key").count()
    )

    assert joined_df.count() == 30_003 and largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize(("size", "is_broadcast"), [(20, True), (2_000, False)])
def test_join_lookup_broadcasts_only_small_tables(
    spark, configure, capsys, size, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    lookup_df = spark.range(size).selectExpr("id", "sha2(string(id), 512) AS text")
    joins.join_lookup(spark.range(10**6), lookup_df, "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_row_ids_are_consecutive_and_duplicate_bills_cause_no_skew(
    spark, uncoalesced, tmp_path
):
    duplicate_bills = [datasets.make_bill(0, "50")] * 10_000
    unique_bills = [datasets.make_bill(i + 1, str(i % 100)) for i in range(10_000)]
    data = datasets.build(tmp_path, billing_transactions=duplicate_bills + unique_bills)

    numbered_df = transaction_row_id(spark, data.path)

    assert_same_rows(numbered_df, data.expected("transaction_row_id"))
    assert largest_partition_share(numbered_df) < 0.25


def test_exclusive_cumsum_accumulates_across_partitions(spark, uncoalesced):
    totals = with_exclusive_cumsum(spark.range(1000), ["id"], "id", "before").collect()
    assert sorted(map(tuple, totals)) == [(n, n * (n - 1) // 2) for n in range(1000)]


def test_ties_share_a_rank_and_leave_a_gap(spark, uncoalesced):
    df = spark.range(1).selectExpr("explode(array(5, 9, 5, NULL, 1)) AS value")
    ranks = with_rank_descending(df, F.col("value"), "rank").collect()
    assert len(ranks) == 5 and dict(ranks) == {9: 1, 5: 2, 1: 4, None: None}


def test_medians_are_exact_for_odd_and_even_group_sizes(spark, uncoalesced):
    columns = ["id", "least(id % 9, 3) AS key", "nullif(id * id % 97, 4) AS value"]
    df = spark.range(2_001).selectExpr(columns)
    groups = df.groupBy("key").agg(F.collect_list("value")).collect()
    medians = median_per_group(df, ["key"], "value", "median", row_id="id").collect()
    assert dict(medians) == {key: statistics.median(values) for key, values in groups}
