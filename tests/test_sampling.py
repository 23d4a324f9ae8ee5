"""Tests for samples, synthetic tables and estimates: exact sizes, lack of bias and determinism."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.operators import sampling
from payrank.operators.history import estimate_trailing_active_customers
from payrank.operators.synthetic import synthesize_bills
from payrank.plans import billing, inputs
from payrank.plans.persons import person_sample_exact
from payrank.plans.scores import approx_indicator_quantiles
from payrank.sources.tables import BILLS, PERSON_RAW
from tests.support.comparing import (
    assert_same_rows,
    group_rows_by,
    select_columns,
    records,
)


def assert_mean_near(values, expected):
    assert abs(np.mean(values) - expected) <= 5 * np.std(values) / math.sqrt(
        len(values)
    )


@pytest.mark.datasets("sf0.1", "awkward", "identical", "empty")
def test_sample_has_exact_size_and_preserves_population_proportions(spark, data):
    population = data.rows("person_raw")
    sample = records(person_sample_exact(spark, data.path))

    assert len(sample) == len(population) // 10
    assert Counter(map(str, sample)) <= Counter(map(str, population))
    for column in ("gender", "state"):
        for value, rows in group_rows_by(population, column).items():
            if len(rows) >= 1000:
                proportion = len(rows) / len(population)
                assert_mean_near([row[column] == value for row in sample], proportion)


def test_sample_depends_on_the_seed_and_not_on_row_order(spark, data):
    persons_df = PERSON_RAW.read(spark, data.path)
    baseline = records(sampling.sample_exact(persons_df, 0.3, seed=1))
    assert_same_rows(
        sampling.sample_exact(persons_df.repartition(7), 0.3, seed=1), baseline
    )
    reseeded = records(sampling.sample_exact(persons_df, 0.3, seed=2))
    assert Counter(map(str, reseeded)) != Counter(map(str, baseline))


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.29, 29), (1, 100)])
def test_sample_fraction_has_no_float_rounding_error(spark, share, size):
    assert sampling.sample_exact(spark.range(100), share, seed=1).count() == size


def test_duplicate_rows_are_sampled_independently(spark):
    skewed_df = spark.range(75_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    values = [
        value for (value,) in sampling.sample_exact(skewed_df, 0.1, seed=1).collect()
    ]
    assert len(values) == 7_500
    assert_mean_near([value == -1 for value in values], 1 / 3)


@pytest.mark.datasets("sf0.01", "awkward")
def test_bill_sample_is_unbiased_complete_and_ordered_by_date(spark, data):
    sample = records(billing.customer_bill_sample(spark, data.path))
    bills_by_customer = group_rows_by(
        select_columns(data.rows("stream_billing_dedup"), BILLS.columns),
        "fiscaldocument",
    )
    del bills_by_customer[None]
    sample_by_customer = group_rows_by(sample, "fiscaldocument")

    assert sample_by_customer.keys() == bills_by_customer.keys()
    paid_residuals = []
    for document, rows in sample_by_customer.items():
        rows.sort(
            key=lambda row: (row["dt_transacao"] or date.max, row["id_transacao"])
        )
        bill_count = len(bills_by_customer[document])
        assert [(row["position"], row["bill_count"]) for row in rows] == [
            (position + 1, bill_count) for position in range(min(bill_count, 12))
        ]
        assert Counter(map(str, select_columns(rows, BILLS.columns))) <= Counter(
            map(str, bills_by_customer[document])
        )
        paid_rate = np.mean(
            [row["nm_status_cobranca"] == "PAGO" for row in bills_by_customer[document]]
        )
        paid_residuals += [
            (row["nm_status_cobranca"] == "PAGO") - paid_rate for row in rows
        ]
    assert_mean_near(paid_residuals, 0)

    raw_df = BILLS.read(spark, data.path)
    duplicated_df = raw_df.union(raw_df).repartition(5)
    assert_same_rows(
        sampling.sample_bills_per_customer(duplicated_df, 12, 1234), sample
    )


@pytest.mark.datasets("sf0.01", "awkward")
def test_synthetic_bills_have_expected_distribution(spark, data):
    bills = billing.synthetic_billing_history(spark, data.path).collect()
    bills.sort(key=lambda bill: (bill.fiscaldocument, bill.dt_transacao))
    bill_ids, documents, dates, amounts, statuses = zip(*bills)

    assert bill_ids == tuple(str(i + 1) for i in range(len(bills)))
    assert set(documents) == {row["nationalid"] for row in data.rows("person_raw")} - {
        None
    }
    assert len(set(zip(documents, dates))) == len(bills)
    assert set(dates) == {row["month_start"] for row in data.rows("calendar_months")}
    assert all(
        100 <= amount <= 600 and amount == round(amount, 2) for amount in amounts
    )
    assert set(statuses) == {"PAGO", "NÃO PAGO"}
    assert_mean_near(list(Counter(documents).values()), 83)
    assert_mean_near(
        [(bill_date.year - 2010) * 12 + bill_date.month for bill_date in dates], 83
    )
    assert_mean_near(amounts, 350)
    assert_mean_near([status == "PAGO" for status in statuses], 0.8)


def test_synthetic_bills_ignore_duplicate_persons_and_row_order(spark, data):
    persons_df = inputs.read_registered_documents(spark, data.path)
    regenerated_df = synthesize_bills(
        persons_df.union(persons_df).repartition(7), DEFAULT_RUN_DATE, 1234
    )
    assert_same_rows(
        regenerated_df, billing.synthetic_billing_history(spark, data.path), tolerance=0
    )


@pytest.mark.datasets("sf0.1")
def test_synthetic_financial_health_has_expected_distribution(spark, data):
    rows = billing.synthetic_financial_health(spark, data.path).collect()
    documents, values, scores, flags = zip(*rows)

    registered_documents = {row["nationalid"] for row in data.rows("person_raw")} - {
        None
    }
    assert sorted(documents) == sorted(registered_documents)
    assert all(800 <= value <= 8000 and value == round(value, 2) for value in values)
    assert set(scores) <= set(range(50, 1001)) and set(flags) == {"SIM", "NÃO"}
    assert_mean_near(values, 4400)
    assert_mean_near(scores, 525)
    assert_mean_near([flag == "SIM" for flag in flags], 0.05)
    assert abs(np.corrcoef(values, scores)[0, 1]) < 5 / math.sqrt(len(rows))


@pytest.mark.datasets("sf0.1", "awkward", "empty")
def test_active_customer_estimates_are_within_five_percent(spark, data):
    exact_by_month = {
        row["month_start"]: row for row in data.rows("exact_active_customers")
    }
    estimates = records(billing.approx_active_customers(spark, data.path))

    assert sorted(row["month_start"] for row in estimates) == sorted(exact_by_month)
    for row in estimates:
        expected = exact_by_month[row["month_start"]]
        assert row["billing_rows"] == expected["billing_rows"]
        for column in ("billed_customers", "unpaid_customers"):
            assert row[column] == pytest.approx(expected[column], rel=0.05)


def test_estimates_ignore_duplicate_bills_and_row_order(spark):
    bills_df = spark.range(40_000, numPartitions=2).selectExpr(
        "string(id) AS fiscaldocument",
        "add_months(DATE '2020-01-01', IF(id < 20000, 0, int(id % 24))) AS dt_transacao",
        "1D AS num_valor_cobranca",
        "'NÃO PAGO' AS nm_status_cobranca",
    )
    duplicated_df = (
        bills_df.union(bills_df)
        .repartition(31)
        .sortWithinPartitions(F.desc("fiscaldocument"))
    )
    baseline_df, actual_df = (
        estimate_trailing_active_customers(df, DEFAULT_RUN_DATE)
        for df in (bills_df, duplicated_df)
    )
    assert_same_rows(
        actual_df, baseline_df.withColumn("billing_rows", baseline_df.billing_rows * 2)
    )
