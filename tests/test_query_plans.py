"""Tests that queries over the full bills table keep scalable physical plans."""

import re

import pytest

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.operators import joins, ledger, ordering
from payrank.operators.ordering import top_n_per_group
from payrank.plans import billing, inputs, jobs, persons, tiers
from payrank.sources.tables import BILLS
from payrank.workspace import stored


@pytest.fixture
def explain(spark, data, capsys):
    def get_physical_plan(plan):
        plan(spark, data.path).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_summary_reads_three_columns_and_pre_aggregates_before_single_shuffle(explain):
    plan_text = explain(billing.customer_summary)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan_text).group(1)
    operators = [
        operator
        for operator in parse_plan_operators(plan_text)
        if operator in ("HashAggregate", "Exchange")
    ]

    assert (
        read_schema
        == "fiscaldocument:string,num_valor_cobranca:double,nm_status_cobranca:string"
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "plan",
    [
        billing.monthly_billing_calendar,
        billing.customer_month_history,
        billing.approx_active_customers,
    ],
)
def test_date_filters_are_pushed_down_to_scan(explain, plan):
    pushed_filters = re.search(r"PushedFilters: (.*)", explain(plan)).group(1)
    assert (
        "GreaterThanOrEqual(dt_transacao" in pushed_filters
        and "LessThanOrEqual(dt_transacao" in pushed_filters
    )


def test_person_normalization_is_projection_only(explain):
    assert set(parse_plan_operators(explain(persons.person_normalize))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_score_tiers_are_a_projection_of_the_checkpointed_summary(explain):
    plan_text = explain(tiers.customer_score_tiers)
    assert (
        set(parse_plan_operators(plan_text)) == {"Scan", "Project"}
        and "parquet" not in plan_text
    )


def test_custom_indicators_avoid_per_row_java_reflection(explain):
    plan_text = explain(
        lambda spark, path: inputs.load_custom_indicators(
            spark, path, DEFAULT_RUN_DATE
        )[0]
    )
    assert "nm_status_cobranca" in plan_text and "reflect" not in plan_text


def test_bill_export_avoids_recount_and_sorts_only_for_join(
    explain, configure, monkeypatch
):
    def build_bill_export(spark, path):
        return jobs.score_with_bills(
            BILLS.read(spark, path), inputs.read_registered_documents(spark, path)
        )[1]

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 100)

    plan_text = explain(build_bill_export)

    assert (
        parse_plan_operators(plan_text).count("Sort") == 2
        and "Broadcast" not in plan_text
    )
    assert set(re.findall(r"keys: \[(.*?)\]", plan_text)) == {"wholesale"}


def test_counting_sorted_bills_prunes_all_data_columns(explain, monkeypatch):
    monkeypatch.setattr(ordering, "materialize", lambda offsets: offsets)
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explain(billing.transaction_row_id)
    )
    assert len(read_schemas) == 2 and "_range:int" in read_schemas


def test_large_top_n_is_computed_per_task_before_final_merge(spark, explain):
    df = spark.range(30_000).selectExpr("id", "0 AS key")

    top_n_df = top_n_per_group(df, ["key"], ["id"], 2_000)

    assert re.search(r"hashpartitioning\(.*_task", explain(lambda *_: top_n_df))
    assert sorted(top_n_df.select("id", "position").collect()) == [
        (n, n + 1) for n in range(2_000)
    ]


def test_bills_are_repartitioned_to_bounded_size_before_counting_duplicates(
    spark, explain, monkeypatch
):
    monkeypatch.setattr(ledger, "BILLS_PER_TASK", 100)
    column_exprs = "string(id % 1500)", "'a'", "DATE '2020-01-01'", "1D", "'PAGO'"
    bills_df = stored(spark.range(3_000).selectExpr(*column_exprs).toDF(*BILLS.columns))
    validated_df = ledger.validate_bills(bills_df)

    operators = parse_plan_operators(explain(lambda *_: validated_df))

    assert operators.count("Exchange") == 1 and operators.index(
        "Exchange"
    ) < operators.index("HashAggregate")
    assert validated_df.rdd.getNumPartitions() == 30
    assert [row.copies for row in validated_df.collect()] == [2] * 1_500
