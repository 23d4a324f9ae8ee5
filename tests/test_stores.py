"""Tests for persisted tables under failures, retries and out-of-order changes."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payrank.operators import ledger as ledger_operators
from payrank.operators.small_tables import create_literal_table
from payrank.plans.billing import billing_ledger_load, summary_incremental_refresh
from payrank.sources.tables import BILL_CHANGES
from payrank.stores import keyed
from payrank.stores.keyed import KeyedTable
from payrank.streaming.bills import stream_open_debt
from payrank.workspace import stored
from tests.support.datasets import UNPAID, make_bill, build, make_change_event

DDL = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), "key", DDL)
    keyed_table.start(create_literal_table(spark, [("a", 1), ("b", 2), (None, 3)], DDL))
    return keyed_table


def test_latest_upsert_or_delete_wins_per_key(spark, table):
    expected = {"a": 1, "b": 2, None: 3}
    batches = [
        {"a": 5, "c": 6},
        {None: 0},
        {"b": 0, "x": 0},
        {None: 7, "b": 8},
        {"a": 0},
    ]
    for step, updates in enumerate(batches, start=1):
        table.upsert(
            create_literal_table(spark, updates.items(), DDL), step, F.col("value") == 0
        )
        expected = {key: value for key, value in (expected | updates).items() if value}
        rows = table.read().collect()
        assert len(rows) == len(expected) and dict(rows) == expected
    keys_df = create_literal_table(spark, [("a",), ("c",), (None,)], "key string")
    assert dict(table.lookup(keys_df).collect()) == {"c": 6, None: 7}


def test_small_batch_shuffles_and_writes_only_changed_rows(spark, tmp_path, capsys):
    expected = {None: -1} | {f"{i:03}": i for i in range(999)}
    table = KeyedTable(spark, str(tmp_path), "key", DDL)
    table.start(create_literal_table(spark, expected.items(), DDL))
    files_before = set(table.read().inputFiles())
    updates = {"110": 0, "110a": 1, "z": 2}
    batch_df = stored(create_literal_table(spark, updates.items(), DDL))

    matches = table.lookup(batch_df)
    table.upsert(batch_df, 1)

    matches.explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]
    assert matches.collect() == [("110", 110)]
    assert (
        files_before < set(table.read().inputFiles())
        and table.changes.read().count() == 3
    )
    assert (
        table.read().count() == 1_002
        and dict(table.read().collect()) == expected | updates
    )
    for key in (None, "", "148", "149", "500", "z"):
        matches = table.lookup(
            create_literal_table(spark, [(key,)], "key string")
        ).collect()
        assert dict(matches).get(key) == (expected | updates).get(key)


def test_upsert_is_atomic_and_skips_committed_steps(spark, table):
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "int(1 / (3 - id)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, 1)
    assert table.last_step() == 0 and table.read().count() == 3

    for value in (10, 20):
        table.upsert(create_literal_table(spark, [("a", value)], DDL), 1)
    assert dict(table.read().collect()) == {"a": 10, "b": 2, None: 3}


def test_correcting_huge_amount_does_not_lose_precision(spark, tmp_path):
    bills = [make_bill(1, "a", 19.99, UNPAID), make_bill(2, "a", 1e18, UNPAID)]
    correction = make_change_event(1, make_bill(2, "a", 0.02, UNPAID), minute=0)
    data = build(tmp_path, billing_transactions=bills, billing_updates=[correction])

    assert (
        summary_incremental_refresh(spark, data.path).first().num_valor_nao_pago
        == 20.01
    )
    assert stream_open_debt(spark, data.path).first().open_amount == 20.01


def test_ledger_reload_removes_stale_month_partitions(spark, data, dataset, tmp_path):
    billing_ledger_load(spark, data.path, str(tmp_path))
    assert (
        billing_ledger_load(spark, dataset("identical").path, str(tmp_path)).count()
        == 6
    )
    partitions = [
        path.name for path in (tmp_path / "ledger").iterdir() if path.is_dir()
    ]
    assert partitions == ["ledger_month=2020-01-01"]


def test_debt_stream_loads_ledger_with_bounded_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 50)
    bills = [make_bill(i % 1_000, "a", 1.0, UNPAID) for i in range(1_200)]
    correction = make_change_event(1, make_bill(2, "a", 3.0, UNPAID), minute=0)
    data = build(
        tmp_path / "in", billing_transactions=bills, billing_updates=[correction]
    )

    (debt,) = stream_open_debt(spark, data.path, str(tmp_path / "out")).collect()

    files = (tmp_path / "out" / "ledger" / "loaded").rglob("part-*")
    assert max(pq.read_metadata(file).num_rows for file in files) < 100
    assert (debt.open_bills, debt.open_amount) == (1_000, 1_002.0)


def test_debt_stream_aggregates_debtors_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger_operators, "BILLS_PER_TASK", 50)
    bills = [make_bill(i, f"d{i}", 1.0, UNPAID) for i in range(1_000)]
    updates = [
        make_change_event(i, make_bill(i, f"d{i}", 3.0, UNPAID), minute=0)
        for i in range(1_000)
    ]
    data = build(tmp_path / "in", billing_transactions=bills, billing_updates=updates)

    debts = stream_open_debt(
        spark, data.path, str(tmp_path / "out"), batches=1
    ).collect()

    files = (tmp_path / "out" / "debtors").rglob("part-*")
    assert max(pq.read_metadata(file).num_rows for file in files) < 100
    assert [(debt.open_bills, debt.open_amount) for debt in debts] == [(1, 3.0)] * 1_000


def test_large_read_and_lookup_have_bounded_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "FEW_KEYS", 10)
    monkeypatch.setattr(keyed, "VERSIONS_PER_TASK", 50)
    initial = {None: -1} | {str(i): i + 1 for i in range(1_000)}
    updates = {None: 7, "new": 8} | {str(i): i % 2 for i in range(100)}
    table = KeyedTable(spark, str(tmp_path), "key", DDL)
    table.start(create_literal_table(spark, initial.items(), DDL))
    table.upsert(
        create_literal_table(spark, updates.items(), DDL), 1, F.col("value") == 0
    )
    current = {key: value for key, value in (initial | updates).items() if value}
    keys = [None, None, "absent", *map(str, range(900))]

    matches_df = table.lookup(
        create_literal_table(spark, [(key,) for key in keys], "key string")
    )

    expected_matches = {key: current[key] for key in keys if key in current}
    for df, expected in ((table.read(), current), (matches_df, expected_matches)):
        rows = df.select("key", "value", F.spark_partition_id()).collect()
        assert len(rows) == len(expected) and dict(row[:2] for row in rows) == expected
        assert max(Counter(row[2] for row in rows).values()) < 100
