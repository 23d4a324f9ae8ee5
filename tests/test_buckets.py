"""Tests that the ledger's initial load is bucketed, so merges do not shuffle it."""

from pyspark.sql import functions as F

from payrank.operators.small_tables import create_literal_table
from payrank.sources.tables import BILL_CHANGES, BILLS
from payrank.stores.keyed import BucketedTable, KeyedTable
from payrank.stores.ledger import BillLedger
from tests.support.comparing import assert_same_rows
from tests.support.plans import get_query_plan

DDL = "key string, value int"


def test_ledger_joins_use_bucketed_scan(spark, configure, data, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    changes_df = BILL_CHANGES.read(spark, data.path)
    BillLedger(spark, str(tmp_path)).start(BILLS.read(spark, data.path))
    ledger = BillLedger(spark, str(tmp_path))

    ledger.merge(changes_df)

    assert "Bucketed: true" in get_query_plan(ledger.bills())
    assert "Bucketed: true" in get_query_plan(ledger.table.lookup(changes_df))
    assert_same_rows(ledger.bills(), data.expected("billing_ledger_merge"))
    assert not spark.catalog.listTables(pattern="payrank_*")


def test_handles_null_keys_special_character_paths_and_unbucketed_loads(
    spark, tmp_path
):
    keys_df = create_literal_table(spark, [("a",), (None,)], "key string")
    for table_cls in (BucketedTable, KeyedTable):
        path = f"{tmp_path}/d'água 100%/{table_cls.__name__}"
        table_cls(spark, path, "key", DDL).start(
            create_literal_table(spark, [("a", 1), (None, 3)], DDL)
        )
        table = BucketedTable(spark, path, "key", DDL)

        table.upsert(create_literal_table(spark, [("a", 5)], DDL), 1)
        assert dict(table.read().collect()) == {"a": 5, None: 3}
        assert dict(table.lookup(keys_df).collect()) == {"a": 5, None: 3}

        table.upsert(
            create_literal_table(spark, [(None, 0)], DDL), 2, F.col("value") == 0
        )
        assert table.read().collect() == table.lookup(keys_df).collect() == [("a", 5)]
