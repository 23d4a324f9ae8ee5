"""The bill ledger and the per-customer tables maintained incrementally from its changes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.indicators import (
    TOTALS_DDL,
    merge_totals,
    negate_totals,
    aggregate_bills,
    to_indicators,
)
from payrank.operators.ledger import (
    BILL_ID,
    CHANGE_ORDER,
    compute_daily_debt_deltas,
    aggregate_open_debt,
)
from payrank.operators.ordering import get_latest_per_key
from payrank.sources.tables import BILL_CHANGES, BILLS
from payrank.stores.keyed import BucketedTable, KeyedTable
from payrank.workspace import scratch_tables


class BillLedger:
    """Stores the latest state of each bill.

    Deleted bills are kept as tombstones, so that an out-of-order change cannot restore them. Changed
    bills carry their `previous` state, so that derived tables can retract it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        ddl = f"{BILL_CHANGES.ddl}, previous struct<{BILLS.ddl}>"
        self.table = BucketedTable(spark, path, BILL_ID, ddl)

    def start(self, bills_df: DataFrame) -> None:
        """Initialize the ledger with the deduplicated bills, unless it already exists."""
        self.table.start(
            bills_df.select(*BILLS.columns, F.lit(False).alias("fl_excluida"))
        )

    def exists(self) -> bool:
        return self.table.last_step() is not None

    def first_bills(self) -> DataFrame:
        """Return the bills of the initial load, with no changes applied."""
        return self.table.first_load().select(BILLS.columns)

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes. Out-of-order and duplicate changes are safe."""
        version_expr = f"struct({', '.join(CHANGE_ORDER)})"
        with scratch_tables(changes_df.sparkSession, "ledger_merge") as materialize:
            incoming_df = materialize(
                get_latest_per_key(changes_df, BILL_ID, CHANGE_ORDER)
            )
            existing_df = self.table.lookup(incoming_df).selectExpr(
                BILL_ID,
                f"{version_expr} AS applied",
                f"IF(fl_excluida, NULL, struct({', '.join(BILLS.columns)})) AS previous",
            )
            joined_df = incoming_df.join(existing_df, BILL_ID, "left")
            updates_df = joined_df.filter(
                f"applied IS NULL OR {version_expr} > applied"
            )
            self.table.upsert(updates_df.drop("applied"), self.table.last_step() + 1)

    def bills(self) -> DataFrame:
        """Return the current bills, each with the ID of its latest change."""
        return (
            self.table.read()
            .filter("NOT fl_excluida")
            .select(*BILLS.columns, "id_alteracao")
        )

    def movements(
        self, after_step: int, up_to_step: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the bill states retracted and added by the merges in (`after_step`, `up_to_step`]."""
        changes_df = self.table.changes.read(range(after_step + 1, up_to_step + 1))
        retracted_df = changes_df.filter("previous IS NOT NULL").select("previous.*")
        return retracted_df, changes_df.filter("NOT fl_excluida").select(BILLS.columns)


class LedgerDerivedTable(ABC):
    """A table with one row per document, maintained incrementally from a ledger's changes."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, bill_count: str
    ) -> None:
        self.table = KeyedTable(
            spark, path, DOCUMENT_COLUMN, f"{DOCUMENT_COLUMN} string, {ddl}"
        )
        self.bill_count = bill_count

    def catch_up(self, ledger: BillLedger) -> None:
        """Apply pending ledger merges. Reuses the ledger's step numbers, so none is applied twice."""
        applied_step = self.table.last_step()
        latest_step = ledger.table.last_step()
        if applied_step is None:
            self.table.start(self._from_bills(ledger.bills()), latest_step)
        elif applied_step < latest_step:
            updates_df = self._updated(*ledger.movements(applied_step, latest_step))
            self.table.upsert(
                updates_df, latest_step, remove_if=F.col(self.bill_count) == 0
            )

    @abstractmethod
    def _from_bills(self, bills_df: DataFrame) -> DataFrame:
        """Compute the full table from all bills."""

    @abstractmethod
    def _updated(self, retracted_df: DataFrame, added_df: DataFrame) -> DataFrame:
        """Compute updated rows for the documents affected by the retracted and added bills."""


class StoredSummary(LedgerDerivedTable):
    """The five indicators for each document with at least one bill."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, TOTALS_DDL, bill_count="num_transacoes")

    def indicators(self) -> DataFrame:
        return to_indicators(self.table.read())

    def _from_bills(self, bills_df: DataFrame) -> DataFrame:
        return aggregate_bills(bills_df)

    def _updated(self, retracted_df: DataFrame, added_df: DataFrame) -> DataFrame:
        deltas_df = aggregate_bills(added_df).unionByName(
            negate_totals(aggregate_bills(retracted_df))
        )
        existing_df = self.table.lookup(
            retracted_df.union(added_df).select(DOCUMENT_COLUMN).distinct()
        )
        return merge_totals(existing_df.unionByName(deltas_df))


class StoredDebtors(LedgerDerivedTable):
    """Count, total amount and oldest date of open bills, for each document that has any."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ddl = """open_bills bigint, open_amount double, oldest_date date,
            days array<struct<day date, bills bigint, cents double, excess double>>"""
        super().__init__(spark, path, ddl, bill_count="open_bills")

    def debts(self) -> DataFrame:
        return self.table.read().drop("days")

    def _from_bills(self, bills_df: DataFrame) -> DataFrame:
        return aggregate_open_debt(
            compute_daily_debt_deltas(bills_df), bills_df.count()
        )

    def _updated(self, retracted_df: DataFrame, added_df: DataFrame) -> DataFrame:
        deltas_df = compute_daily_debt_deltas(added_df).union(
            compute_daily_debt_deltas(retracted_df, sign=-1)
        )
        existing_df = self.table.lookup(deltas_df.select(DOCUMENT_COLUMN).distinct())
        daily_df = existing_df.select(DOCUMENT_COLUMN, F.inline("days")).unionByName(
            deltas_df
        )
        # The open bill count is a cheap upper bound on the number of stored daily rows.
        num_open_bills = self.table.versions().agg(F.sum("open_bills")).first()[0] or 0
        return aggregate_open_debt(daily_df, num_open_bills + deltas_df.count())
