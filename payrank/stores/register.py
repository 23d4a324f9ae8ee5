"""Persistent person register."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.text import is_blank
from payrank.operators.ordering import get_latest_per_key
from payrank.operators.persons import PERSON_DDL, normalize_persons
from payrank.stores.keyed import KeyedTable
from payrank.workspace import scratch_tables

# Ordering columns for deduplication: the row that sorts last is a document's latest upload.
UPLOAD_ORDER = ["ts_envio", "id_arquivo", "sheet_row"]

_REGISTER_DDL = f"{PERSON_DDL}, ts_envio timestamp_ntz, id_arquivo bigint, sheet_row int, action string"


class PersonRegister:
    """Persistent table holding the most recently uploaded person record for each document."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, DOCUMENT_COLUMN, _REGISTER_DDL)

    def start(self, persons_df: DataFrame) -> None:
        """Initialize the register from one person per document, unless it already exists."""
        self.table.start(persons_df.withColumn("action", F.lit("kept")))

    def merge(self, uploaded_df: DataFrame, run_date: date) -> None:
        """Upsert raw workbook rows. Merges are idempotent and order-independent."""
        valid_df = uploaded_df.filter(~is_blank("nationalid"))
        latest_df = get_latest_per_key(valid_df, "nationalid", UPLOAD_ORDER)
        version_expr = f"struct({', '.join(UPLOAD_ORDER)})"
        action = F.expr("IF(action IN ('kept', 'replaced'), 'replaced', 'inserted')")
        with scratch_tables(uploaded_df.sparkSession, "register_merge") as store:
            incoming_df = store(
                normalize_persons(latest_df, run_date, keep=UPLOAD_ORDER)
            )
            existing_df = self.table.lookup(incoming_df)
            versions_df = existing_df.selectExpr(
                DOCUMENT_COLUMN, f"{version_expr} AS upload", "action"
            )
            joined_df = incoming_df.join(versions_df, DOCUMENT_COLUMN, "left")
            newer_df = joined_df.filter(f"upload IS NULL OR {version_expr} > upload")
            changes_df = newer_df.withColumn("action", action).drop("upload")
            self.table.upsert(changes_df, self.table.last_step() + 1)

    def persons(self) -> DataFrame:
        """Return the current person records with their source file ID and merge action."""
        return self.table.read().drop("ts_envio", "sheet_row")
