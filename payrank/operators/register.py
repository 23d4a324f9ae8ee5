"""Primary key validation for raw person records, which are keyed by document number."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.text import is_blank
from payrank.operators.joins import join_lookup
from payrank.operators.persons import normalize_persons


def validate_keys(raw_df: DataFrame) -> DataFrame:
    """Return each document's total and distinct row counts, `outcome` and one `person` record.

    A document is accepted unless it is blank (no_key) or has conflicting rows (conflict).
    """
    versions = raw_df.groupBy(*raw_df.columns).count()
    documents = versions.groupBy(F.col("nationalid").alias(DOCUMENT_COLUMN)).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min(F.struct(*raw_df.columns)).alias("person"),
    )
    outcome = (
        F.when(is_blank(DOCUMENT_COLUMN), "no_key")
        .when(F.col("version_count") > 1, "conflict")
        .otherwise("accepted")
    )
    return documents.withColumn("outcome", outcome)


def get_accepted_persons(validated_df: DataFrame, run_date: date) -> DataFrame:
    """Return one normalized person record for each document accepted by `validate_keys`."""
    return normalize_persons(
        validated_df.filter("outcome = 'accepted'").select("person.*"), run_date
    )


def get_rejected_rows(raw_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return all raw rows of the documents rejected by `validate_keys`, with their outcome."""
    missing_key_df = raw_df.filter(is_blank("nationalid")).withColumn(
        "outcome", F.lit("no_key")
    )
    conflicts = validated_df.filter("outcome = 'conflict'").selectExpr(
        f"{DOCUMENT_COLUMN} AS nationalid", "outcome"
    )
    return missing_key_df.unionByName(
        join_lookup(raw_df, conflicts, "nationalid", "inner")
    )
