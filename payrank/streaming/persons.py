"""Streaming ingestion and normalization of person records from uploaded workbooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.operators.persons import PERSON_DDL, normalize_persons
from payrank.sources.tables import PERSON_WORKBOOKS
from payrank.sources.workbooks import parse_workbooks
from payrank.stores.keyed import StepFolders
from payrank.streaming.arrivals import (
    DEFAULT_BATCHES,
    read_table_stream,
    run_available_now,
)
from payrank.workspace import resolve_output_folder

INTAKE_DDL = f"id_arquivo bigint, sheet_row int, {PERSON_DDL}"
QUARANTINE_DDL = "id_arquivo bigint, nm_arquivo string, reason string"


def intake_writer(
    uploads_df: DataFrame, persons: StepFolders, quarantine: StepFolders, run_date: date
) -> DataStreamWriter:
    """Append the normalized person records of each micro-batch and quarantine invalid files."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_workbooks(batch_df)
        normalized_df = normalize_persons(
            parsed.persons, run_date, keep=["id_arquivo", "sheet_row"]
        )
        persons.write(normalized_df, batch_id)
        quarantine.write(parsed.quarantine, batch_id)

    return uploads_df.writeStream.foreachBatch(ingest_batch)


def stream_person_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest each upload once: normalized records go to `persons`, invalid files to `quarantine`."""
    job_dir = resolve_output_folder(spark, output_dir, "stream_person_intake")
    persons = StepFolders(spark, f"{job_dir}/persons", INTAKE_DDL)
    quarantine = StepFolders(spark, f"{job_dir}/quarantine", QUARANTINE_DDL)
    uploads_df = read_table_stream(spark, PERSON_WORKBOOKS, data_dir, job_dir, batches)
    run_available_now(intake_writer(uploads_df, persons, quarantine, run_date), job_dir)
    return persons.read().drop("step")
