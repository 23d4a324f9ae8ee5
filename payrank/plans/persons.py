"""Ingest, normalize and sample person records, and load them into the register."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import DEFAULT_RUN_DATE, DEFAULT_SAMPLE_FRACTION, DEFAULT_SEED
from payrank.operators.persons import (
    union_persons,
    count_rows_per_document,
    normalize_persons,
    normalize_persons_wide,
)
from payrank.operators.register import (
    get_accepted_persons,
    validate_keys,
    get_rejected_rows,
)
from payrank.operators.sampling import sample_exact
from payrank.plans import inputs
from payrank.sources.tables import (
    BILLS,
    FINANCIAL_HEALTH,
    MANUAL_CUSTOMERS,
    PERSON_RAW,
    publish,
)
from payrank.sources.typed_workbooks import TypedWorkbooks
from payrank.sources.workbooks import parse_workbooks, read_uploads
from payrank.stores.register import PersonRegister
from payrank.workspace import materialize, resolve_output_folder, run_concurrently


def workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded workbooks into one raw person table.

    Writes the rows to `persons`, null and unreadable files to `quarantine`, and each readable
    file's row count and missing columns to `file_report`.
    """
    folder = resolve_output_folder(spark, output_dir, "workbook_ingest")
    parsed = parse_workbooks(read_uploads(spark, data_dir))
    persons, *_ = run_concurrently(
        spark,
        lambda: publish(parsed.persons.drop("ts_envio"), f"{folder}/persons"),
        lambda: publish(parsed.quarantine, f"{folder}/quarantine"),
        lambda: publish(parsed.report, f"{folder}/file_report"),
    )
    return persons


def workbook_typed_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read every sheet of the uploaded workbooks, regardless of header, and infer its schema.

    Writes non-empty cells to `cells`, each sheet's schema to `columns`, and null and unreadable
    files to `quarantine`. Use `TypedWorkbooks.load` to access each sheet as a separate table.
    """
    folder = resolve_output_folder(spark, output_dir, "workbook_typed_read")
    tables = TypedWorkbooks.of(read_uploads(spark, data_dir))._asdict()
    write_tasks = (
        partial(publish, table, f"{folder}/{name}") for name, table in tables.items()
    )
    return TypedWorkbooks(*run_concurrently(spark, *write_tasks)).cells


def person_normalize(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Normalize the register to full name, translated gender, birth date, age and full address."""
    return normalize_persons(PERSON_RAW.read(spark, data_dir), run_date)


def person_wide(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Normalize the register, keeping name and address components as separate columns."""
    return normalize_persons_wide(PERSON_RAW.read(spark, data_dir), run_date)


def person_sample_exact(
    spark: SparkSession,
    data_dir: str,
    share: float = DEFAULT_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a deterministic sample of an exact fraction of the register's rows."""
    return sample_exact(PERSON_RAW.read(spark, data_dir), share, seed)


def append_manual_customers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Append manually entered customers, who lack gender and age, to the normalized register."""
    manual_customers = MANUAL_CUSTOMERS.read(spark, data_dir)
    return union_persons(person_normalize(spark, data_dir, run_date), manual_customers)


def person_register_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load the register, enforcing its primary key, and return each document's validation result.

    Writes one normalized row per accepted document to `register`, and all raw rows whose document
    is blank or has conflicting attributes to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "person_register_load")
    raw_persons = PERSON_RAW.read(spark, data_dir)
    validated = materialize(validate_keys(raw_persons))
    run_concurrently(
        spark,
        lambda: publish(
            get_accepted_persons(validated, run_date), f"{folder}/register"
        ),
        lambda: publish(
            get_rejected_rows(raw_persons, validated), f"{folder}/quarantine"
        ),
    )
    return validated.drop("person")


def person_register_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the uploaded workbooks into the stored `register`, keeping the latest values.

    The first run in an output folder initializes the register from the accepted raw persons.
    """
    folder = resolve_output_folder(spark, output_dir, "person_register_upsert")
    register = PersonRegister(spark, f"{folder}/register")
    accepted_persons = get_accepted_persons(
        validate_keys(PERSON_RAW.read(spark, data_dir)), run_date
    )
    parsed, _ = run_concurrently(
        spark,
        lambda: parse_workbooks(read_uploads(spark, data_dir)),
        lambda: register.start(accepted_persons),
    )
    register.merge(parsed.persons, run_date)
    return register.persons()


def customer_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per document in each table, and flag billed documents with no customer record."""
    row_counts = count_rows_per_document(
        person_rows=inputs.read_registered_documents(spark, data_dir),
        manual_rows=MANUAL_CUSTOMERS.read(spark, data_dir),
        health_rows=FINANCIAL_HEALTH.read(spark, data_dir),
        billing_rows=BILLS.read(spark, data_dir),
    )
    return row_counts.selectExpr(
        "*", "billing_rows > 0 AND person_rows + manual_rows = 0 AS is_orphan"
    )
