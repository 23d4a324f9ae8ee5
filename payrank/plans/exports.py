"""Single-table exports. Each returns its rows as read back from the written files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrank.conventions import DEFAULT_RUN_DATE
from payrank.files import get_next_version_path
from payrank.plans import inputs
from payrank.plans.persons import person_normalize
from payrank.sources.json_files import (
    read_json_export,
    read_json_lines_with_field_count,
    write_json_arrays,
    write_json_lines,
)
from payrank.sources.tables import BILLS
from payrank.sources.xlsx_source import register_xlsx
from payrank.workspace import resolve_output_folder


def person_json_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Export the normalized person register to `persons`, and count each JSON object's fields."""
    path = f"{resolve_output_folder(spark, output_dir, 'person_json_export')}/persons"
    persons = person_normalize(spark, data_dir, run_date)
    write_json_lines(persons, path)
    return read_json_lines_with_field_count(spark, path, persons.schema)


def billing_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every billing row to `bills` as JSON Lines, using the five-column schema."""
    path = f"{resolve_output_folder(spark, output_dir, 'billing_json_export')}/bills"
    bills = BILLS.read(spark, data_dir)
    write_json_lines(bills, path)
    return read_json_export(spark, path, bills.schema)


def score_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the score table to `scores` as JSON arrays of row objects, with four decimal places."""
    path = f"{resolve_output_folder(spark, output_dir, 'score_json_export')}/scores"
    scores = inputs.scores(spark, data_dir)
    write_json_arrays(scores, path)
    return read_json_export(spark, path, scores.schema, arrays=True)


def score_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = 100_000,
) -> DataFrame:
    """Export the score table as xlsx workbooks, for users who work in spreadsheets.

    Every run adds a version to `scores`, since earlier workbooks may have been edited by hand.
    """
    path = get_next_version_path(
        spark, f"{resolve_output_folder(spark, output_dir, 'score_workbooks')}/scores"
    )
    scores = inputs.scores(spark, data_dir)
    register_xlsx(spark)
    scores.write.save(
        path, "xlsx", "append", sheet="Scores", maxRecordsPerFile=rows_per_file
    )
    return spark.read.load(path, "xlsx", scores.schema)
