"""Read input tables as streams and process the available data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from payrank.errors import InputError
from payrank.files import (
    list_complete_folders,
    is_file,
    get_file_fingerprint,
    list_visible_files,
)
from payrank.sources.tables import Table
from payrank.sources.xlsx_source import stream_xlsx
from payrank.stores.keyed import write_folder

DEFAULT_BATCHES = 3


def read_table_stream(
    spark: SparkSession, table: Table, data_dir: str, job_dir: str, num_batches: int
) -> DataFrame:
    """Stream a table with its declared schema, reading existing files in about `num_batches` batches.

    A folder of Parquet files or workbooks is monitored in place. A single file cannot be, so its
    rows are first split, in order, into a staging folder under `job_dir`. If that file changes
    later, the job fails, because new rows cannot be distinguished from those already ingested.
    """

    def get_files_per_trigger(files: list[str]) -> int:
        return math.ceil(len(files) / num_batches) or 1

    workbook_path = table.kept_in_workbooks(spark, data_dir)
    path = workbook_path or table.path(data_dir)
    if workbook_path and not is_file(spark, path):
        files_per_trigger = get_files_per_trigger(list_visible_files(path))
        return stream_xlsx(
            spark, path, table.ddl, files_per_trigger, requireColumns=True
        )
    df = table.read(spark, data_dir)
    if is_file(spark, path):
        path = _prepare_input_folder(df, path, job_dir, num_batches)
        df = spark.read.schema(table.ddl).parquet(path)
    reader = spark.readStream.schema(table.ddl)
    return reader.option(
        "maxFilesPerTrigger", get_files_per_trigger(df.inputFiles())
    ).parquet(path)


def _prepare_input_folder(
    df: DataFrame, source_file: str, job_dir: str, num_batches: int
) -> str:
    """Stage a single file's rows as multiple files, if not yet done, and return their folder."""
    spark = df.sparkSession
    staging_name = f"inbox-{get_file_fingerprint(spark, source_file)}"
    staged_names = {
        name
        for name in list_complete_folders(spark, job_dir)
        if name.startswith("inbox")
    }
    if staged_names - {staging_name}:
        raise InputError(
            f"{source_file} has changed since it was streamed; "
            "deliver new rows as further files of a folder, or choose a new output folder"
        )
    if not staged_names:
        records_per_file = math.ceil(df.count() / num_batches)
        write_folder(
            df, f"{job_dir}/{staging_name}", maxRecordsPerFile=records_per_file
        )
    return f"{job_dir}/{staging_name}"


def run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    """Process everything that has arrived since the job's last run, then stop."""
    writer = writer.option("checkpointLocation", f"{job_dir}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
