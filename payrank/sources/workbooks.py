"""Read person records from uploaded xlsx workbooks, parsing files in parallel and only once."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payrank.conventions import MISSING_TEXT
from payrank.files import list_entry_names
from payrank.operators.small_tables import create_literal_table
from payrank.sources.tables import PERSON_RAW, PERSON_WORKBOOKS
from payrank.sources.xlsx import (
    UnreadableWorkbook,
    read_first_sheet_rows,
    reporting_damage,
)
from payrank.workspace import get_parallelism, materialize

_FIELDS = PERSON_RAW.columns

# Each file produces one record per person, plus a status record with a null `sheet_row`.
_RECORD_SCHEMA = pa.schema(
    {
        "id_arquivo": pa.int64(),
        "ts_envio": pa.timestamp("us"),
        "sheet_row": pa.int32(),
        **dict.fromkeys(_FIELDS, pa.string()),
        "nm_arquivo": pa.string(),
        "reason": pa.string(),
        "person_rows": pa.int64(),
        "missing_columns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ParsedWorkbooks:
    """Person records and per-file status parsed from a set of uploads."""

    records: DataFrame

    @property
    def persons(self) -> DataFrame:
        """Raw person records, with their file id, upload time and sheet row number."""
        persons_df = self.records.where("sheet_row IS NOT NULL")
        return persons_df.select("id_arquivo", "ts_envio", "sheet_row", *_FIELDS)

    @property
    def quarantine(self) -> DataFrame:
        """Files with null or unreadable content, with the failure reason."""
        return self.records.where("reason IS NOT NULL").select(
            "id_arquivo", "nm_arquivo", "reason"
        )

    @property
    def report(self) -> DataFrame:
        """The person row count and missing columns for each readable file."""
        files_df = self.records.where("person_rows IS NOT NULL")
        return files_df.select(
            "id_arquivo", "nm_arquivo", "person_rows", "missing_columns"
        )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploads table, a raw file directory of the same name, or their union if both exist."""
    entry_names = list_entry_names(spark, data_dir)
    if PERSON_WORKBOOKS.name not in entry_names:
        return PERSON_WORKBOOKS.read(spark, data_dir)
    uploads_df = _read_files_as_uploads(spark, f"{data_dir}/{PERSON_WORKBOOKS.name}")
    has_table = f"{PERSON_WORKBOOKS.name}.parquet" in entry_names
    return (
        uploads_df.union(PERSON_WORKBOOKS.read(spark, data_dir))
        if has_table
        else uploads_df
    )


def _read_files_as_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-hidden files, with the path hash as id and the modification time as upload time."""
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    contents_df = files_df.select("path", "modificationTime", "content")
    # Spark lists empty files but returns no rows for them, so recover them from the file listing.
    listing_df = create_literal_table(
        spark, [(file,) for file in files_df.inputFiles()], "path string"
    )
    normalized_path = F.regexp_replace("path", ":///", ":/").alias("path")
    empty_files_df = listing_df.select(normalized_path).subtract(
        files_df.selectExpr("_metadata.file_path path").select(normalized_path)
    )
    uploads_df = contents_df.unionByName(
        empty_files_df, allowMissingColumns=True
    ).select(F.xxhash64("path"), "*")
    return PERSON_WORKBOOKS.conform(uploads_df.toDF(*PERSON_WORKBOOKS.columns))


def parse_workbooks(uploads_df: DataFrame) -> ParsedWorkbooks:
    """Parse the first sheet of each upload. Corrupt files are quarantined and don't fail the job."""
    schema = from_arrow_schema(_RECORD_SCHEMA, prefer_timestamp_ntz=True)
    records_df = repartition_to_fill_cores(uploads_df).mapInArrow(
        _parse_uploads, schema
    )
    return ParsedWorkbooks(materialize(records_df))


def repartition_to_fill_cores(uploads_df: DataFrame) -> DataFrame:
    """Repartition uploads only if Spark's size-based input splits would leave cores idle."""
    if uploads_df.rdd.getNumPartitions() < get_parallelism(uploads_df):
        return uploads_df.repartition(get_parallelism(uploads_df), "id_arquivo")
    return uploads_df


def _parse_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            (upload,) = batch.slice(index, 1).to_pylist()
            persons, status = _parse_upload(upload["conteudo"])
            file_metadata = {
                "id_arquivo": upload["id_arquivo"],
                "ts_envio": upload["ts_envio"],
            }
            records = [*persons, {"nm_arquivo": upload["nm_arquivo"], **status}]
            yield pa.RecordBatch.from_pylist(
                [file_metadata | record for record in records], _RECORD_SCHEMA
            )


def _parse_upload(content: bytes | None) -> tuple[list[dict], dict]:
    """Parse one file and return its person records and parse status."""
    if content is None:
        return [], {"reason": "no content"}
    try:
        with reporting_damage():
            rows = list(read_first_sheet_rows(content))
    except UnreadableWorkbook as error:
        return [], {"reason": str(error)}

    header = rows[0][1] if rows else {}
    first_column_by_name = {
        name.lower(): column for column, name in sorted(header.items(), reverse=True)
    }
    column_by_field = {
        field: first_column_by_name[field]
        for field in _FIELDS
        if field in first_column_by_name
    }
    persons = [
        {"sheet_row": row_number}
        | {
            field: text
            for field, column in column_by_field.items()
            if (text := cells.get(column)) != MISSING_TEXT
        }
        for row_number, cells in rows[1:]
    ]
    missing_columns = [field for field in _FIELDS if field not in column_by_field]
    return persons, {"person_rows": len(persons), "missing_columns": missing_columns}
