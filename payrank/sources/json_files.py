"""JSON exports: one object per row, with four decimal places, ISO dates and null fields omitted.

Each task writes its own file, either as JSON Lines or as a single JSON array.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payrank.conventions import DOCUMENT_COLUMN
from payrank.functions.numbers import round_half_even

EXPORT_DECIMALS = 4

# Maps table column names to the field names that downstream consumers expect.
EXPORT_NAMES = {DOCUMENT_COLUMN: "fiscalDocument"}

_JSON_OPTIONS = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}

# JSON repeats the field names in every row, so exports above this row count are compressed.
MAX_PLAIN_ROWS = 1_000_000


def choose_compression(rows: int) -> str:
    """Return the compression codec for a row count: gzip above `MAX_PLAIN_ROWS`, else none."""
    return "gzip" if rows > MAX_PLAIN_ROWS else "none"


def to_export_format(rows: DataFrame) -> DataFrame:
    """Rename columns for export, round doubles and replace non-finite values with null."""
    columns = [
        round_half_even(name, EXPORT_DECIMALS) if dtype == "double" else name
        for name, dtype in rows.dtypes
    ]
    return rows.select(*columns).toDF(*_export_schema(rows.schema).names)


def write_json_lines(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite the directory at `path` with JSON Lines files."""
    _overwrite_writer(to_export_format(rows), compression).options(
        **_JSON_OPTIONS
    ).json(path)


def write_json_arrays(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite the directory at `path` with files that each contain one JSON array of rows."""
    json_df = to_export_format(rows).select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("line")
    )
    lines_df = json_df.mapInArrow(_wrap_in_json_array, "line string")
    _overwrite_writer(lines_df, compression).option("maxRecordsPerFile", 0).text(path)
    if rows.sparkSession.read.text(path).isEmpty():
        # Spark runs no tasks for a DataFrame it knows is empty, so write the empty array explicitly.
        _overwrite_writer(rows.sparkSession.sql("SELECT '[]'"), compression).text(path)


def _overwrite_writer(rows: DataFrame, compression: str) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("compression", compression)
    return writer.option("zlib.compress.level", "BEST_SPEED")


def _wrap_in_json_array(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream a partition's JSON objects as one array by adding brackets and commas."""
    last_object = pa.array([], pa.string())
    yield pa.record_batch({"line": ["["]})
    for batch in batches:
        objects = pa.concat_arrays([last_object, batch["line"].cast(pa.string())])
        last_object = objects[-1:]
        yield pa.record_batch(
            {"line": pc.binary_join_element_wise(objects[:-1], "", ",")}
        )
    yield pa.record_batch({"line": [*last_object.to_pylist(), "]"]})


def read_json_export(
    spark: SparkSession, path: str, schema: StructType, arrays: bool = False
) -> DataFrame:
    """Read a JSON export into a DataFrame with `schema`, failing fast on malformed files."""
    reader = spark.read.schema(_export_schema(schema)).options(
        mode="FAILFAST", multiLine=arrays
    )
    return reader.json(path).toDF(*schema.names)


def read_json_lines_with_field_count(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a JSON Lines export, adding each object's number of keys as `field_count`."""
    parsed_df = spark.read.text(path).select(
        F.from_json("value", _export_schema(schema), {"mode": "FAILFAST"}).alias("row"),
        F.size(F.json_object_keys("value")).alias("field_count"),
    )
    return parsed_df.select("row.*", "field_count").toDF(*schema.names, "field_count")


def _export_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(EXPORT_NAMES.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
