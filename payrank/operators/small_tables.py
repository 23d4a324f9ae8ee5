"""Helpers for collecting and creating small DataFrames, such as settings and fitted models."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrank.errors import InputError

# Settings tables are handwritten and converted to expressions; more rows indicate invalid input.
MAX_SETTINGS_ROWS = 1_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Raise `InputError` rather than truncate if they exceed `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"there are more than {limit} {description}")
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as a fitted model, with exact size statistics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
