"""Read every sheet of uploaded workbooks, accepting any header and inferring column types."""

import io
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from payrank.errors import InputError
from payrank.operators.small_tables import collect_bounded
from payrank.sources.sheets import VALUE_COLUMNS, Sheet, SheetColumn
from payrank.sources.workbooks import repartition_to_fill_cores
from payrank.sources.xlsx import (
    MAX_COLUMNS,
    UnreadableWorkbook,
    Workbook,
    reporting_damage,
)
from payrank.workspace import stored

_SHEET_FIELDS = {
    "id_arquivo": pa.int64(),
    "sheet_number": pa.int32(),
    "sheet_name": pa.string(),
}
_CELL_FIELDS = {
    "sheet_row": pa.int32(),
    "sheet_column": pa.int32(),
    "column_name": pa.string(),
    "column_type": pa.string(),
    "number_value": pa.float64(),
    "boolean_value": pa.bool_(),
    "text_value": pa.string(),
}
_METADATA_FIELDS = {"field": pa.string(), "n_values": pa.int64(), "reason": pa.string()}

# Each record holds a cell, a column's metadata, or the reason a file was quarantined.
_RECORD_SCHEMA = pa.schema(
    {**_SHEET_FIELDS, **_CELL_FIELDS, **_METADATA_FIELDS, "nm_arquivo": pa.string()}
)


class TypedWorkbooks(NamedTuple):
    """Parsed workbooks: non-null cells, column metadata for every sheet, and quarantined files."""

    cells: DataFrame
    columns: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, uploads_df: DataFrame) -> "TypedWorkbooks":
        """Parse each upload once. Types are inferred per sheet, so cells are never shuffled."""
        files_df = repartition_to_fill_cores(
            uploads_df.select("id_arquivo", "nm_arquivo", "conteudo")
        )
        records_df = stored(
            files_df.mapInArrow(_parse_uploads, from_arrow_schema(_RECORD_SCHEMA))
        )
        return cls(
            records_df.where("sheet_row IS NOT NULL").select(
                *_SHEET_FIELDS, *_CELL_FIELDS
            ),
            records_df.where("field IS NOT NULL").select(
                *_SHEET_FIELDS, *SheetColumn._fields
            ),
            records_df.where("reason IS NOT NULL").select(
                "id_arquivo", "nm_arquivo", "reason"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TypedWorkbooks":
        """Load the `cells`, `columns` and `quarantine` Parquet tables from `folder`."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))

    def sheet(self, id_arquivo: int, sheet: int | str = 1) -> DataFrame:
        """Pivot a sheet, selected by number or name, into a table with a leading `_row` number."""
        sheet_key = F.col("sheet_name" if isinstance(sheet, str) else "sheet_number")
        sheet_filter = (F.col("id_arquivo") == id_arquivo) & (sheet_key == sheet)
        columns = collect_bounded(
            self.columns.where(sheet_filter), "columns in a sheet", MAX_COLUMNS
        )
        if not columns:
            raise InputError(
                f"file {id_arquivo} has no sheet {sheet!r} with anything in it"
            )
        cell_entries = F.collect_list(
            F.struct("sheet_column", F.struct(*VALUE_COLUMNS.values()))
        )
        grouped_cells = self.cells.where(sheet_filter).groupBy(
            F.col("sheet_row").alias("_row")
        )
        value_exprs = (
            F.col("cells")[column.sheet_column][
                VALUE_COLUMNS[column.column_type]
            ].alias(column.field)
            for column in sorted(columns)
        )
        return grouped_cells.agg(
            F.map_from_entries(cell_entries).alias("cells")
        ).select("_row", *value_exprs)


def _parse_uploads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, file_name, content in zip(*batch.columns):
            try:
                tables = _read_workbook_records(content.as_py(), file_id.as_py())
            except UnreadableWorkbook as error:
                error_table = pa.table({"reason": [str(error)]})
                tables = [
                    _to_records(
                        error_table,
                        id_arquivo=file_id.as_py(),
                        nm_arquivo=file_name.as_py(),
                    )
                ]
            for table in tables:
                yield from table.to_batches()


def _read_workbook_records(content: bytes | None, file_id: int) -> list[pa.Table]:
    """Read all sheets of a workbook eagerly, so a corrupt file produces no partial output."""
    if content is None:
        raise UnreadableWorkbook("no content")
    tables = []
    with reporting_damage():
        workbook = Workbook(io.BytesIO(content))
        for sheet_number, sheet_name in workbook.sheet_names.items():
            sheet = Sheet.read(workbook, sheet_number)
            sheet_metadata = dict(
                zip(_SHEET_FIELDS, (file_id, sheet_number, sheet_name))
            )
            columns = pa.Table.from_pylist(
                [column._asdict() for column in sheet.columns]
            )
            tables += [
                _to_records(table, **sheet_metadata)
                for table in (sheet.typed_cells(), columns)
            ]
    return tables


def _to_records(rows: pa.Table, **constants: object) -> pa.Table:
    def build_column(field: pa.Field) -> pa.Array | pa.ChunkedArray:
        if field.name in rows.column_names:
            return rows[field.name].cast(field.type)
        return pa.repeat(pa.scalar(constants.get(field.name), field.type), len(rows))

    return pa.table(list(map(build_column, _RECORD_SCHEMA)), schema=_RECORD_SCHEMA)
