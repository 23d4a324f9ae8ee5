"""Writer for the `xlsx` data source. Each task streams its rows into single-sheet workbooks.

Files are staged under hidden names until the job commits, so readers never see failed task output.
"""

import math
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import chain, islice
from typing import BinaryIO
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from payrank.errors import InputError
from payrank.files import resolve_filesystem
from payrank.sources.xlsx import EXCEL_EPOCH, MAX_ROWS

_MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# OOXML parts required in addition to the worksheet. Styles 1 and 2 format dates and timestamps.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NAMESPACE}/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">
        <sheets><sheet name={{name}} sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NAMESPACE}">
        <fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>
        <cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/>
        <xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}

# Matches control characters, and underscores a reader would mistake for the start of an escape.
_ESCAPE_PATTERN = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class XlsxWriter(DataSourceArrowWriter):
    """Appends workbooks to a folder. Nulls, empty strings and non-finite numbers are left blank."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.path = options["path"]
        self.sheet = options.get("sheet", "Data")
        self.header = schema.names
        self.rows_per_file = min(
            int(options.get("maxRecordsPerFile", MAX_ROWS)), MAX_ROWS - 1
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        (fs, folder), file_names = resolve_filesystem(self.path), []
        fs.create_dir(folder)
        rows = (
            row
            for batch in iterator
            for row in zip(*(column.to_pylist() for column in batch))
        )
        for first_row in rows:
            file_names.append(f"part-{uuid.uuid4().hex}.xlsx")
            file_rows = chain(
                [self.header, first_row], islice(rows, self.rows_per_file - 1)
            )
            with fs.open_output_stream(f"{folder}/_{file_names[-1]}") as file:
                write_workbook(file, self.sheet, file_rows)
        return WrittenFiles(file_names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        fs, folder = resolve_filesystem(self.path)
        fs.create_dir(folder)
        for file_name in chain.from_iterable(message.names for message in messages):
            fs.move(f"{folder}/_{file_name}", f"{folder}/{file_name}")
        fs.open_output_stream(f"{folder}/_SUCCESS").close()


def write_workbook(file: BinaryIO, sheet_name: str, rows: Iterable[Sequence]) -> None:
    """Stream the rows into a single-sheet workbook."""
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, template in _FIXED_PARTS.items():
            archive.writestr(path, template.format(name=quoteattr(sheet_name)))
        with archive.open("xl/worksheets/sheet1.xml", "w") as part:
            part.write(f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetData>'.encode())
            for row_number, row in enumerate(rows, start=1):
                part.write(
                    f'<row r="{row_number}">{"".join(map(_serialize_cell, row))}</row>'.encode()
                )
            part.write(b"</sheetData></worksheet>")


def _serialize_cell(value: object) -> str:
    match value:
        case None:
            return "<c/>"
        case bool():
            return f'<c t="b"><v>{int(value)}</v></c>'
        case int() | float() | Decimal():
            return f"<c><v>{value}</v></c>" if math.isfinite(value) else "<c/>"
        case datetime():
            return f'<c s="2"><v>{(value.replace(tzinfo=None) - EXCEL_EPOCH) / timedelta(1)}</v></c>'
        case date():
            return f'<c s="1"><v>{(value - EXCEL_EPOCH.date()).days}</v></c>'
        case str():
            text = escape(
                _ESCAPE_PATTERN.sub(lambda match: f"_x{ord(match[0]):04X}_", value)
            )
            return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    raise InputError(f"a cell cannot hold a {type(value).__name__}")
