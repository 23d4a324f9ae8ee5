"""Low-level parser for raw xlsx cell values. Runs on executors, one file at a time."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property
from string import digits
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from payrank.errors import InputError

NUMBER = "double"
BOOLEAN = "boolean"
TEXT = "string"
ERROR = "error"

# Types of date-formatted numeric cells, without and with a time component.
DATE, MOMENT = "date", "timestamp_ntz"

# Excel's sheet size limits and the default epoch for serial dates.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
EXCEL_EPOCH = datetime(1899, 12, 30)

# A cell's raw text value and its type, one of the constants above.
Cell = tuple[str, str]

# OOXML type codes for non-text cells.
_CELL_TYPES = {"n": NUMBER, "b": BOOLEAN, "e": ERROR}

# OOXML escapes characters that are invalid in XML as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff]|FFF[EF])_")

# IDs of the built-in date formats, and a pattern for the non-placeholder parts of custom formats.
_BUILT_IN_DATE_FORMATS = ("14", "15", "16", "17", "22")
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


class UnreadableWorkbook(InputError):
    """Raised when a file is corrupt or is not a workbook."""


@contextmanager
def reporting_damage() -> Iterator[None]:
    """Wrap errors in `UnreadableWorkbook`; corrupt files can raise almost any zip, zlib or XML error."""
    try:
        yield
    except (MemoryError, InputError):
        raise
    except Exception as error:
        raise UnreadableWorkbook(f"unreadable: {error!r}") from error


class Workbook:
    """An open xlsx file. Sheets are numbered from 1 in tab order."""

    def __init__(self, file: BinaryIO) -> None:
        self._archive = zipfile.ZipFile(file)
        path = self._links("")["officeDocument"]
        self._index = ElementTree.fromstring(self._archive.read(path))
        self._parts = self._links(path)
        self._namespace = self._index.tag.removesuffix("workbook")
        self._tabs = self._index.findall("{*}sheets/{*}sheet")

    @property
    def sheet_names(self) -> dict[int, str]:
        return {
            number: tab.get("name") for number, tab in enumerate(self._tabs, start=1)
        }

    @property
    def day_zero(self) -> datetime:
        """The epoch for this workbook's serial dates."""
        properties = self._index.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        return datetime(1904, 1, 1) if uses_1904_epoch else EXCEL_EPOCH

    def rows(
        self, sheet_number: int, infer_dates: bool = False
    ) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each non-empty row's number and its non-empty cells, keyed by column number.

        Dates are stored as numbers; set `infer_dates` to detect them from their number format.
        """
        date_styles = self._date_styles if infer_dates else ()
        (rel_id,) = (
            value
            for name, value in self._tabs[sheet_number - 1].items()
            if name.endswith("}id")
        )
        namespace = self._namespace
        shared_strings = self._shared_texts
        row_number = 0
        for row in self._elements(self._parts[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 < row_number < 2**31:
                raise ValueError(f"row number {row_number} is out of range")
            cells, column = {}, 0
            for cell in row.findall(f"{namespace}c"):
                column = column_number(cell.get("r", "")) or column + 1
                if (value := _parse_cell(cell, namespace, shared_strings))[0]:
                    cells[column] = (
                        _to_date_cell(value)
                        if cell.get("s", "0") in date_styles
                        else value
                    )
            if cells:
                yield row_number, cells

    @cached_property
    def _shared_texts(self) -> list[str]:
        part = self._parts.get("sharedStrings")
        return (
            [
                _extract_text(item, self._namespace)
                for item in self._elements(part, "si")
            ]
            if part
            else []
        )

    @cached_property
    def _date_styles(self) -> set[str]:
        """Indices of the cell styles whose number format includes a day, month name or year."""
        if "styles" not in self._parts:
            return set()
        styles = ElementTree.fromstring(self._archive.read(self._parts["styles"]))
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERAL.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[custom_format.get("numFmtId")] = bool(
                re.search("d|mmm|y", placeholders)
            )
        cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if is_date_format.get(style.get("numFmtId"))
        }

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of the relationships of `part`, keyed by both ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        paths = {}
        for rel in ElementTree.fromstring(rels_xml):
            path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                "/"
            )
            paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
        return paths

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        tag = self._namespace + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def read_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the rows of a workbook's first sheet as cell text, without type information."""
    for row_number, cells in Workbook(io.BytesIO(content)).rows(1):
        yield row_number, {column: text for column, (text, _) in cells.items()}


def column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as AB7, or 0 if it has no letters."""
    number = 0
    for letter in cell_ref.rstrip(digits):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(element: Element, namespace: str) -> str:
    """Return the full content of a plain or rich text element, excluding phonetic hints."""
    text = element.findtext(f"{namespace}t", "")
    for run in element.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)


def _to_date_cell(cell: Cell) -> Cell:
    """Retype a numeric cell as a date or timestamp, keeping the time even if the format hides it."""
    text, cell_type = cell
    return (
        (text, DATE if float(text).is_integer() else MOMENT)
        if cell_type == NUMBER
        else cell
    )


def _parse_cell(cell: Element, namespace: str, shared_strings: list[str]) -> Cell:
    type_code = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v", "")
    if raw_value and type_code == "s":
        return shared_strings[int(raw_value)], TEXT
    if raw_value and type_code == "n":
        return re.sub(r"\.0*$", "", raw_value), NUMBER
    inline = cell.find(f"{namespace}is")
    return (
        (raw_value, _CELL_TYPES.get(type_code, TEXT))
        if inline is None
        else (_extract_text(inline, namespace), TEXT)
    )
