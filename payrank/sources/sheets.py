"""Parse a worksheet into a header and typed columns. Runs on executors, one sheet at a time."""

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrank.conventions import MISSING_TEXT
from payrank.errors import InputError
from payrank.sources.xlsx import (
    BOOLEAN,
    DATE,
    ERROR,
    MAX_COLUMNS,
    MAX_ROWS,
    MOMENT,
    NUMBER,
    TEXT,
    Cell,
    Workbook,
    column_number,
)

# Maps each data type to the column of the cells table that stores its values.
VALUE_COLUMNS = {NUMBER: "number_value", BOOLEAN: "boolean_value", TEXT: "text_value"}

_ARROW_TYPES = {NUMBER: pa.float64(), BOOLEAN: pa.bool_(), TEXT: pa.string()}
_TEXT_CELL_SCHEMA = pa.schema(
    {"sheet_row": pa.int32(), "sheet_column": pa.int32(), "text": pa.string()}
)

# Convert cells to Arrow in batches, so a full sheet needs little more memory than its text.
_CELLS_PER_BATCH = 50_000

# Ordered narrowest to widest: each type can represent the values of the preceding ones.
_TYPE_WIDENING_ORDER = (DATE, MOMENT, NUMBER)

_CELL_RANGE_PATTERN = re.compile(r"([A-Z]*)([1-9][0-9]*)?(?::([A-Z]*)([1-9][0-9]*)?)?")

_Rows = Iterator[tuple[int, dict[int, Cell]]]


class Area(NamedTuple):
    """A rectangular cell range, defined by its row and column numbers."""

    rows: range
    columns: range

    @classmethod
    def of(cls, address: str) -> "Area":
        """Parse a range such as B3:F90. Omitted bounds are open, as in B3:F, B:F, 3:90 or B3."""
        if range_match := _CELL_RANGE_PATTERN.fullmatch(
            address.upper().replace("$", "")
        ):
            left, top, right, bottom = range_match.groups("")
            rows = range(int(top or 1), int(bottom or MAX_ROWS) + 1)
            columns = range(
                column_number(left) or 1, (column_number(right) or MAX_COLUMNS) + 1
            )
            if rows and columns:
                return cls(rows, columns)
        raise InputError(f"{address} is no range of cells such as B3:F90")

    def crop(self, rows: _Rows) -> _Rows:
        for row, cells in rows:
            cells_in_range = {
                column: cell for column, cell in cells.items() if column in self.columns
            }
            if cells_in_range and row in self.rows:
                yield row, cells_in_range


class ReadOptions(NamedTuple):
    """Options for reading a sheet: cell range, header, null marker and date inference."""

    area: Area | None = None
    has_header: bool = True
    missing: str = MISSING_TEXT
    infers_dates: bool = False


class SheetColumn(NamedTuple):
    """A column's position, header text, inferred type and non-null value count.

    `field` is a column name that is unique within the sheet, ignoring case.
    """

    sheet_column: int
    column_name: str | None
    field: str
    column_type: str
    n_values: int


class Sheet(NamedTuple):
    """A parsed sheet: columns with a header or value, data row numbers and raw cell text."""

    columns: list[SheetColumn]
    rows: list[int]
    texts: pa.Table

    @classmethod
    def read(
        cls, workbook: Workbook, sheet_number: int, options: ReadOptions = ReadOptions()
    ) -> "Sheet":
        """Read a sheet and infer its column types.

        By default, the first non-empty row is the header, and error cells and NA count as null.
        A column is `double` if all its values are stored as numbers (including dates), `boolean`
        if all are stored as booleans, and `string` otherwise. Numbers stored as text stay strings.
        """
        raw_rows, row_numbers, types_by_column = (
            workbook.rows(sheet_number, options.infers_dates),
            [],
            {},
        )
        if options.area:
            raw_rows = options.area.crop(raw_rows)
        header = next(raw_rows, (0, {}))[1] if options.has_header else {}

        def iter_values() -> Iterator[tuple[int, int, str]]:
            for row, cells in raw_rows:
                row_numbers.append(row)
                for column, (text, cell_type) in cells.items():
                    if cell_type != ERROR and text != options.missing:
                        types_by_column.setdefault(column, set()).add(cell_type)
                        yield row, column, text

        batches, value_iter = [], iter_values()
        while chunk := list(islice(value_iter, _CELLS_PER_BATCH)):
            batches.append(pa.record_batch(list(zip(*chunk)), schema=_TEXT_CELL_SCHEMA))
        texts = pa.Table.from_batches(batches, _TEXT_CELL_SCHEMA)

        counts = dict(
            zip(*np.unique(texts["sheet_column"].to_numpy(), return_counts=True))
        )
        names = {
            column: header.get(column, [None])[0]
            for column in sorted({*header, *types_by_column})
        }
        columns = [
            SheetColumn(
                column,
                name,
                field,
                common_type(types_by_column.get(column, ())),
                int(counts.get(column, 0)),
            )
            for (column, name), field in zip(names.items(), _fields(names))
        ]
        return cls(columns, row_numbers, texts)

    def typed_cells(self) -> pa.Table:
        """Return one row per value, cast into the `VALUE_COLUMNS` column for its inferred type."""
        positions, names, _, types, _ = zip(*self.columns) if self.columns else [()] * 5
        column_indices = np.searchsorted(
            positions, self.texts["sheet_column"].to_numpy()
        )
        names, types = (
            pa.array(values, pa.string()).take(column_indices)
            for values in (names, types)
        )
        cells = self.texts.append_column("column_name", names).append_column(
            "column_type", types
        )
        for dtype, name in VALUE_COLUMNS.items():
            masked_text = pc.if_else(pc.equal(types, dtype), self.texts["text"], None)
            cells = cells.append_column(name, masked_text.cast(_ARROW_TYPES[dtype]))
        return cells.drop_columns("text")


def common_type(types: Iterable[str]) -> str:
    """Return the narrowest type that can represent all the given types, falling back to text."""
    distinct_types = set(types)
    if distinct_types and distinct_types.issubset(_TYPE_WIDENING_ORDER):
        return max(distinct_types, key=_TYPE_WIDENING_ORDER.index)
    return distinct_types.pop() if len(distinct_types) == 1 else TEXT


def _fields(names: dict[int, str | None]) -> Iterator[str]:
    """Yield unique field names, suffixing later duplicates and unnamed columns with their number."""
    reserved_names = {name.lower() for name in names.values() if name}
    used_names = set()
    for column, name in names.items():
        field = name
        if not name or name.lower() in used_names:
            field = f"{name or 'column'}_{column}"
            while field.lower() in reserved_names | used_names:
                field += "_"
        used_names.add(field.lower())
        yield field
