"""Spark data source `xlsx`: reads a workbook or folder of workbooks, one partition per sheet.

    register_xlsx(spark)
    spark.read.format("xlsx").option("sheet", "Bills").load("s3a://uploads/2024")

Columns are matched by header, regardless of order and case; missing columns are null. An explicit
schema may also use integer, decimal, date and timestamp types, and include the metadata columns
`_file`, `_sheet` and `_row`. Add `_rescued map<string, string>` to capture the raw text, keyed by
header, of every value that has no column in the schema or cannot be cast to its type. Options:

* `sheet`: a sheet name, a 1-based sheet number, or `*` for all sheets. Defaults to the first.
* `range`: the table's cell range, such as `B3:F90` or `B3`, to exclude surrounding titles or notes.
* `header`: whether the first non-empty row holds column names. If not, column B is `column_2`.
* `nullValue`: the string that represents null. Defaults to `NA`.
* `inferDates`: whether to infer date-formatted numbers as dates or timestamps.
* `samplingFiles`: the number of files sampled for schema inference. `read_xlsx` uses all files.
* `mode`: `FAILFAST` raises on a value that cannot be cast; `PERMISSIVE` sets it to null.
* `ignoreCorruptFiles`: whether to skip files that are not valid workbooks or lack the sheet.
* `requireColumns`: whether to fail when a sheet is missing a column of the schema.
* `layout`: `rows` for the data, `columns` for the column metadata of every sheet, or
  `failures` for the sheets that `ignoreCorruptFiles` skips, each with its failure reason.
* `maxPartitions`: the maximum partition count. Beyond it, multiple sheets share a partition.

`df.write.format("xlsx").mode("append")` appends workbooks to a folder and supports the options
`sheet` (the sheet name) and `maxRecordsPerFile`. `stream_xlsx` reads workbooks as they arrive.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    CaseInsensitiveDict,
    DataSource,
    DataSourceReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrank.conventions import MISSING_TEXT
from payrank.errors import InputError
from payrank.files import open_in_task, list_visible_files
from payrank.operators.small_tables import collect_bounded
from payrank.sources.sheets import Area, ReadOptions, Sheet, common_type
from payrank.sources.xlsx import (
    MAX_COLUMNS,
    UnreadableWorkbook,
    Workbook,
    reporting_damage,
)
from payrank.sources.xlsx_writer import XlsxWriter

SAMPLING_FILES = 20
MAX_PARTITIONS = 10_000

RESCUED_COLUMN = "_rescued"

# Schemas of the layouts that return sheet metadata instead of data rows.
_REPORT_SCHEMAS = {
    "columns": """_file string, _sheet string, sheet_column int, column_name string, field string,
        column_type string, n_values bigint""",
    "failures": "_file string, _sheet string, reason string",
}
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BOOLEAN_VALUES = {"1": True, "true": True, "0": False, "false": False}
_ROWS_PER_BATCH = 10_000
_LISTING_THREADS = 32


def register_xlsx(spark: SparkSession) -> None:
    """Register the data source and set the thread's active session, where Spark looks it up."""
    spark.dataSource.register(XlsxSource)
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def read_xlsx(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: object,
) -> DataFrame:
    """Read with the `xlsx` source. If no schema is given, a Spark job infers it from all cells."""
    register_xlsx(spark)
    if schema is None:
        columns_df = spark.read.load(path, "xlsx", layout="columns", **options)
        fields_df = columns_df.groupBy(F.lower("field")).agg(
            F.expr("min(struct(_file, _sheet, sheet_column, field)) AS first"),
            F.expr("collect_set(column_type) FILTER (WHERE n_values > 0) AS types"),
        )
        fields = sorted(
            collect_bounded(fields_df.select("first", "types"), "columns", MAX_COLUMNS)
        )
        schema = _build_schema(
            ((first_seen.field, types) for first_seen, types in fields), path
        )
    return spark.read.load(path, "xlsx", schema, **options)


def stream_xlsx(
    spark: SparkSession,
    folder: str,
    ddl: str,
    files_per_batch: int = 1_000,
    **options: object,
) -> DataFrame:
    """Stream rows from workbooks as they arrive in a folder. Accepts the `xlsx` source options.

    The checkpoint tracks processed files, so each is read once, even across restarts. Files must
    appear atomically: write them elsewhere, or under a hidden name, and then rename them.
    """
    schema = StructType.fromDDL(ddl)
    reader_options = {name: str(value) for name, value in options.items()}
    reader = XlsxReader(CaseInsensitiveDict(reader_options | {"path": folder}), schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets = reader.workbooks.sheets_of(batch["file_path"].to_pylist())
            yield from reader.read(SheetPartition(sheets))

    stream_reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        pathGlobFilter="[^~]*",
    )
    files_df = stream_reader.load(folder, "binaryFile", _BINARY_FILE_DDL).select(
        "_metadata.file_path"
    )
    return files_df.mapInArrow(read_partition, schema)


class SheetAddress(NamedTuple):
    file: str
    sheet: int | str


@dataclass
class SheetPartition(InputPartition):
    sheets: list[SheetAddress]


class XlsxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> str:
        if report_schema := _REPORT_SCHEMAS.get(_parse_layout_option(self.options)):
            return report_schema
        workbooks = _WorkbookSelection(self.options)
        fields = {}
        sample_files = workbooks.files()[
            : int(self.options.get("samplingFiles", SAMPLING_FILES))
        ]
        for address in workbooks.sheets_of(sample_files):
            for sheet, *_ in workbooks.read(address):
                for column in sheet.columns:
                    _, types = fields.setdefault(
                        column.field.lower(), (column.field, [])
                    )
                    types += [column.column_type] * (column.n_values > 0)
        return _build_schema(fields.values(), workbooks.path)

    def reader(self, schema: StructType) -> DataSourceReader:
        return XlsxReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> XlsxWriter:
        if overwrite:
            raise InputError(
                "the xlsx source deletes no files; append, or choose a new folder"
            )
        return XlsxWriter(self.options, schema)


class XlsxReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.workbooks = _WorkbookSelection(options)
        self.schema = to_arrow_schema(schema)
        self.layout = _parse_layout_option(options)
        self.max_partitions = int(options.get("maxPartitions", MAX_PARTITIONS))
        self.is_permissive = _parse_binary_option(
            options, "mode", "failfast", "permissive"
        )
        self.requires_columns = _parse_binary_option(
            options, "requireColumns", "false", "true"
        )

    def partitions(self) -> list[SheetPartition]:
        sheets = self.workbooks.sheets_of(self.workbooks.files())
        num_partitions = max(min(len(sheets), self.max_partitions), 1)
        return [
            SheetPartition(sheets[offset::num_partitions])
            for offset in range(num_partitions)
        ]

    def read(self, partition: SheetPartition) -> Iterator[pa.RecordBatch]:
        read_sheet = self._failure if self.layout == "failures" else self._contents
        for address in partition.sheets:
            yield from read_sheet(address)

    def _failure(self, address: SheetAddress) -> Iterator[pa.RecordBatch]:
        if (reason := self.workbooks.failure(address)) is not None:
            row = {
                "_file": address.file,
                "_sheet": str(address.sheet),
                "reason": reason,
            }
            yield pa.RecordBatch.from_pylist([row], self.schema)

    def _contents(self, address: SheetAddress) -> Iterator[pa.RecordBatch]:
        for sheet, sheet_name, epoch in self.workbooks.read(address):
            metadata = {"_file": address.file, "_sheet": sheet_name}
            if self.layout == "columns":
                columns = [metadata | column._asdict() for column in sheet.columns]
                yield pa.RecordBatch.from_pylist(columns, self.schema)
            else:
                yield from self._table(sheet, metadata, epoch).to_batches(
                    _ROWS_PER_BATCH
                )

    def _table(
        self, sheet: Sheet, metadata: dict[str, str], epoch: datetime
    ) -> pa.Table:
        column_numbers = {
            column.field.lower(): column.sheet_column for column in sheet.columns
        }
        row_numbers = pa.array(sheet.rows, pa.int32())
        malformed_cells = []

        def cast_value(
            text: str, field: pa.Field, convert: Callable[[str], object]
        ) -> object:
            try:
                return convert(text)
            except (ValueError, KeyError, ArithmeticError):
                if self.is_permissive:
                    return None
                location = (
                    f"{field.name} of sheet {metadata['_sheet']} in {metadata['_file']}"
                )
                raise InputError(
                    f"a value in the column {location} is no {field.type}"
                ) from None

        def build_column(field: pa.Field) -> pa.Array:
            if field.name in metadata:
                return pa.repeat(metadata[field.name], len(row_numbers))
            if field.name == "_row":
                return row_numbers.cast(field.type)
            if self.requires_columns and field.name.lower() not in column_numbers:
                raise InputError(f"{metadata['_file']} lacks the column {field.name}")
            cells = sheet.texts.filter(
                pc.field("sheet_column") == column_numbers.get(field.name.lower(), 0)
            )
            convert = _make_converter(field.type, epoch)
            values = [
                cast_value(text, field, convert) for text in cells["text"].to_pylist()
            ]
            values = pa.array(values, field.type)
            malformed_cells.append(cells.filter(values.is_null()))
            return values.take(pc.index_in(row_numbers, cells["sheet_row"]))

        columns = {
            field.name: build_column(field)
            for field in self.schema
            if field.name != RESCUED_COLUMN
        }
        if RESCUED_COLUMN in self.schema.names:
            selected_columns = pa.array(
                [column_numbers.get(name.lower(), 0) for name in columns], pa.int32()
            )
            unmatched_cells = sheet.texts.filter(
                ~pc.field("sheet_column").isin(selected_columns)
            )
            columns[RESCUED_COLUMN] = _map_cells_by_header(
                pa.concat_tables([unmatched_cells, *malformed_cells]), sheet
            )
        return pa.table(
            [columns[name] for name in self.schema.names], schema=self.schema
        )


class _WorkbookSelection:
    """Lists and reads the files and sheets selected by the source options."""

    def __init__(self, options: Mapping[str, str]) -> None:
        if "path" not in options:
            raise InputError("the xlsx source needs the path of one file or folder")
        self.path = options["path"]
        self.sheet = options.get("sheet", 1)
        ignore_corrupt_files = _parse_binary_option(
            options, "ignoreCorruptFiles", "false", "true"
        )
        self.skips_damage = (
            ignore_corrupt_files or _parse_layout_option(options) == "failures"
        )
        self.reading = ReadOptions(
            area=Area.of(options["range"]) if "range" in options else None,
            has_header=not _parse_binary_option(options, "header", "true", "false"),
            missing=options.get("nullValue", MISSING_TEXT),
            infers_dates=_parse_binary_option(options, "inferDates", "false", "true"),
        )

    def files(self) -> list[str]:
        return list_visible_files(self.path)

    def sheets_of(self, files: list[str]) -> list[SheetAddress]:
        """List the selected sheets. Files are opened only for `*`, and only their index is read.

        A file with a corrupt index still gets one address, so that its failure can be reported.
        """

        def list_sheets(file: str) -> list[SheetAddress]:
            with open_in_task(file) as stream, self._minding_damage(file):
                return [
                    SheetAddress(file, number)
                    for number in Workbook(stream).sheet_names
                ]
            return [SheetAddress(file, self.sheet)]

        if self.sheet != "*":
            return [SheetAddress(file, self.sheet) for file in files]
        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            return [
                sheet for sheets in pool.map(list_sheets, files) for sheet in sheets
            ]

    def read(self, address: SheetAddress) -> list[tuple[Sheet, str, datetime]]:
        """Return the sheet with its name and date epoch, or an empty list if it is skipped."""
        content = _fetch_file(address.file)
        with self._minding_damage(address.file):
            return [self._parsed(content, address.sheet)]
        return []

    def failure(self, address: SheetAddress) -> str | None:
        """Return the error message if the sheet is unreadable, otherwise None."""
        content = _fetch_file(address.file)
        try:
            with reporting_damage():
                self._parsed(content, address.sheet)
        except UnreadableWorkbook as error:
            return str(error)
        return None

    def _parsed(
        self, content: pa.BufferReader, sheet: int | str
    ) -> tuple[Sheet, str, datetime]:
        workbook = Workbook(content)
        names = workbook.sheet_names
        number_lookup = {key: index for index in names for key in (index, str(index))}
        sheet_number = (
            number_lookup | {name: index for index, name in names.items()}
        ).get(sheet)
        if sheet_number is None:
            raise UnreadableWorkbook(f"no sheet {sheet}")
        return (
            Sheet.read(workbook, sheet_number, self.reading),
            names[sheet_number],
            workbook.day_zero,
        )

    @contextmanager
    def _minding_damage(self, file: str) -> Iterator[None]:
        try:
            with reporting_damage():
                yield
        except UnreadableWorkbook as error:
            if not self.skips_damage:
                raise UnreadableWorkbook(f"{file}: {error}") from error


def _fetch_file(file: str) -> pa.BufferReader:
    """Read the whole file into memory, so that connection errors are not mistaken for corruption."""
    with open_in_task(file) as stream:
        return pa.BufferReader(stream.read_buffer())


def _map_cells_by_header(cells: pa.Table, sheet: Sheet) -> pa.MapArray:
    """Build a header-to-text map of `cells` for each sheet row, or null for rows that have none."""
    field_names = {column.sheet_column: column.field for column in sheet.columns}
    entries_by_row = {}
    for cell in cells.sort_by("sheet_column").to_pylist():
        entries_by_row.setdefault(cell["sheet_row"], []).append(
            (field_names[cell["sheet_column"]], cell["text"])
        )
    return pa.array(
        [entries_by_row.get(row) for row in sheet.rows],
        pa.map_(pa.string(), pa.string()),
    )


def _parse_layout_option(options: Mapping[str, str]) -> str:
    layout = options.get("layout", "rows").lower()
    if layout not in ("rows", *_REPORT_SCHEMAS):
        raise InputError(
            f"the option layout must be rows or {' or '.join(_REPORT_SCHEMAS)}"
        )
    return layout


def _parse_binary_option(
    options: Mapping[str, str], name: str, default: str, alternative: str
) -> bool:
    """Validate a two-valued option and return whether it is set to `alternative`."""
    value = options.get(name, default).lower()
    if value not in (default, alternative):
        raise InputError(f"the option {name} must be {default} or {alternative}")
    return value == alternative


def _build_schema(fields: Iterable[tuple[str, list[str]]], path: str) -> str:
    column_defs = (
        f"`{name.replace('`', '``')}` {common_type(types)}" for name, types in fields
    )
    if ddl := ", ".join(column_defs):
        return ddl
    raise InputError(f"no header was found in {path}; give a schema")


def _make_converter(data_type: pa.DataType, epoch: datetime) -> Callable[[str], object]:
    """Return a function that parses cell text into a value of `data_type`."""

    def parse_integer(text: str) -> int:
        number = Decimal(text)
        limits = np.iinfo(data_type.to_pandas_dtype())
        if not limits.min <= number <= limits.max or number % 1:
            raise ValueError(text)
        return int(number)

    def parse_decimal(text: str) -> Decimal:
        number = round(Decimal(text), data_type.scale)
        if not abs(number) < 10 ** (data_type.precision - data_type.scale):
            raise ValueError(text)
        return number

    def parse_timestamp(text: str) -> datetime:
        try:
            days = float(text)
        except ValueError:
            return datetime.fromisoformat(text).replace(tzinfo=None)
        return epoch + timedelta(milliseconds=math.floor(days * 86_400_000 + 0.5))

    converters = {
        pa.types.is_string: str,
        pa.types.is_floating: float,
        pa.types.is_integer: parse_integer,
        pa.types.is_decimal: parse_decimal,
        pa.types.is_boolean: lambda text: _BOOLEAN_VALUES[text.lower()],
        pa.types.is_date: lambda text: parse_timestamp(text).date(),
        pa.types.is_timestamp: parse_timestamp,
    }
    for matches_type, convert in converters.items():
        if matches_type(data_type):
            return convert
    raise InputError(f"a sheet cannot hold values of the type {data_type}")
