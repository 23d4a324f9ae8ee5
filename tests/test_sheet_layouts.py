"""Tests for cell range selection and date inference. All workbooks are synthetic."""

import io
from datetime import date, datetime
from xml.sax.saxutils import quoteattr

import pytest

from payrank.errors import InputError
from payrank.sources.sheets import Area, ReadOptions, Sheet
from payrank.sources.xlsx import Workbook
from payrank.sources.xlsx_source import read_xlsx
from tests.support.workbooks import make_typed_workbook, make_workbook

BUILT_IN_DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def make_styled_cell(value):
    return f'<c s="1"><v>{value}</v></c>'.encode()


def report(paid_date_serial):
    rows = [
        ["Open bills"],
        [],
        ["checked", "id", "due", "paid", "amount"],
        [
            None,
            "a",
            make_styled_cell(45_170),
            make_styled_cell(paid_date_serial),
            10.5,
            "ask again",
        ],
        ["a note between the rows"],
        [None, "NA", make_styled_cell(45_199), "-", "-"],
        [None, "total", None, None, 10.5],
    ]
    return make_typed_workbook({"Report": rows}, BUILT_IN_DATE_STYLES)


def read_sheet(content, **options):
    return Sheet.read(Workbook(io.BytesIO(content)), 1, ReadOptions(**options))


def get_column_types(sheet):
    return {column.field: column.column_type for column in sheet.columns}


@pytest.mark.parametrize(
    ("address", "fields", "rows"),
    [
        ("B3:E6", ["id", "due", "paid", "amount"], [4, 6]),
        ("$b$3:$c", ["id", "due"], [4, 6, 7]),
        ("D:E", ["paid", "amount"], [4, 6, 7]),
        ("E3", ["amount", "column_6"], [4, 6, 7]),
        ("3:3", ["checked", "id", "due", "paid", "amount"], []),
        ("AA1:AB9", [], []),
    ],
)
def test_range_excludes_surrounding_cells(address, fields, rows):
    sheet = read_sheet(report(45_171), area=Area.of(address))
    assert (list(get_column_types(sheet)), sheet.rows) == (fields, rows)


@pytest.mark.parametrize(
    "address", ["C3:B9", "B9:C3", "A0", "3B", "A1:B2:C3", "Bills!A1", "Bills"]
)
def test_rejects_invalid_range(address):
    with pytest.raises(InputError, match="no range of cells"):
        Area.of(address)


def test_first_row_is_data_without_header():
    sheet = read_sheet(report(45_171), area=Area.of("B4:C6"), has_header=False)
    assert (get_column_types(sheet), sheet.rows) == (
        {"column_2": "string", "column_3": "double"},
        [4, 6],
    )


@pytest.mark.parametrize(
    ("code", "kind"),
    [
        *(
            (code, "date")
            for code in ("dd/mm/yyyy", '[$-416]D "de" MMMM', "mmm", "yyyy-mm")
        ),
        *(
            (code, "double")
            for code in ('0 "days"', "0;[Red]-0", r"0\d", "[h]:mm", "General")
        ),
    ],
)
def test_infers_date_type_only_from_date_formats(code, kind):
    styles = f'<numFmts><numFmt numFmtId="164" formatCode={quoteattr(code)}/></numFmts>'
    styles += BUILT_IN_DATE_STYLES.replace("14", "164")
    content = make_typed_workbook(
        {"Days": [["day"], [make_styled_cell(45_170)]]}, styles
    )
    assert get_column_types(read_sheet(content, infers_dates=True)) == {"day": kind}


@pytest.mark.parametrize(
    ("other", "kind"),
    [(make_styled_cell(45_170.5), "timestamp_ntz"), (7, "double"), ("soon", "string")],
)
def test_mixed_date_column_widens_to_common_type(other, kind):
    content = make_typed_workbook(
        {"Days": [["day"], [make_styled_cell(45_170)], [other]]}, BUILT_IN_DATE_STYLES
    )
    assert get_column_types(read_sheet(content, infers_dates=True)) == {"day": kind}


def test_workbook_without_styles_infers_no_dates():
    sheet = read_sheet(
        make_workbook([["day"], [make_styled_cell(45_170)]]), infers_dates=True
    )
    assert get_column_types(sheet) == {"day": "double"}


def test_source_reads_multiple_workbooks_as_one_table_with_dates(spark, tmp_path):
    for name, paid_date_serial in {"one": 45_171, "two": 45_171.75}.items():
        (tmp_path / f"{name}.xlsx").write_bytes(report(paid_date_serial))
    options = {"range": "B3:E6", "nullValue": "-", "inferDates": True}

    bills_df = read_xlsx(spark, str(tmp_path), **options)

    assert bills_df.schema == spark.read.load(str(tmp_path), "xlsx", **options).schema
    assert sorted(bills_df.collect()) == [
        *[("NA", date(2023, 9, 30), None, None)] * 2,
        ("a", date(2023, 9, 1), datetime(2023, 9, 2), 10.5),
        ("a", date(2023, 9, 1), datetime(2023, 9, 2, 18), 10.5),
    ]
