"""Helpers for building xlsx files in memory."""

import io
import zipfile
from string import ascii_uppercase
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _links(*relationships):
    elements = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, start=1)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def _sheet_xml(rows_xml):
    return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'


def workbook_from_xml(rows_xml, shared_strings_xml=""):
    """Build a workbook with `rows_xml` in its first sheet, stored after a decoy second sheet."""
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>'
        '<sheet name="First" sheetId="2" r:id="rId2"/><sheet name="Decoy" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": _sheet_xml(_rows_xml([["NationalID"], ["decoy"]])),
        "xl/worksheets/sheet2.xml": _sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    return _zip_parts(parts)


def make_typed_workbook(sheets, styles_xml=""):
    """Build a workbook from a mapping of sheet name to rows; see `_cell_xml` for value types."""
    sheet_tags = (
        f'<sheet name="{name}" r:id="rId{i}"/>'
        for i, name in enumerate(sheets, start=1)
    )
    relationships = [("worksheet", f"{name}.xml") for name in sheets]
    parts = {
        "_rels/.rels": _links(("officeDocument", "book.xml")),
        "book.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{OFFICE_RELS_NS}">'
        f"<sheets>{''.join(sheet_tags)}</sheets></workbook>",
        "_rels/book.xml.rels": _links(*relationships, ("styles", "styles.xml")),
        "styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>',
    }
    return _zip_parts(
        parts
        | {f"{name}.xml": _sheet_xml(_rows_xml(rows)) for name, rows in sheets.items()}
    )


def _zip_parts(parts):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _cell_xml(address, value):
    """Serialize a number, boolean, error (string starting with #) or text. Bytes are raw XML."""
    if isinstance(value, bytes):
        return value.decode()
    if isinstance(value, str) and not value.startswith("#"):
        body = f'<is><t xml:space="preserve">{escape(value)}</t></is>'
        return f'<c r="{address}" t="inlineStr">{body}</c>'
    cell_type = {str: "e", bool: "b"}.get(type(value), "n")
    return f'<c r="{address}" t="{cell_type}"><v>{int(value) if cell_type == "b" else value}</v></c>'


def _rows_xml(rows):
    def cells_xml(row_number, row):
        cells = [
            (letter, value)
            for letter, value in zip(ascii_uppercase, row)
            if value is not None
        ]
        return "".join(
            _cell_xml(f"{letter}{row_number}", value) for letter, value in cells
        )

    return "".join(
        f'<row r="{i}">{cells_xml(i, row)}</row>' for i, row in enumerate(rows, start=1)
    )


def make_workbook(rows):
    """Build a workbook from rows of strings, omitting cells whose value is None."""
    return workbook_from_xml(_rows_xml(rows))
