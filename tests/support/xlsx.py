"""Build small XLSX files covering the cell encodings used by different spreadsheet programs."""

import io
from collections.abc import Sequence
from datetime import date
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

HEADER = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCellXml(str):
    """The rest of a cell's XML after its address, such as ``t="e"><v>#N/A</v>``."""


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = [
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(targets, start=1)
    ]
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(relationships)}</Relationships>'
    )


def zip_parts(parts: dict[str, str]) -> bytes:
    """Build a deterministic ZIP archive from ``parts``."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(ZipInfo(name), text, ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook_parts(
    rows: Sequence[Sequence],
    strings: str = "shared",
    from_1904: bool = False,
    addresses: bool = True,
) -> dict[str, str]:
    """Build the XML parts of a workbook with ``rows`` in its first tab, which is stored as the second worksheet."""
    shared_strings = []

    def render_string(text: str) -> str:
        if strings != "rich":
            return f'<t xml:space="preserve">{escape(text)}</t>'
        runs = [
            f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(run)}</t></r>'
            for run in (text[:2], text[2:])
        ]
        return "".join(runs) + "<rPh><t>phonetic hint</t></rPh>"

    def render_cell_content(value: object) -> str:
        if value is None or isinstance(value, RawCellXml):
            return value or ">"
        if isinstance(value, date):
            value = (
                value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))
            ).days
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        if strings != "shared":
            return f't="inlineStr"><is>{render_string(value)}</is>'
        shared_strings.append(f"<si>{render_string(value)}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_no: int, values: Sequence) -> str:
        if not addresses:
            return f"<row>{''.join(f'<c {render_cell_content(value)}</c>' for value in values)}</row>"
        cells = [
            f'<c r="{_column_letters(index)}{row_no}" {render_cell_content(value)}</c>'
            for index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if cells else ""

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        body = "".join(
            render_row(row_no, values)
            for row_no, values in enumerate(sheet_rows, start=1)
        )
        return (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'
        )

    sheets_xml = '<sheet name="Sales" sheetId="2" r:id="rId2"/><sheet name="Targets" sheetId="1" r:id="rId1"/>'
    properties_xml = f'<workbookPr date1904="{int(from_1904)}"/>'
    return {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            [HEADER, [99, "Second tab", 99, "Ignored", date(2000, 1, 1), 99]]
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>',
    }


def workbook(rows: Sequence[Sequence], **options) -> bytes:
    """Build an XLSX file as bytes; see :func:`build_workbook_parts`."""
    return zip_parts(build_workbook_parts(rows, **options))
