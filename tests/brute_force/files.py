"""Reference implementations of the jobs that read workbooks and CSV files."""

import csv
import io
import re
from collections import Counter
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

from tests.brute_force.values import EPISODE, SALE, SHOW, group_by, typed
from tests.support.landing import read_landed_rows
from tests.support.xlsx import HEADER


@dataclass
class Sheet:
    header: list[str]
    # Raw strings and parsed values of the six sale fields, keyed by row number.
    texts: dict[int, tuple]
    sales: dict[int, tuple]

    @property
    def header_ok(self) -> bool:
        return sorted(self.header) == sorted(HEADER)

    @property
    def valid_sales(self) -> list[tuple]:
        return [sale for sale in self.sales.values() if None not in sale]

    @property
    def faultless(self) -> bool:
        return self.header_ok and len(self.valid_sales) == len(self.sales)


def _extract_text(node, tag: str) -> str:
    elements = [
        element
        for element in node.getElementsByTagName(tag)
        if element.parentNode.tagName != "rPh"
    ]
    return "".join(child.data for element in elements for child in element.childNodes)


def _read_cells(content: bytes) -> dict[int, dict[int, tuple[str, date | None]]]:
    """Read the first sheet as (text, date) pairs by row and column. The date is set only for integer date serials."""
    archive = ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    [target] = [
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == rel_id
    ]
    date1904_flags = [
        element.getAttribute("date1904")
        for element in read_elements("xl/workbook.xml", "workbookPr")
    ]
    epoch = (
        date(1904, 1, 1) if {"1", "true"} & set(date1904_flags) else date(1899, 12, 30)
    )
    has_shared = "xl/sharedStrings.xml" in archive.namelist()
    shared = (
        [
            _extract_text(item, "t")
            for item in read_elements("xl/sharedStrings.xml", "si")
        ]
        if has_shared
        else []
    )

    grid, row_no = {}, 0
    for row in read_elements("xl/" + target.removeprefix("/xl/"), "row"):
        row_no = int(row.getAttribute("r") or row_no + 1)
        column = 0
        for cell in row.getElementsByTagName("c"):
            letters = re.match("[A-Z]*", cell.getAttribute("r"))[0]
            cell_type = cell.getAttribute("t") or "n"
            column = 0 if letters else column + 1
            for letter in letters:
                column = column * 26 + ord(letter) - ord("A") + 1
            text = _extract_text(cell, "t" if cell_type == "inlineStr" else "v")
            text = shared[int(text)] if cell_type == "s" else text
            if text and cell_type != "e":
                is_serial = (
                    cell_type == "n"
                    and float(text).is_integer()
                    and abs(float(text)) < 600_000
                )
                grid.setdefault(row_no, {})[column] = text, (
                    epoch + timedelta(float(text)) if is_serial else None
                )
    return grid


def _parse_sheet(content: bytes) -> Sheet | None:
    try:
        grid = _read_cells(content)
    except (BadZipFile, ExpatError, KeyError):
        return None
    names = {column: text for column, (text, _) in grid.pop(1, {}).items()}
    columns = [
        min((column for column in names if names[column] == name), default=None)
        for name in HEADER
    ]
    cells = {
        row_no: [row.get(column, (None, None)) for column in columns]
        for row_no, row in grid.items()
    }

    def parse_sale(row: list) -> tuple:
        pairs = zip(row, SALE.values(), strict=True)
        return tuple(
            day if dtype is date and day else typed(text, dtype)
            for (text, day), dtype in pairs
        )

    texts = {row_no: tuple(text for text, _ in row) for row_no, row in cells.items()}
    return Sheet(
        list(names.values()),
        texts,
        {row_no: parse_sale(row) for row_no, row in cells.items()},
    )


@cache
def sheets(data_dir: str) -> dict[str, Sheet | None]:
    """Map each workbook path to its first sheet, or to None if it is unreadable."""
    files = read_landed_rows(data_dir, "workbook_files")
    return {
        file.path: _parse_sheet(file.content)
        for file in files
        if file.path.endswith(".xlsx")
    }


def _get_readable_sheets(data_dir: str) -> list[tuple[str, Sheet]]:
    return [(path, sheet) for path, sheet in sheets(data_dir).items() if sheet]


def _refresh(data_dir: str, folder: str) -> set[tuple] | None:
    folder_sheets = [
        sheet
        for path, sheet in sheets(data_dir).items()
        if path.rpartition("/")[0] == folder
    ]
    if folder_sheets and all(sheet and sheet.faultless for sheet in folder_sheets):
        return {sale for sheet in folder_sheets for sale in sheet.valid_sales}
    return None


def workbook_rows(data_dir):
    return [
        (path, row_no, *sale)
        for path, sheet in _get_readable_sheets(data_dir)
        for row_no, sale in sheet.sales.items()
    ]


def workbook_audit(data_dir):
    for path, sheet in sheets(data_dir).items():
        if not sheet:
            yield path, "unreadable", None, None, None, None
            continue
        status = (
            "ok"
            if sheet.faultless
            else "bad_values" if sheet.header_ok else "bad_header"
        )
        missing = sorted(set(HEADER) - set(sheet.header))
        unknown = sorted(set(sheet.header) - set(HEADER))
        n_rows = len(sheet.sales)
        yield path, status, ",".join(missing), ",".join(unknown), n_rows, n_rows - len(
            sheet.valid_sales
        )


def workbook_merge_export(data_dir):
    merged = set()
    for path, sheet in _get_readable_sheets(data_dir):
        for row_no, sale in sheet.sales.items():
            pairs = zip(sale, sheet.texts[row_no], strict=True)
            merged.add(
                (
                    path.rpartition("/")[0],
                    *(text if value is None else str(value) for value, text in pairs),
                )
            )
    return merged


def sales_refresh(data_dir):
    return _refresh(data_dir, "") or set()


def sales_refresh_restart(data_dir):
    units = Counter()
    for _, brand, _, _, day, quantity in sales_refresh(data_dir):
        units[brand, day.month, day.year] += quantity
    return [(*group, total) for group, total in units.items()]


def sales_refresh_failed_run(data_dir):
    table = set()
    for run_no, folder in enumerate(["", "incoming", "no such folder"], start=1):
        sales = _refresh(data_dir, folder)
        table = table if sales is None else sales
        yield run_no, sales is not None, len(table), sum(sale[-1] for sale in table)


def sales_refresh_quarantine(data_dir):
    return {
        sale
        for _, sheet in _get_readable_sheets(data_dir)
        if sheet.header_ok
        for sale in sheet.valid_sales
    }


def stream_workbook_ingest(data_dir):
    return {
        sale
        for _, sheet in _get_readable_sheets(data_dir)
        if sheet.faultless
        for sale in sheet.valid_sales
    }


_FEED_SCHEMAS = {"sales": SALE, "shows": SHOW, "episodes": EPISODE}


def read_staged_records(data_dir: str, feed: str):
    """Yield each file's path and its (raw, parsed) records. ``parsed`` is None if the field count is wrong."""
    dtypes = _FEED_SCHEMAS[feed].values()

    def parse_record(texts: list[str]) -> tuple | None:
        return (
            tuple(map(typed, [text or None for text in texts], dtypes))
            if len(texts) == len(dtypes)
            else None
        )

    for file in read_landed_rows(data_dir, "staged_files"):
        if file.feed == feed:
            records = [
                texts
                for texts in csv.reader(io.StringIO(file.content, newline=""))
                if texts
            ][1:]
            yield file.path, [(texts, parse_record(texts)) for texts in records]


def _load(data_dir: str, feed: str):
    for path, records in read_staged_records(data_dir, feed):
        if all(values and None not in values for _, values in records):
            yield from ((path, *values) for _, values in records)


def sales_csv_load(data_dir):
    return _load(data_dir, "sales")


def shows_csv_load(data_dir):
    return _load(data_dir, "shows")


def episodes_csv_load(data_dir):
    return _load(data_dir, "episodes")


def staged_file_rejects(data_dir):
    for feed, fields in _FEED_SCHEMAS.items():
        for path, records in read_staged_records(data_dir, feed):
            for record_no, (texts, values) in enumerate(records, start=1):
                if not values:
                    yield path, feed, record_no, "*", "width", None
                    continue
                for name, text, value in zip(fields, texts, values, strict=True):
                    if value is None:
                        yield path, feed, record_no, name, (
                            "invalid" if text else "missing"
                        ), text or None


def appended_sales(data_dir):
    rows = [("workbook", path, None, *row) for path, *row in workbook_rows(data_dir)]
    rows += [
        ("stored", None, *row[:2], *row[3:])
        for row in read_landed_rows(data_dir, "sheet_rows")
    ]
    for path, records in read_staged_records(data_dir, "sales"):
        rows += [
            ("csv", path, None, row_no, *values)
            for row_no, (_, values) in enumerate(records, start=1)
            if values
        ]
    return [row for row in rows if None not in row[4:]]


def sales_sources_union(data_dir):
    for sale, rows in group_by(appended_sales(data_dir), lambda row: row[4:]).items():
        source_counts = Counter(row[0] for row in rows)
        yield *sale, source_counts["workbook"], source_counts["csv"], source_counts[
            "stored"
        ]
