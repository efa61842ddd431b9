"""Executor-side XLSX decoding: unzip a workbook and extract the cells of its first sheet as strings.

Spark has no XLSX data source. Type conversion and validation happen in :mod:`shelfcast.sources.workbooks`.
"""

import io
import lzma
import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import islice
from string import ascii_uppercase, digits
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

HEADER_ROW = 1

_BATCH_ROWS = 5_000
_READ_BYTES = 16_384
# Epochs (day zero) of Excel's 1900 and 1904 date systems.
_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
)
_CONTENT_ERRORS = (ParseError, LookupError, ValueError, OverflowError)


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive members referenced by ``part``, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _iter_children(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the children of the ``tag`` element, releasing each so that a large part is never fully in memory."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    parent = []
    with archive.open(part) as stream:
        while chunk := stream.read(_READ_BYTES):
            parser.feed(chunk)
            parent = next(document.iter(tag), [])
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    yield from parent


def _cells_by_column(row: Element) -> dict[int, Element]:
    """Return a row's cells keyed by 1-based column number. Both cells and cell references may be omitted."""
    if (
        0 < len(row) <= 26
        and row[-1].get("r", "").rstrip(digits) == ascii_uppercase[len(row) - 1]
    ):
        return dict(enumerate(row, start=1))
    cells, column = {}, 0
    for cell in row:
        letters = reversed(cell.get("r", "").rstrip(digits).upper())
        column = (
            sum(
                (ord(letter) - 64) * 26**exponent
                for exponent, letter in enumerate(letters)
            )
            or column + 1
        )
        cells[column] = cell
    return cells


def _make_cell_reader(
    archive: ZipFile, parts: dict[str, str], ns: str
) -> Callable[[Element], str | None]:
    """Build a function that returns a cell's text, or None for an empty or error cell."""
    value_tag, text_tag, run_tag, inline_tag = (
        ns + name for name in ("v", "t", "r", "is")
    )

    def unescape(text: str) -> str:
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def read_string(item: Element) -> str:
        plain_text = item.findtext(text_tag, "")
        return unescape(
            plain_text
            + "".join(
                [run.findtext(text_tag, "") for run in item if run.tag == run_tag]
            )
        )

    items = (
        _iter_children(archive, parts["sharedStrings"], ns + "sst")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [read_string(item) for item in items]

    def read_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "n":
            return text or None
        if cell_type == "inlineStr":
            return (
                "".join([read_string(item) for item in cell if item.tag == inline_tag])
                or None
            )
        if cell_type == "e" or not text:
            return None
        if cell_type == "s":
            return shared_strings[int(text)] or None
        if cell_type == "b":
            return "TRUE" if text in ("1", "true") else "FALSE"
        return text.removesuffix("T00:00:00") if cell_type == "d" else unescape(text)

    return read_cell


def _iter_records(
    path: str, content: bytes, headers: Sequence[str], date_headers: Sequence[str]
) -> Iterator[tuple]:
    """Yield one record per non-empty data row, followed by a file-level record."""
    archive = ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    ns = workbook.tag.removesuffix("workbook")
    [sheet_part] = [
        parts[value]
        for key, value in list(workbook.iter(ns + "sheet"))[0].items()
        if key.endswith("}id")
    ]
    uses_1904 = any(
        option.get("date1904") in ("1", "true")
        for option in workbook.iter(ns + "workbookPr")
    )
    epoch = _EPOCH_1904 if uses_1904 else _EPOCH_1900
    read_cell = _make_cell_reader(archive, parts, ns)
    blank = Element("c")

    actual_headers, header_ok, row_no = [], False, 0
    columns, date_columns = [None] * len(headers), [None] * len(date_headers)
    for row in _iter_children(archive, sheet_part, ns + "sheetData"):
        row_no, cells = int(row.get("r") or row_no + 1), _cells_by_column(row)
        if row_no == HEADER_ROW:
            header_cells = [
                (text, column)
                for column in sorted(cells)
                if (text := read_cell(cells[column]))
            ]
            actual_headers = [text for text, _ in header_cells]
            column_by_name = dict(reversed(header_cells))
            header_ok = sorted(actual_headers) == sorted(headers)
            columns, date_columns = list(map(column_by_name.get, headers)), list(
                map(column_by_name.get, date_headers)
            )
            continue
        values = [read_cell(cells.get(column, blank)) for column in columns]
        if any(values) or any(map(read_cell, row)):
            epochs = [
                epoch if cells.get(column, blank).get("t", "n") == "n" else None
                for column in date_columns
            ]
            yield path, row_no, header_ok, None, None, *values, *epochs
    yield path, HEADER_ROW, header_ok, actual_headers, None, *[None] * (
        len(headers) + len(date_headers)
    )


def decode_files(
    batches: Iterator[pa.RecordBatch],
    layout: pa.Schema,
    headers: Sequence[str],
    date_headers: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``(path, content)`` into batches of raw cell values.

    Each record contains the path, row number, header match flag, actual header, read error,
    the text for each of ``headers``, and the epoch for each of ``date_headers`` whose cell is
    numeric. Records are buffered until their file is fully read, so a corrupt file yields
    only an error record. The XLSX limit of 1,048,576 rows per sheet bounds the buffer size.
    """

    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*records, strict=True)), schema=layout)

    buffer = []
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                records, full_batches = (
                    _iter_records(path, content.as_py(), headers, date_headers),
                    [],
                )
                while len(chunk := list(islice(records, _BATCH_ROWS))) == _BATCH_ROWS:
                    full_batches.append(to_batch(chunk))
            except _ARCHIVE_ERRORS + _CONTENT_ERRORS as error:
                error_record = (path, HEADER_ROW, False, None, ascii(error))
                full_batches, chunk = [], [
                    error_record + (None,) * (len(layout) - len(error_record))
                ]
            yield from full_batches
            buffer += chunk
            if len(buffer) >= _BATCH_ROWS:
                yield to_batch(buffer)
                buffer = []
    if buffer:
        yield to_batch(buffer)
