"""Helpers for collecting results and comparing them as multisets of rows."""

import csv
import io
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sinks.csv_export import CsvExport


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect a DataFrame, Arrow table or iterable into a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order. Floats are rounded to nine decimals."""
    actual_counts, expected_counts = (
        Counter(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in collect_rows(result)
        )
        for result in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} unexpected rows: {unexpected[:3]!r:.900}\n{len(missing)} missing rows: {missing[:3]!r:.900}"


def read_exported_files(export: CsvExport) -> list[list[list[str]]]:
    """Parse an export with Python's CSV reader and return the records of each file, in path order."""
    files = sorted(local_path(export.uri).rglob("*.csv"))
    return [
        list(csv.reader(io.StringIO(file.read_bytes().decode(), newline="")))
        for file in files
    ]


def local_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(uri).path)
