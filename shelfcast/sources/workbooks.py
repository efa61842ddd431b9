"""Read Excel workbooks into typed rows. Files are decoded in parallel, with a single scan for a whole folder."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfcast.functions.values import (
    first_error_message,
    is_complete,
    parse_day_serial,
    parse_fields,
)
from shelfcast.operators.relational import with_columns_once
from shelfcast.operators.sizing import spread
from shelfcast.schemas import BOOLEAN, DATE, ORDINAL, SALE, TEXT, record
from shelfcast.sources.xlsx import HEADER_ROW, decode_files

TOP_FOLDER = ""


def is_workbook() -> Column:
    """Return whether ``path`` has the ``.xlsx`` extension (case-sensitive)."""
    return F.col("path").endswith(".xlsx")


def parent_folder() -> Column:
    """Return the part of ``path`` before its last slash."""
    return F.regexp_extract("path", r"(?s)\A(.*)/", 1)


def select_workbooks(files_df: DataFrame, folder: str | None = None) -> DataFrame:
    """Return the workbooks directly under ``folder``, or all workbooks if ``folder`` is None."""
    workbooks_df = files_df.filter(is_workbook())
    if folder is None:
        return workbooks_df
    if folder == TOP_FOLDER:
        return workbooks_df.filter(~F.col("path").contains("/"))
    return workbooks_df.filter(
        F.col("path").startswith(f"{folder}/") & (parent_folder() == folder)
    )


def decode_workbooks(files_df: DataFrame, schema: StructType = SALE) -> DataFrame:
    """Parse the first sheet of each ``(path, content)`` into ``schema``, without failing on bad data.

    Row 1 holds the upper-case field names in any order; for duplicate names, the leftmost column is used.
    Returns one record per non-empty data row, plus one file-level record per file with ``row_no`` 1:

    - ``path``, ``row_no`` and the typed fields, null where missing or invalid;
    - ``raw``: the unparsed values of an invalid row;
    - ``header_ok``: whether the file's header has exactly the expected columns;
    - ``missing_columns`` and ``unknown_columns``: set on the file-level record of a readable file;
    - ``fault``: the error message for this row or file, or null.
    """
    headers = [name.upper() for name in schema.names]
    date_cols = [field.name for field in schema if field.dataType == DATE]
    raw_schema = record(
        record(
            path=TEXT,
            row_no=ORDINAL,
            header_ok=BOOLEAN,
            header=ArrayType(TEXT),
            read_error=TEXT,
        ),
        **dict.fromkeys(schema.names, TEXT),
        **{f"{name}_epoch": DATE for name in date_cols},
    )
    decode = partial(
        decode_files,
        layout=to_arrow_schema(raw_schema),
        headers=headers,
        date_headers=[name.upper() for name in date_cols],
    )
    raw_df = spread(files_df.select("path", "content"), "path").mapInArrow(
        decode, raw_schema
    )

    typed_cols = parse_fields(schema)
    for name in date_cols:
        typed_cols[name] = F.coalesce(
            parse_day_serial(F.col(name), F.col(f"{name}_epoch")), typed_cols[name]
        )
    typed_df = with_columns_once(
        raw_df.withColumn("raw", F.struct(*schema.names)), typed_cols
    )

    expected_headers = F.lit(headers)
    missing = F.array_join(
        F.sort_array(F.array_except(expected_headers, "header")), ","
    )
    unknown = F.array_join(
        F.sort_array(F.array_except("header", expected_headers)), ","
    )
    error_message = (
        F.when(is_data_row(), first_error_message(schema))
        .when(
            F.col("read_error").isNotNull(),
            F.concat(F.lit("not a readable workbook: "), "read_error"),
        )
        .when(
            ~F.col("header_ok"),
            F.format_string("unexpected header [%s]", F.array_join("header", ", ")),
        )
    )
    return typed_df.select(
        "path",
        "row_no",
        *schema.names,
        F.when(is_data_row() & ~is_complete(schema), F.col("raw")).alias("raw"),
        "header_ok",
        missing.alias("missing_columns"),
        unknown.alias("unknown_columns"),
        error_message.alias("fault"),
    )


def is_data_row() -> Column:
    """Return whether a decoded record is a data row rather than a file-level record."""
    return F.col("row_no") != HEADER_ROW


def scan_xlsx(files_df: DataFrame, schema: StructType = SALE) -> DataFrame:
    """Return ``path``, ``row_no`` and the typed fields for the data rows of all readable workbooks."""
    return (
        decode_workbooks(files_df, schema)
        .filter(is_data_row())
        .select("path", "row_no", *schema.names)
    )


def find_invalid_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each invalid workbook and a ``reason`` describing its first error."""
    reason = F.when(
        is_data_row(), F.format_string("row %d: %s", "row_no", "fault")
    ).otherwise(F.col("fault"))
    return (
        decoded_df.filter(F.col("fault").isNotNull())
        .groupBy("path")
        .agg(F.min_by(reason, "row_no").alias("reason"))
    )
