"""Inspect and audit the sales folder before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.relational import with_group_aggregates
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table
from shelfcast.sources.workbooks import (
    decode_workbooks,
    is_data_row,
    is_workbook,
    scan_xlsx,
    select_workbooks,
)


def list_files(files: DataFrame) -> DataFrame:
    """List each file's refresh selection status, size, digest and, for duplicates, the oldest identical file."""
    n_bytes = F.length("content").cast("long").alias("n_bytes")
    sha256 = F.sha2("content", 256).alias("sha256")
    digests = materialize(files.select("path", "modified_at", n_bytes, sha256))
    status = (
        F.when(F.col("path").contains("/"), "subfolder")
        .when(is_workbook(), "selected")
        .otherwise("other_suffix")
    )
    with_original = with_group_aggregates(
        digests, ["sha256"], ["path"], original=(F.min, F.struct("modified_at", "path"))
    )
    copy_of = F.nullif(F.col("original.path"), F.col("path"))
    return with_original.select(
        "path", status.alias("verdict"), "n_bytes", "sha256", copy_of.alias("copy_of")
    )


def audit_workbooks(files: DataFrame) -> DataFrame:
    """Label workbooks ``unreadable``, ``bad_header``, ``bad_values`` or ``ok``, with header errors and row counts."""
    file_stats = (
        decode_workbooks(select_workbooks(files))
        .groupBy("path")
        .agg(
            F.bool_and("header_ok").alias("header_ok"),
            F.count_if(is_data_row()).alias("n_rows"),
            F.count_if(is_data_row() & F.col("fault").isNotNull()).alias("bad_rows"),
            *[
                F.max(name).alias(name)
                for name in ("missing_columns", "unknown_columns")
            ],
        )
    )
    is_readable = F.col("missing_columns").isNotNull()
    status = (
        F.when(~is_readable, "unreadable")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("bad_rows") > 0, "bad_values")
        .otherwise("ok")
    )
    counts = [
        F.when(is_readable, F.col(name)).alias(name) for name in ("n_rows", "bad_rows")
    ]
    return file_stats.select(
        "path", status.alias("status"), "missing_columns", "unknown_columns", *counts
    )


def workbook_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the sales folder, showing which a refresh reads or skips and which are exact duplicates."""
    return list_files(read_table(spark, data_dir, "workbook_files"))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all workbooks, each with its source file and sheet row number."""
    return scan_xlsx(select_workbooks(read_table(spark, data_dir, "workbook_files")))


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any validation errors that would prevent each workbook from loading."""
    return audit_workbooks(read_table(spark, data_dir, "workbook_files"))
