"""Merge each folder's workbooks into one CSV export without validation, keeping invalid values for manual review."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.schemas import SALE, TEXT, record
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialized
from shelfcast.sources.landing import read_table
from shelfcast.sources.workbooks import (
    decode_workbooks,
    parent_folder,
    is_data_row,
    select_workbooks,
)

log = logging.getLogger(__name__)


def export_folders(files: DataFrame, database: Database) -> DataFrame:
    """Export the distinct rows of each folder's readable workbooks as text, and read the export back.

    Valid values are normalized, so that ``3`` and ``3.0`` compare equal; invalid ones keep their
    raw text. Unreadable files are listed in the ``skipped_files`` table.
    """
    export = database.export("merged_workbooks")
    text_cols = [
        F.coalesce(F.col(name).cast(TEXT), F.col("raw")[name]).alias(name)
        for name in SALE.names
    ]
    # Partition values cannot be empty, so folders are written with a leading slash.
    partition_col = F.concat(F.lit("/"), parent_folder()).alias("folder")
    is_unreadable = ~is_data_row() & F.isnull("missing_columns")
    with materialized(decode_workbooks(select_workbooks(files))) as decoded:
        merged = (
            decoded.filter(is_data_row()).select(partition_col, *text_cols).distinct()
        )
        unreadable_files = decoded.filter(is_unreadable).select(
            "path", F.col("fault").alias("reason")
        )
        n_skipped, _ = run_concurrently(
            database.spark,
            [
                lambda: database.publish("skipped_files", unreadable_files).count(),
                lambda: export.write(
                    merged.hint("rebalance", "folder"), partition_by=["folder"]
                ),
            ],
        )
    log.info(
        "merged the workbooks into %s and skipped %d unreadable files",
        export.uri,
        n_skipped,
    )
    exported = export.read(record(**dict.fromkeys([*SALE.names, "folder"], TEXT)))
    return exported.select(F.substr("folder", F.lit(2)).alias("folder"), *SALE.names)


def workbook_merge_export(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Merge the workbooks of each folder by column name, drop duplicates and export them as CSV."""
    database = database or Database.scratch(spark, "sales")
    return export_folders(read_table(spark, data_dir, "workbook_files"), database)
