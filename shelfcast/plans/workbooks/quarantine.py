"""Permissive sales refresh: publish valid rows and quarantine invalid rows and files for manual correction."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.sales.merged import deduplicate_sales
from shelfcast.plans.sales.reports import SALES_TABLE, ensure_sales_table
from shelfcast.session import run_concurrently
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialized
from shelfcast.sources.landing import read_table
from shelfcast.sources.workbooks import decode_workbooks, is_data_row, select_workbooks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCounts:
    """Data row counts for the accepted files, by outcome: ``read = quarantined + duplicate + published``."""

    read: int
    quarantined: int
    duplicate: int
    published: int


def refresh_sales_with_quarantine(files: DataFrame, database: Database) -> RowCounts:
    """Overwrite the sales table with the valid rows of the workbooks in all folders.

    Files that are unreadable or have an invalid header go to ``quarantined_files``, and rows with a
    missing or invalid value to ``quarantined_rows``. Both tables are overwritten before the sales table.
    """
    table = ensure_sales_table(database)
    reason = F.col("fault").alias("reason")
    has_error = F.col("fault").isNotNull()
    with materialized(decode_workbooks(select_workbooks(files))) as decoded:
        data_rows = decoded.filter(is_data_row() & F.col("header_ok"))
        invalid_files = decoded.filter(~is_data_row() & has_error).select(
            "path", reason
        )
        invalid_rows = data_rows.filter(has_error).select(
            "path", "row_no", "raw.*", reason
        )
        (n_read, n_quarantined), _, _ = run_concurrently(
            database.spark,
            [
                data_rows.agg(F.count("*"), F.count("fault")).first,
                lambda: database.publish("quarantined_files", invalid_files),
                lambda: database.publish("quarantined_rows", invalid_rows),
            ],
        )
        table.overwrite(deduplicate_sales(data_rows))
    n_published = table.scan().count()
    counts = RowCounts(
        n_read, n_quarantined, n_read - n_quarantined - n_published, n_published
    )
    log.info("refreshed %s: %s", table.name, counts)
    return counts


def sales_refresh_quarantine(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Refresh the sales from all folders, quarantining invalid files and rows, and return the table."""
    database = database or Database.scratch(spark, "sales")
    refresh_sales_with_quarantine(
        read_table(spark, data_dir, "workbook_files"), database
    )
    return database.scan(SALES_TABLE)
