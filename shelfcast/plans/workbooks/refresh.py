"""Strict sales refresh: load a folder of workbooks into one table, with a CSV export and four views.

Any invalid file, header or value fails the whole run, and a failed run changes nothing.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.relational import union_by_name
from shelfcast.plans.sales.merged import deduplicate_sales
from shelfcast.plans.sales.reports import (
    BY_BRAND_MONTH,
    SALES_TABLE,
    ensure_sales_table,
)
from shelfcast.schemas import SALE
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.scratch import materialize, materialized
from shelfcast.sources.folders import scan_workbook_files
from shelfcast.sources.landing import read_table
from shelfcast.sources.workbooks import (
    TOP_FOLDER,
    decode_workbooks,
    find_invalid_workbooks,
    select_workbooks,
)

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when the workbooks cannot be loaded. Nothing is published."""


class FolderRefreshResult(NamedTuple):
    """Outcome of a folder refresh, with the resulting row counts and unit totals of the table and its export."""

    n_files: int
    succeeded: bool
    n_rows: int
    vendas: int
    export_rows: int
    export_vendas: int


@contextmanager
def checked_sales(files: DataFrame, folder: str = TOP_FOLDER) -> Iterator[DataFrame]:
    """Yield deduplicated sales from the workbooks in ``folder``. Raise :class:`RefreshError` naming an invalid file."""
    with materialized(decode_workbooks(select_workbooks(files, folder))) as decoded:
        invalid_file = find_invalid_workbooks(decoded).orderBy("path").first()
        if invalid_file or decoded.isEmpty():
            message = (
                f"{invalid_file.path}: {invalid_file.reason}"
                if invalid_file
                else "the folder holds no workbook"
            )
            log.error("sales refresh failed: %s", message)
            raise RefreshError(message)
        yield deduplicate_sales(decoded)


def _count_published(table: Table) -> int:
    n_rows = table.scan().count()
    log.info("%s holds %d distinct sales", table.name, n_rows)
    return n_rows


def refresh_sales(
    files: DataFrame, database: Database, folder: str = TOP_FOLDER
) -> int:
    """Overwrite the sales table and its export with the sales in ``folder``, and return the row count."""
    table = ensure_sales_table(database)
    with checked_sales(files, folder) as sales:
        table.overwrite(sales, database.export(SALES_TABLE))
    return _count_published(table)


def _try_refresh(
    files: DataFrame, database: Database, folder: str = TOP_FOLDER
) -> bool:
    try:
        refresh_sales(files, database, folder)
    except RefreshError:
        return False
    return True


def _compute_totals(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("qtd_venda"), F.lit(0)).alias("vendas"),
    )


def refresh_sales_folder(uri: str, database: Database) -> FolderRefreshResult:
    """Refresh the sales from a filesystem folder, excluding subfolders, and return the table and export totals.

    Every ``.xlsx`` file is read, regardless of age, size or filename prefix. The first invalid file is logged.
    """
    workbooks = scan_workbook_files(database.spark, uri, subfolders=False)
    succeeded = _try_refresh(workbooks, database)
    table_totals, export_totals = (
        _compute_totals(read(SALES_TABLE)).first()
        for read in (database.scan, database.scan_export)
    )
    return FolderRefreshResult(
        workbooks.count(), succeeded, *table_totals, *export_totals
    )


def stage_sales(files: DataFrame, database: Database, run_id: str) -> None:
    """Export validated sales as CSV, the first stage of a resumable refresh. Skip if ``run_id`` already staged them."""
    export = database.export(SALES_TABLE)
    if export.notes.get("staged_by") == run_id:
        log.info("run %s has staged its sales already", run_id)
        return
    with checked_sales(files) as sales:
        export.write(sales, staged_by=run_id)


def refresh_sales_in_stages(files: DataFrame, database: Database, run_id: str) -> int:
    """Stage the sales as CSV, then load that export. A retry with the same ``run_id`` skips completed stages.

    Each stage is recorded in the same commit as its files, so a partially written export is never loaded.
    """
    table = ensure_sales_table(database)
    if table.notes.get("loaded_by") != run_id:
        stage_sales(files, database, run_id)
        table.overwrite(database.export(SALES_TABLE).read(SALE), loaded_by=run_id)
    return _count_published(table)


def sales_refresh(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Refresh the sales from the top-level folder's workbooks and return the table, or no rows if the run failed."""
    database = database or Database.scratch(spark, "sales")
    succeeded = _try_refresh(read_table(spark, data_dir, "workbook_files"), database)
    return (
        database.scan(SALES_TABLE) if succeeded else database.scan(SALES_TABLE).limit(0)
    )


def sales_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a refresh after staging, resume it, and return the monthly brand view."""
    files = read_table(spark, data_dir, "workbook_files")
    database = Database.scratch(spark, "sales")
    try:
        stage_sales(files, database, run_id="drill")
        refresh_sales_in_stages(files, database, run_id="drill")
    except RefreshError:
        ensure_sales_table(database)
    return database.scan(BY_BRAND_MONTH.view)


def sales_refresh_failed_run(
    spark: SparkSession, data_dir: str, unvalidated_folder: str = "incoming"
) -> DataFrame:
    """Simulate failures: refresh from top-level, unvalidated and empty folders, returning table totals after each."""
    files = read_table(spark, data_dir, "workbook_files")
    database = Database.scratch(spark, "sales")
    runs = [
        (files, TOP_FOLDER),
        (files, unvalidated_folder),
        (files.filter(F.lit(False)), TOP_FOLDER),
    ]
    summaries = []
    for run_no, (run_files, folder) in enumerate(runs, start=1):
        succeeded = F.lit(_try_refresh(run_files, database, folder)).alias("succeeded")
        summary = _compute_totals(database.scan(SALES_TABLE)).select(
            F.lit(run_no).alias("run_no"), succeeded, "*"
        )
        summaries.append(materialize(summary))
    return union_by_name(summaries)
