"""Incremental sales loads that produce the same result as a full refresh."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import is_before, year_month
from shelfcast.operators.day_bitmaps import bitmap_difference, pack_days, unpack_days
from shelfcast.operators.joins import filter_by_values
from shelfcast.plans.sales.merged import (
    filter_complete_rows,
    deduplicate_sales,
    aggregate_monthly_sales,
    with_year_month,
)
from shelfcast.schemas import INTEGER, ORDINAL, SALE, record
from shelfcast.sinks.catalog import Database, Table
from shelfcast.sinks.layers import LayeredTable
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table

log = logging.getLogger(__name__)

DATED_SALE = record(SALE, ano=INTEGER, mes=INTEGER)
MONTHLY_WRITE_OPTIONS = {"partition_by": ["ano", "mes"], "sort_by": ["data_venda"]}


def read_matching_dates(sheet_rows: DataFrame, table: Table) -> DataFrame:
    """Read the rows of ``table``, partitioned by ``ano`` and ``mes``, whose ``data_venda`` occurs in ``sheet_rows``.

    Partition pruning excludes other months, and most other dates are skipped because the files are sorted by date.
    """
    month_key = 100 * F.col("ano") + F.col("mes")
    dates = sheet_rows.select("data_venda").dropna().distinct()
    # Safe to collect: at most one row per calendar day.
    arrow_dates = (
        with_year_month(dates).select("data_venda", month_key.alias("month")).toArrow()
    )
    pruned = table.scan().filter(
        month_key.isin(arrow_dates["month"].unique().to_pylist())
    )
    return filter_by_values(
        pruned,
        table.spark.createDataFrame(arrow_dates.select(dates.columns), dates.schema),
    )


def find_new_sales(sheet_rows: DataFrame, table: Table) -> DataFrame:
    """Return the distinct sales in ``sheet_rows`` that are not yet in ``table``, with ``ano`` and ``mes``.

    A single aggregation both deduplicates the input and excludes existing sales.
    """
    if not table.has_files:
        return with_year_month(deduplicate_sales(sheet_rows))
    existing = read_matching_dates(sheet_rows, table).select(*SALE.names, F.lit(False))
    combined = (
        filter_complete_rows(sheet_rows)
        .select(*SALE.names, F.lit(True).alias("is_new"))
        .union(existing)
    )
    bitmaps = pack_days(
        combined, SALE.names, "data_venda", new=F.col("is_new"), stored=~F.col("is_new")
    )
    return with_year_month(
        unpack_days(bitmaps, "data_venda", bitmap_difference("new", "stored")).select(
            *SALE.names
        )
    )


class AppendOnlySalesTable:
    """An append-only table of deduplicated sales, each tagged with the number of the batch that inserted it."""

    def __init__(self, database: Database, name: str = "sales_ledger"):
        self.layers = LayeredTable(
            database,
            name,
            record(DATED_SALE, batch_no=ORDINAL),
            **MONTHLY_WRITE_OPTIONS,
        )
        self.table = self.layers.table

    def merge(self, sheet_rows: DataFrame, batch_no: int, **notes) -> int:
        """Atomically insert the new sales in ``sheet_rows`` and record ``notes`` as metadata; return the insert count.

        The merge is idempotent, so a batch can be replayed, even with additional rows.
        """
        new_sales = find_new_sales(sheet_rows, self.table).withColumn(
            "batch_no", F.lit(batch_no)
        )
        inserted_count = self.layers.add(new_sales, last_batch=batch_no, **notes)
        log.info(
            "batch %d inserted %d sales into %s",
            batch_no,
            inserted_count,
            self.table.name,
        )
        return inserted_count


class MonthlySalesTable:
    """A table of deduplicated sales, partitioned by year and month of sale."""

    def __init__(self, database: Database, name: str = "monthly_sales"):
        self.table = database.ensure_table(name, DATED_SALE, **MONTHLY_WRITE_OPTIONS)

    def backfill(self, sheet_rows: DataFrame) -> None:
        """Insert the new sales in ``sheet_rows``, rewriting only the partitions that receive new rows."""
        self.table.merge(find_new_sales(sheet_rows, self.table), DataFrame.unionByName)


def sales_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    cutoffs: tuple[date, date] = (date(2022, 1, 1), date(2023, 1, 1)),
) -> DataFrame:
    """Load the sales table in three batches split by arrival time, submitting the second twice to simulate a retry.

    Each batch's row count is stored in the table metadata, so later runs merge only batches that are new or have grown.
    """
    before_first, before_second = (
        is_before("received_at", cutoff) for cutoff in cutoffs
    )
    rows = read_table(spark, data_dir, "sheet_rows")
    batch_filters = {
        1: before_first,
        2: ~before_first & before_second,
        3: ~before_second,
    }
    row_counts = dict(
        zip(
            batch_filters,
            rows.agg(*map(F.count_if, batch_filters.values())).first(),
            strict=True,
        )
    )
    target = AppendOnlySalesTable(database or Database.scratch(spark, "sales"))
    for batch_no in (1, 2, 2, 3):
        metadata_key = f"rows_of_batch_{batch_no}"
        row_count = row_counts[batch_no]
        if target.table.notes.get(metadata_key) == row_count:
            log.info("batch %d is merged already and inserted 0 sales", batch_no)
        else:
            target.merge(
                rows.filter(batch_filters[batch_no]),
                batch_no,
                **{metadata_key: row_count},
            )
    return target.table.scan().select(*SALE.names, "batch_no")


def sales_month_backfill(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    cutoff: date = date(2023, 1, 1),
) -> DataFrame:
    """Load the rows received before ``cutoff``, backfill the rest, and compare monthly totals before and after."""
    database = database or Database.scratch(spark, "sales")
    rows = read_table(spark, data_dir, "sheet_rows")
    before_cutoff = is_before("received_at", cutoff)
    target = MonthlySalesTable(database)

    def get_monthly_totals(suffix: str) -> DataFrame:
        renames = {"n_sales": f"rows_{suffix}", "vendas": f"vendas_{suffix}"}
        return (
            aggregate_monthly_sales(target.table.scan())
            .select("ano", "mes", *renames)
            .withColumnsRenamed(renames)
        )

    target.backfill(rows.filter(before_cutoff))
    totals_before = materialize(get_monthly_totals("before"))
    target.backfill(rows.filter(~before_cutoff))
    comparison = totals_before.join(
        get_monthly_totals("after"), ["ano", "mes"], "right"
    ).fillna(0, ["rows_before", "vendas_before"])
    return comparison.withColumn(
        "rewritten", F.col("rows_after") > F.col("rows_before")
    )
