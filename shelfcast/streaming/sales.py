"""Streaming jobs that maintain sales tables and reports from workbooks, sheet rows and folder events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.joins import lookup_join, filter_by_values
from shelfcast.plans.sales.folder import get_active_deliveries, path_states
from shelfcast.plans.sales.incremental import (
    MONTHLY_WRITE_OPTIONS,
    DATED_SALE,
    AppendOnlySalesTable,
    read_matching_dates,
)
from shelfcast.plans.sales.merged import (
    filter_complete_rows,
    aggregate_monthly_sales,
    with_year_month,
)
from shelfcast.schemas import INTEGER, ORDINAL, SALE, TEXT, record
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.layers import LayeredTable
from shelfcast.sinks.scratch import materialized
from shelfcast.sources.landing import LANDING_SCHEMAS, read_table, stream_table
from shelfcast.sources.workbooks import (
    decode_workbooks,
    find_invalid_workbooks,
    select_workbooks,
)
from shelfcast.streaming.runner import (
    append_batch_once,
    merge_batch,
    is_batch_committed,
    start,
)

INGESTED_SALES = "ingested_sales"
BRAND_MONTH_REPORT = "live_sales_by_brand_month"
LINE_MONTH_REPORT = "live_sales_by_line_month"

_REJECTED_WORKBOOK = record(path=TEXT, reason=TEXT, batch_no=ORDINAL)
_BRAND_MONTH = record(
    marca=TEXT, mes=INTEGER, ano=INTEGER, vendas=INTEGER, n_sales=INTEGER
)
_LINE_MONTH = record(
    linha=TEXT, mes=INTEGER, ano=INTEGER, vendas=INTEGER, n_sales=INTEGER
)


def _merge_totals(totals: DataFrame) -> DataFrame:
    """Sum a report's existing totals and deltas, dropping groups with no remaining sales."""
    metric_cols = ("vendas", "n_sales")
    grouped = totals.groupBy(*totals.drop(*metric_cols).columns)
    return grouped.agg(*[F.sum(name).alias(name) for name in metric_cols]).filter(
        F.col("n_sales") > 0
    )


def _sum_ref_counts(changes: DataFrame) -> DataFrame:
    """Sum the reference counts in ``holders``, grouped by all other columns, and drop rows that net to zero."""
    ref_counts = changes.groupBy(*changes.drop("holders").columns).agg(
        F.sum("holders").alias("holders")
    )
    return ref_counts.filter(F.col("holders") != 0)


def ingest_workbooks(
    files: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Append sales from incoming workbooks to ``ingested_sales``, skipping duplicates.

    A file with any error is rejected in full and recorded in ``rejected_workbooks`` with the reason.
    """
    sales_table = AppendOnlySalesTable(database, INGESTED_SALES)
    rejects = database.ensure_table(
        "rejected_workbooks", _REJECTED_WORKBOOK, partition_by=["batch_no"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(sales_table.table, batch_id):
            return
        with materialized(decode_workbooks(batch_df)) as decoded, materialized(
            find_invalid_workbooks(decoded)
        ) as invalid:
            rejects.overwrite_partitions(
                invalid.withColumn("batch_no", F.lit(batch_id))
            )
            sales_table.merge(
                lookup_join(decoded, invalid, ["path"], "left_anti"), batch_id
            )

    return start(
        select_workbooks(files),
        database,
        "ingest_workbooks",
        [rejects, sales_table.table],
        process_batch,
        interval,
    )


def follow_brand_months(
    sheet_rows: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_sales_by_brand_month``, deduplicating against ``counted_sales`` so each sale counts once."""
    sales_table = AppendOnlySalesTable(database, "counted_sales")
    report = database.ensure_table(
        BRAND_MONTH_REPORT, _BRAND_MONTH, partition_by=["ano"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(sales_table.table, batch_id):
            sales_table.merge(batch_df, batch_id)
        merge_batch(
            report,
            aggregate_monthly_sales(sales_table.layers.newest(), "marca"),
            batch_id,
            _merge_totals,
        )

    sales = filter_complete_rows(sheet_rows).select(*SALE.names)
    return start(
        sales,
        database,
        "follow_brand_months",
        [sales_table.table, report],
        process_batch,
        interval,
    )


def _compute_delivery_deltas(paths: LayeredTable, events: DataFrame) -> DataFrame:
    """Compute how ``events`` change the number of paths referencing each delivery, as a delta in ``holders``."""
    existing = lookup_join(paths.scan(), events.select("path"), ["path"], "left_semi")
    before, after = (
        get_active_deliveries(path_states(df))
        for df in (existing, existing.unionByName(events))
    )
    return _sum_ref_counts(
        before.withColumn("holders", F.lit(-1)).union(
            after.withColumn("holders", F.lit(1))
        )
    )


def _compute_report_deltas(ref_counts: LayeredTable, changes: DataFrame) -> DataFrame:
    """Compute report deltas by product line and month.

    A sale is added when its reference count becomes positive and subtracted when it drops to zero.
    """
    existing = read_matching_dates(changes, ref_counts.table).select(
        *DATED_SALE.names, "holders", F.lit(0)
    )
    sales = (
        changes.select(*DATED_SALE.names, F.lit(0).alias("before"), "holders")
        .union(existing)
        .groupBy(*DATED_SALE.names)
        .agg(
            F.sum("before").alias("before"),
            F.sum(F.col("before") + F.col("holders")).alias("after"),
        )
    )
    delta = (F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long")
    grouped = sales.filter(delta != 0).groupBy("linha", "mes", "ano")
    return grouped.agg(
        F.sum(delta * F.col("qtd_venda")).alias("vendas"), F.sum(delta).alias("n_sales")
    )


def follow_folder(
    events: DataFrame,
    sheet_rows: DataFrame,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``live_sales_by_line_month`` in sync with the folder's contents as events arrive.

    ``folder_paths`` stores the latest event per path, including deletes, so a late put cannot override newer state.
    ``folder_sales`` counts the active rows referencing each sale, so a batch reads only added or removed deliveries.
    A delivery's rows must therefore be in ``sheet_rows`` before its first event and must not change afterwards.
    """
    paths = LayeredTable(
        database, "folder_paths", LANDING_SCHEMAS["folder_events"], path_states
    )
    ref_counts = LayeredTable(
        database,
        "folder_sales",
        record(DATED_SALE, holders=INTEGER),
        _sum_ref_counts,
        **MONTHLY_WRITE_OPTIONS
    )
    report = database.ensure_table(LINE_MONTH_REPORT, _LINE_MONTH, partition_by=["ano"])
    sales = with_year_month(filter_complete_rows(sheet_rows)).select(
        "delivery_id", *DATED_SALE.names
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(paths.table, batch_id):
            return
        # Commit each table before the tables its deltas are derived from, so a retry computes the same deltas.
        with materialized(path_states(batch_df)) as states, materialized(
            _compute_delivery_deltas(paths, states)
        ) as deltas:
            affected_sales = lookup_join(
                filter_by_values(sales, deltas.select("delivery_id")),
                deltas,
                ["delivery_id"],
            )
            with materialized(
                _sum_ref_counts(affected_sales.drop("delivery_id"))
            ) as changes:
                merge_batch(
                    report,
                    _compute_report_deltas(ref_counts, changes),
                    batch_id,
                    _merge_totals,
                )
                append_batch_once(ref_counts, changes, batch_id)
            append_batch_once(paths, states, batch_id)

    return start(
        events,
        database,
        "follow_folder",
        [report, ref_counts.table, paths.table],
        process_batch,
        interval,
    )


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream landed workbooks into a deduplicated sales table and return it."""
    database = database or Database.scratch(spark, "sales")
    ingest_workbooks(
        stream_table(spark, data_dir, "workbook_files"), database, interval
    ).awaitTermination()
    return database.scan(INGESTED_SALES).select(*SALE.names)


def stream_sales_by_brand_month(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream landed sales rows into the monthly report by brand and return it."""
    database = database or Database.scratch(spark, "sales")
    follow_brand_months(
        stream_table(spark, data_dir, "sheet_rows"), database, interval
    ).awaitTermination()
    return database.scan(BRAND_MONTH_REPORT).select(*_BRAND_MONTH.names)


def stream_folder_sales(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream folder events into the monthly report by product line and return it."""
    database = database or Database.scratch(spark, "sales")
    events = stream_table(spark, data_dir, "folder_events")
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    follow_folder(events, sheet_rows, database, interval).awaitTermination()
    return database.scan(LINE_MONTH_REPORT).select("linha", "mes", "ano", "vendas")
