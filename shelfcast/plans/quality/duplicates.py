"""Row lineage and the impact of deduplication on the sales.

Partial aggregation saves little for sales with few duplicates, so their rows are shuffled and sorted once.
Heavily duplicated sales (hot keys) are pre-aggregated by delivery, which distributes them across all tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.operators.hot_keys import split_hot_keys
from shelfcast.plans.sales.merged import filter_complete_rows
from shelfcast.schemas import SALE, TEXT
from shelfcast.sources.landing import read_table

# Duplicate sales match on these columns, which are cheaper to read and hash than the text columns.
_NON_TEXT_COLUMNS = [field.name for field in SALE if field.dataType != TEXT]


def compute_row_lineage(
    sheet_rows: DataFrame,
    hot_key_threshold: int = 100_000,
    rows_per_task: int = 400_000,
) -> DataFrame:
    """Return each distinct row with its ``copies`` and ``deliveries`` counts and its first delivery.

    Rows containing nulls are included. A sale with more than about ``hot_key_threshold`` copies is
    distributed across tasks. For the remaining sales, each task sorts about ``rows_per_task`` rows
    (roughly 64 MB by default). Neither parameter affects the result.
    """
    regular_rows, hot_rows = split_hot_keys(
        sheet_rows, _NON_TEXT_COLUMNS, hot_key_threshold, rows_per_task
    )
    lineage = _lineage_within_tasks(regular_rows)
    return (
        lineage
        if hot_rows is None
        else lineage.unionByName(_lineage_across_tasks(hot_rows))
    )


def _lineage_within_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Compute lineage with running aggregates ordered by delivery, keeping the last row of each sale."""
    # A leading hash column lets most sort comparisons short-circuit.
    sale_window = Window.partitionBy("hash", *SALE.names).orderBy("delivery_id")
    delivery_window = sale_window.rangeBetween(Window.currentRow, Window.currentRow)
    running_window = sale_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    arrival = F.struct(
        F.col("received_at").alias("first_received_at"),
        F.col("delivery_id").alias("first_delivery_id"),
    )
    return (
        sheet_rows.withColumn("hash", F.xxhash64(*_NON_TEXT_COLUMNS))
        .withColumn("received_at", F.min("received_at").over(delivery_window))
        .select(
            *SALE.names,
            F.count("*").over(running_window).alias("copies"),
            F.dense_rank().over(sale_window).cast("long").alias("deliveries"),
            F.min(arrival).over(running_window).alias("first"),
            F.lead(F.lit(False), default=True).over(sale_window).alias("is_last"),
        )
        .filter("is_last")
        .select(*SALE.names, "copies", "deliveries", "first.*")
    )


def _lineage_across_tasks(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate lineage by sale and delivery, then by sale. Partial aggregation runs before both shuffles."""
    per_delivery = sheet_rows.groupBy(*SALE.names, "delivery_id").agg(
        F.count("*").alias("copies"), F.min("received_at").alias("received_at")
    )
    first_arrival = F.min(F.struct("received_at", "delivery_id"))
    # min() over a struct forces a sort-based aggregation. A leading hash lets most comparisons short-circuit.
    per_sale = per_delivery.groupBy(
        F.xxhash64(*SALE.names).alias("hash"), *SALE.names
    ).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("deliveries"),
        first_arrival["received_at"].alias("first_received_at"),
        first_arrival["delivery_id"].alias("first_delivery_id"),
    )
    return per_sale.drop("hash")


def summarise_duplicate_impact(sheet_rows: DataFrame) -> DataFrame:
    """Count rows and units per sale month before and after deduplication.

    Duplicates within a delivery and across deliveries are counted separately.
    """
    copies = F.col("copies")
    deliveries = F.col("deliveries")
    return (
        compute_row_lineage(filter_complete_rows(sheet_rows))
        .groupBy(*year_month("data_venda"))
        .agg(
            F.sum(copies).alias("raw_rows"),
            F.sum(copies * F.col("qtd_venda")).alias("raw_units"),
            F.count("*").alias("kept_rows"),
            F.sum("qtd_venda").alias("kept_units"),
            F.sum(copies - deliveries).alias("repeats_within"),
            F.sum(deliveries - 1).alias("repeats_across"),
        )
    )


def sales_distinct_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows before validation, with their occurrence counts and delivery lineage."""
    return compute_row_lineage(read_table(spark, data_dir, "sheet_rows"))


def dedup_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows and units deduplication removes from each month."""
    return summarise_duplicate_impact(read_table(spark, data_dir, "sheet_rows"))
