"""Checks for late-arriving and missing sales. Each window partition holds at most one row per calendar month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index_from_date, month_start
from shelfcast.plans.sales.merged import filter_complete_rows, aggregate_monthly_sales
from shelfcast.schemas import SALE
from shelfcast.sources.landing import read_table


def find_month_gaps(sheet_rows: DataFrame) -> DataFrame:
    """Find each brand's gaps: consecutive months without sales between two months with sales."""
    brand_months = (
        filter_complete_rows(sheet_rows)
        .select("marca", month_index_from_date("data_venda").alias("month"))
        .distinct()
    )
    with_next = brand_months.withColumn(
        "resumes", F.lead("month").over(Window.partitionBy("marca").orderBy("month"))
    )
    start, end = F.col("month") + 1, F.col("resumes")
    return with_next.filter(end > start).select(
        "marca",
        month_start(start).alias("first_month"),
        month_start(end - 1).alias("last_month"),
        (end - start).alias("n_months"),
        F.greatest(F.floor(end / 12) - F.ceil(start / 12), F.lit(0))
        .cast("int")
        .alias("whole_years"),
    )


def compute_restatements(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate each month's sales by first-arrival delay in calendar months, with a running total of units."""
    first_arrivals = (
        filter_complete_rows(sheet_rows)
        .groupBy(*SALE.names)
        .agg(F.min("received_at").alias("received_at"))
    )
    with_delay = first_arrivals.withColumn(
        "months_late",
        month_index_from_date("received_at") - month_index_from_date("data_venda"),
    )
    running_total = (
        F.sum("vendas")
        .over(Window.partitionBy("ano", "mes").orderBy("months_late"))
        .alias("vendas_so_far")
    )
    return aggregate_monthly_sales(with_delay, "months_late").select(
        "ano", "mes", "months_late", "n_sales", "vendas", running_total
    )


def missing_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months and whole years that are missing from each brand's sales."""
    return find_month_gaps(read_table(spark, data_dir, "sheet_rows"))


def late_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving deliveries restate each month's total."""
    return compute_restatements(read_table(spark, data_dir, "sheet_rows"))
