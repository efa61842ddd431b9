"""Reports built on monthly totals. Their windows hold one row per month or keep only the top N rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index
from shelfcast.plans.sales.merged import merged_sales, aggregate_monthly_sales


def _safe_divide(numerator: Column, denominator_col: str) -> Column:
    return F.when(F.col(denominator_col) > 0, numerator / F.col(denominator_col))


def compute_brand_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly, year-to-date and trailing twelve-month units and year-over-year growth per brand.

    Window frames span calendar months, so a month without sales has no row and does not extend the frame.
    """
    brand_window = Window.partitionBy("marca").orderBy(
        month_index(F.col("ano"), F.col("mes"))
    )
    ytd_window = Window.partitionBy("marca", "ano").orderBy("mes")
    units = F.sum("vendas")
    lookback_cols = {
        "trailing_12": units.over(brand_window.rangeBetween(-11, 0)),
        "prior_year": units.over(brand_window.rangeBetween(-12, -12)),
    }
    growth = _safe_divide(F.col("vendas") - F.col("prior_year"), "prior_year").alias(
        "growth"
    )
    return (
        aggregate_monthly_sales(sales, "marca")
        .withColumns(lookback_cols)
        .select(
            "marca",
            "ano",
            "mes",
            "vendas",
            units.over(ytd_window).alias("year_to_date"),
            *lookback_cols,
            growth
        )
    )


def get_top_brands(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` best-selling brands per product line and month, with their share of the line's units."""
    keys = ["linha", "ano", "mes"]
    brand_totals = aggregate_monthly_sales(sales, "linha", "marca")
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("vendas"), "marca")
    top_brands = brand_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    line_totals = brand_totals.groupBy(*keys).agg(F.sum("vendas").alias("line_vendas"))
    share = _safe_divide(F.col("vendas"), "line_vendas").alias("share")
    return top_brands.join(line_totals, keys).select(
        *keys, "place", "marca", "vendas", "line_vendas", share
    )


def brand_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly brand report with year-to-date units, trailing twelve months and year-over-year growth."""
    return compute_brand_trend(merged_sales(spark, data_dir))


def top_brands_per_line_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling brands per product line and month."""
    return get_top_brands(merged_sales(spark, data_dir))
