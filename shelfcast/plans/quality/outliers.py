"""Outlier detection for quantities that are likely data entry errors."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.plans.sales.merged import filter_complete_rows, deduplicate_sales
from shelfcast.schemas import SALE
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table


def find_sales_outliers(sheet_rows: DataFrame, iqr_factor: int = 3) -> DataFrame:
    """Find sales more than ``iqr_factor`` interquartile ranges outside the exact quartiles of their product line."""
    sales = deduplicate_sales(sheet_rows)
    quartiles = exact_quantiles(
        sales, ["linha"], "qtd_venda", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    q1, q3 = (F.col(name).cast("decimal(20, 0)") for name in ("q1", "q3"))
    # A bound that overflows bigint becomes null, which is safe because no quantity can fall outside it.
    bounds = quartiles.withColumns(
        {
            "low": (q1 - iqr_factor * (q3 - q1)).try_cast("long"),
            "high": (q3 + iqr_factor * (q3 - q1)).try_cast("long"),
        }
    )
    # The second pass filters before deduplicating, so distinct() only shuffles the outliers.
    return (
        lookup_join(
            filter_complete_rows(sheet_rows).select(*SALE.names),
            materialize(bounds),
            ["linha"],
        )
        .filter(
            (F.col("qtd_venda") < F.col("low")) | (F.col("qtd_venda") > F.col("high"))
        )
        .select(*SALE.names, "q1", "q3")
        .distinct()
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales whose quantity is an outlier for their product line."""
    return find_sales_outliers(read_table(spark, data_dir, "sheet_rows"))
