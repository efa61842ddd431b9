"""Forecasts of monthly units sold, backtested against a holdout year."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.sales.merged import merged_sales, aggregate_monthly_sales
from shelfcast.plans.sales.seasonal_model import predict_year
from shelfcast.sinks.catalog import Database
from shelfcast.sinks.scratch import materialize

log = logging.getLogger(__name__)


def forecast_lines(sales: DataFrame, year: int) -> DataFrame:
    """Forecast monthly units per product line for ``year``, training only on earlier years.

    ``vendas`` holds the actuals. ``baseline`` is the seasonal naive forecast: the same month of the previous year.
    """
    monthly = materialize(aggregate_monthly_sales(sales, "linha"))
    actuals = monthly.groupBy("linha", "mes").agg(
        F.sum(F.when(F.col("ano") == year, F.col("vendas"))).alias("vendas"),
        F.sum(F.when(F.col("ano") == year - 1, F.col("vendas"))).alias("baseline"),
    )
    return (
        predict_year(monthly.filter(F.col("ano") < year), "linha", year)
        .join(actuals, ["linha", "mes"], "left")
        .fillna(0, ["vendas", "baseline"])
        .select(
            "linha",
            "ano",
            "mes",
            "vendas",
            "baseline",
            F.col("predicted").alias("forecast"),
        )
    )


def estimate_brands(sales: DataFrame, year: int) -> DataFrame:
    """Estimate monthly units per brand for ``year`` from all other years, as if its workbooks were missing.

    ``vendas`` holds the actuals. ``baseline`` is the monthly mean over the previous and following years.
    """
    monthly = materialize(aggregate_monthly_sales(sales, "marca"))
    adjacent_years = monthly.filter(F.col("ano").isin(year - 1, year + 1))
    return (
        predict_year(monthly.filter(F.col("ano") != year), "marca", year)
        .join(
            monthly.filter(F.col("ano") == year).drop("ano"), ["marca", "mes"], "left"
        )
        .join(
            adjacent_years.groupBy("marca").agg(
                (F.sum("vendas") / 24).alias("baseline")
            ),
            "marca",
            "left",
        )
        .fillna(0, ["vendas", "baseline"])
        .select(
            "marca",
            "ano",
            "mes",
            "vendas",
            "baseline",
            F.col("predicted").alias("estimate"),
        )
    )


def sum_absolute_errors(backtest: DataFrame, *prediction_cols: str) -> DataFrame:
    """Return one row with the sum of absolute errors against ``vendas`` for each of ``prediction_cols``."""
    errors = [
        F.coalesce(F.sum(F.abs(F.col(name) - F.col("vendas"))), F.lit(0)).alias(name)
        for name in prediction_cols
    ]
    return backtest.agg(*errors)


def _publish_with_errors(
    backtest: DataFrame, prediction_col: str, database: Database | None, name: str
) -> DataFrame:
    """Publish the backtest as ``name``, and its prediction and baseline errors as ``<name>_errors``."""
    database = database or Database.scratch(backtest.sparkSession, "sales")
    backtest = database.publish(name, backtest)
    errors = database.publish(
        f"{name}_errors", sum_absolute_errors(backtest, prediction_col, "baseline")
    )
    log.info("summed absolute errors in units: %s", errors.first().asDict())
    return backtest


def sales_forecast_by_line(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    year: int = 2022,
) -> DataFrame:
    """Forecast a year of monthly units per product line and publish it alongside the actuals."""
    backtest = forecast_lines(merged_sales(spark, data_dir), year)
    return _publish_with_errors(
        backtest, "forecast", database, "sales_forecast_by_line"
    )


def missing_year_estimate(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    year: int = 2021,
) -> DataFrame:
    """Estimate each brand's monthly units for a year treated as missing and publish them alongside the actuals."""
    backtest = estimate_brands(merged_sales(spark, data_dir), year)
    return _publish_with_errors(backtest, "estimate", database, "missing_year_estimate")
