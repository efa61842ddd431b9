"""A trend and seasonality model of monthly units, fitted for any number of series with Spark aggregates.

    units = sales per month in that year x seasonal factor of the month x units per sale

Trend and seasonality are fitted on sale counts, because a mistyped quantity distorts a sum of units
but not a count. Each per-series estimate is shrunk towards the pooled estimate, more strongly for
series with fewer sales. A month with no sales in any series, or a year with no sales in a given series,
indicates missing workbooks rather than zero demand and is excluded from the fit.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_index
from shelfcast.sinks.scratch import materialize

# Prior weights of the pooled estimates, in sales (for the trend: sales times squared years).
_SEASON_PRIOR = 10
_TREND_PRIOR = 400
_QUANTITY_PRIOR = 50
# A series is inactive (ended or not yet started) if this many sales were expected during a period with none.
_MISSING_SALES_THRESHOLD = 3
# Maximum trend adjustment to a series' level, on a log scale.
_TREND_EXTRAPOLATION_LIMIT = 3.0


def _month_index() -> Column:
    return month_index(F.col("ano"), F.col("mes"))


def _explode_months() -> Column:
    return F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12)))


def _get_active_months(history: DataFrame) -> DataFrame:
    """Return months with sales and their ratio to the year's mean (``busy``). Size is bounded by the calendar."""
    monthly_totals = history.groupBy("ano", "mes").agg(
        F.sum("n_sales").alias("all_sales")
    )
    seasonal_index = F.col("all_sales") / F.avg("all_sales").over(
        Window.partitionBy("ano")
    )
    return monthly_totals.select("ano", "mes", seasonal_index.alias("busy"))


def _fill_missing_months(history: DataFrame, key_col: str) -> DataFrame:
    """Return every active month from a series' ``first`` sale to its ``last``, zero-filling the gaps."""
    series_window = Window.partitionBy(key_col)
    total_cols = ("n_sales", "vendas")
    return (
        history.repartition(key_col)
        .groupBy(key_col, "ano")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("mes", F.struct(*total_cols)))
            ).alias("by_month"),
            F.min(_month_index()).alias("first"),
            F.max(_month_index()).alias("last"),
        )
        .withColumns(
            {
                "first": F.min("first").over(series_window),
                "last": F.max("last").over(series_window),
            }
        )
        .withColumn("mes", _explode_months())
        .filter(_month_index().between(F.col("first"), F.col("last")))
        .join(F.broadcast(_get_active_months(history)), ["ano", "mes"])
        .withColumns(
            {
                name: F.coalesce(F.try_element_at("by_month", "mes")[name], F.lit(0))
                for name in total_cols
            }
        )
    )


def _fit_series(history: DataFrame, key_col: str, year: int) -> DataFrame:
    """Return one row per series with its seasonal factors and the statistics for a weighted log-linear trend."""
    year_window = Window.partitionBy(key_col, "ano")
    month_window = Window.partitionBy(key_col, "mes")
    n_sales = F.col("n_sales")
    year_offset = (F.col("ano") - year).cast("double")
    level = F.col("level")
    observed_sales = F.sum(n_sales).over(month_window) + _SEASON_PRIOR * F.avg(
        "busy"
    ).over(month_window)
    expected_sales = F.sum("usual").over(month_window) + _SEASON_PRIOR

    def weighted_mean(value: Column) -> Column:
        return F.sum(n_sales * value) / F.sum(n_sales)

    return (
        _fill_missing_months(history, key_col)
        .withColumn("usual", F.avg(n_sales).over(year_window))
        .withColumn("season", observed_sales / expected_sales)
        .withColumn(
            "level",
            F.log(F.sum(n_sales).over(year_window) / F.sum("season").over(year_window)),
        )
        .groupBy(key_col, "first", "last")
        .agg(
            F.sum(n_sales).alias("n_sales"),
            F.sum("vendas").alias("vendas"),
            F.map_from_entries(F.collect_set(F.struct("mes", "season"))).alias(
                "seasons"
            ),
            weighted_mean(year_offset).alias("age"),
            weighted_mean(level).alias("level"),
            (
                F.sum(n_sales)
                * (
                    weighted_mean(year_offset * year_offset)
                    - weighted_mean(year_offset) * weighted_mean(year_offset)
                )
            ).alias("spread"),
            (
                F.sum(n_sales)
                * (
                    weighted_mean(year_offset * level)
                    - weighted_mean(year_offset) * weighted_mean(level)
                )
            ).alias("rise"),
            F.max(F.when(year_offset < 0, _month_index())).alias("closing"),
            F.min(F.when(year_offset > 0, _month_index())).alias("reopening"),
        )
    )


def _is_series_active(pooled: Row) -> Column:
    """Check whether a series is active in month ``mes``, based on the active months around the predicted year.

    A series active on one side only, such as a renamed brand, is assumed to start or end mid-year.
    """
    first = F.col("first")
    last = F.col("last")
    rate = F.exp("level")
    conditions = []
    if pooled.closing is not None:
        conditions.append(
            (first <= pooled.closing)
            & ((pooled.closing - last) * rate < _MISSING_SALES_THRESHOLD)
        )
    if pooled.reopening is not None:
        conditions.append(
            (last >= pooled.reopening)
            & ((first - pooled.reopening) * rate < _MISSING_SALES_THRESHOLD)
        )
    return (
        F.when(F.col("mes") <= 6, conditions[0]).otherwise(conditions[-1])
        if conditions
        else F.lit(False)
    )


def predict_year(history: DataFrame, key_col: str, year: int) -> DataFrame:
    """Predict monthly units as twelve ``(key_col, ano, mes, predicted)`` rows per series in ``history``.

    ``history`` holds monthly ``vendas`` and ``n_sales`` for other years, either before ``year`` or both
    before and after it. It is read twice, so it should be materialized.
    """
    fitted = materialize(_fit_series(history, key_col, year))
    pooled = fitted.agg(
        (F.sum("rise") / (F.sum("spread") + 1)).alias("trend"),
        (F.sum("vendas") / F.sum("n_sales")).alias("quantity"),
        F.max("closing").alias("closing"),
        F.min("reopening").alias("reopening"),
    ).first()

    trend = (F.col("rise") + _TREND_PRIOR * F.lit(pooled.trend)) / (
        F.col("spread") + _TREND_PRIOR
    )
    growth = F.greatest(
        F.least(-trend * F.col("age"), F.lit(_TREND_EXTRAPOLATION_LIMIT)),
        F.lit(-_TREND_EXTRAPOLATION_LIMIT),
    )
    units_per_sale = (F.col("vendas") + _QUANTITY_PRIOR * F.lit(pooled.quantity)) / (
        F.col("n_sales") + _QUANTITY_PRIOR
    )
    seasonal_factor = F.coalesce(F.try_element_at("seasons", "mes"), F.lit(1.0))
    units = F.when(
        _is_series_active(pooled),
        F.exp(F.col("level") + growth) * seasonal_factor * units_per_sale,
    )
    # Round to three decimals to mask floating-point differences caused by summation order across tasks.
    predicted = F.round(F.greatest(units, F.lit(0.0)), 3)
    series_months = fitted.withColumn("mes", _explode_months())
    return series_months.select(
        key_col,
        F.lit(year).cast("long").alias("ano"),
        "mes",
        predicted.alias("predicted"),
    )
