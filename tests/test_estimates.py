"""Test the error bounds of approximate aggregates and models against exact results and held-out years."""

from collections import Counter
from math import ceil, floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.plans.podcasts.catalogue import approx_duration_quantiles
from shelfcast.plans.quality.profiles import approx_distinct_sales
from shelfcast.plans.sales.forecasts import (
    estimate_brands,
    forecast_lines,
    missing_year_estimate,
    sales_forecast_by_line,
)
from shelfcast.plans.sales.merged import merged_sales
from shelfcast.plans.sales.seasons import brand_season_clusters, cluster_brands
from tests.brute_force.values import group_by
from tests.support.landing import read_landed_rows
from tests.support.rows import assert_same_rows, collect_rows

BRAND, LINE, DAY, QUANTITY = 1, 3, 4, 5
MONTHS = range(1, 13)


def exact_sales(data_dir):
    return {
        row[3:] for row in read_landed_rows(data_dir, "sheet_rows") if None not in row
    }


def sum_units_by(sales, key_index):
    units = Counter()
    for sale in sales:
        units[sale[key_index], sale[DAY].year, sale[DAY].month] += sale[QUANTITY]
    return units


def error_ratio(backtest_df):
    actual, baseline, predicted = np.array(
        [row[3:] for row in collect_rows(backtest_df)]
    ).T
    return np.abs(predicted - actual).sum() / np.abs(baseline - actual).sum()


def test_approx_distinct_sales_is_within_three_percent(spark, data_dir):
    rows = [row for row in read_landed_rows(data_dir, "sheet_rows") if None not in row]
    by_period = group_by(rows, lambda row: str(row.received_at.year)) | {"all": rows}
    estimates = collect_rows(approx_distinct_sales(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(period, len(rows)) for period, rows in by_period.items()],
    )
    for period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len({row[3:] for row in by_period[period]}), rel=0.03, abs=2
        )


def test_duration_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    latest_by_id = {
        row.id: row
        for row in sorted(
            read_landed_rows(data_dir, "episode_rows"), key=lambda row: row.loaded_at
        )
    }
    by_language = group_by(
        (row for row in latest_by_id.values() if row.duration_ms is not None),
        lambda row: row.language,
    )
    quantiles = collect_rows(approx_duration_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in quantiles],
        [(language, len(rows)) for language, rows in by_language.items()],
    )
    for language, n, *estimates in quantiles:
        durations = sorted(row.duration_ms for row in by_language[language])
        assert estimates == sorted(estimates)
        for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in durations[max(floor((p - 0.005) * n) - 1, 0) : ceil((p + 0.005) * n)]
            )


def test_forecast_includes_actuals_and_prior_year_baseline(spark, odd_dir):
    units = sum_units_by(exact_sales(odd_dir), LINE)
    rows = collect_rows(sales_forecast_by_line(spark, odd_dir))
    lines = {line for line, year, _ in units if year < 2022}
    expected = [
        (line, 2022, m, units[line, 2022, m], units[line, 2021, m])
        for line in lines
        for m in MONTHS
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize("job", [sales_forecast_by_line, missing_year_estimate])
def test_publishes_prediction_and_baseline_errors(spark, database, odd_dir, job):
    actual, baseline, predicted = np.array(
        [row[-3:] for row in collect_rows(job(spark, odd_dir, database))]
    ).T
    errors = collect_rows(database.scan(f"{job.__name__}_errors"))
    assert errors == [
        pytest.approx((abs(predicted - actual).sum(), abs(baseline - actual).sum()))
    ]


def test_missing_year_estimate_includes_actuals_and_adjacent_year_baseline(
    spark, odd_dir
):
    units = sum_units_by(exact_sales(odd_dir), BRAND)
    rows = collect_rows(missing_year_estimate(spark, odd_dir))
    means = {
        brand: sum(units[brand, year, m] for year in (2020, 2022) for m in MONTHS) / 24
        for brand, _, _ in units
    }
    expected = [
        (brand, 2021, m, units[brand, 2021, m], mean)
        for brand, mean in means.items()
        for m in MONTHS
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize(
    ("backtest", "scale", "most"),
    [
        (sales_forecast_by_line, "sf0.01", 1),
        (sales_forecast_by_line, "sf0.1", 1),
        (missing_year_estimate, "sf0.1", 0.85),
    ],
)
def test_predictions_outperform_baseline_on_held_out_year(
    spark, data_root, backtest, scale, most
):
    assert error_ratio(backtest(spark, str(data_root / scale))) < most


@pytest.mark.parametrize(
    ("predict", "year"), [(forecast_lines, 2022), (estimate_brands, 2021)]
)
def test_predictions_are_independent_of_held_out_year_and_partitioning(
    spark, sample_dir, predict, year
):
    sales_df = merged_sales(spark, sample_dir)
    is_held_out = F.year("data_venda") == year
    perturbed_df = sales_df.filter(~is_held_out).union(
        sales_df.filter(is_held_out).limit(50).withColumn("qtd_venda", F.lit(10**6))
    )
    original_predictions, perturbed_predictions = (
        predict(df, year).drop("vendas")
        for df in (sales_df, perturbed_df.repartition(5))
    )
    assert_same_rows(original_predictions, perturbed_predictions)


def test_season_clusters_are_compact_deterministic_and_numbered_in_brand_order(
    spark, database, sample_dir
):
    by_brand = group_by(exact_sales(sample_dir), lambda sale: sale[BRAND])
    counts = {
        name: np.bincount(
            [sale[DAY].month - 1 for sale in by_brand[name]], minlength=12
        )
        for name in by_brand
    }
    rows = sorted(collect_rows(brand_season_clusters(spark, sample_dir, database)))
    assert [row[:2] for row in rows] == [
        (name, len(by_brand[name])) for name in sorted(by_brand) if counts[name].all()
    ]

    profiles = np.array([counts[name] / n for name, n, _, _ in rows])
    labels = np.array([row[2] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert [row[3] for row in rows] == pytest.approx(
        squared_distances[range(len(rows)), labels - 1], abs=1e-10
    )
    assert (squared_distances.argmin(axis=1) == labels - 1).mean() >= 0.99
    assert (
        sum(row[3] for row in rows)
        <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert np.allclose(
        [row[-1] for row in sorted(collect_rows(database.scan("season_profiles")))],
        centroids,
    )
    assert_same_rows(
        cluster_brands(merged_sales(spark, sample_dir).repartition(3), database), rows
    )
