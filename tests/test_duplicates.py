"""Test deduplication lineage and impact against plain Python. Low thresholds let small inputs cover every code path."""

from collections import defaultdict
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.hot_keys import split_hot_keys
from shelfcast.plans.quality.duplicates import (
    summarise_duplicate_impact,
    compute_row_lineage,
)
from tests.support.landing import create_landing_df
from tests.support.rows import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def edge_case_rows():
    """Generate synthetic rows with nulls in every sale column, near-identical names, duplicates and a hot key."""
    rng = Random(3)
    timestamps = [None, *(datetime(2023, 1, day) for day in (1, 2, 3))]
    days = [None, date(2021, 12, 31), date(2022, 1, 1)]
    column_values = (
        [None, 1],
        [None, "", "a", "A", "a "],
        [None, 1],
        [None, "é", "e\u0301"],
        days,
        [None, -2, 0, 5],
    )
    sales = [tuple(map(rng.choice, column_values)) for _ in range(1500)]
    sales += [(None,) * 6] * 3 + [(1, "a", 1, "é", days[1], 5)] * 600
    rows = [
        (rng.choice([None, -1, 2, 3]), row_no, rng.choice(timestamps), *sale)
        for row_no, sale in enumerate(sales)
    ]
    return rows + rows[::7]


def compute_expected_lineage(rows):
    """Yield each sale's lineage, using its earliest non-null timestamp per delivery. Null times and IDs sort first."""
    times_by_sale = defaultdict(lambda: defaultdict(list))
    for delivery_id, _, received_at, *sale in rows:
        times_by_sale[tuple(sale)][delivery_id].append(received_at)
    for sale, by_delivery in times_by_sale.items():
        arrivals = [
            (min(filter(None, times), default=None), delivery_id)
            for delivery_id, times in by_delivery.items()
        ]
        first_arrival = min(
            arrivals,
            key=lambda arrival: [(value is not None, value) for value in arrival],
        )
        yield *sale, sum(map(len, by_delivery.values())), len(
            by_delivery
        ), *first_arrival


def get_partition_sizes(df):
    return [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


@pytest.mark.parametrize(
    "block_rows", [0, 300, 100_000], ids=["all hot", "one hot", "none hot"]
)
def test_lineage_matches_reference_on_edge_cases(spark, block_rows):
    rows = edge_case_rows()
    assert_same_rows(
        compute_row_lineage(create_landing_df(spark, "sheet_rows", rows), block_rows),
        compute_expected_lineage(rows),
    )


def test_lineage_is_empty_for_empty_input(spark):
    assert (
        collect_rows(compute_row_lineage(create_landing_df(spark, "sheet_rows", [])))
        == []
    )


@pytest.mark.parametrize("n_repeats", [0, 150_000], ids=["none hot", "one hot"])
def test_duplicate_impact_matches_reference_on_edge_cases(spark, n_repeats):
    rows = (
        edge_case_rows()
        + [(2, 9999, datetime(2023, 1, 1), 1, "A", 1, "é", date(2022, 1, 1), -2)]
        * n_repeats
    )
    metrics_by_month = defaultdict(list)
    for *sale, copies, deliveries, _, _ in compute_expected_lineage(rows):
        if None not in sale:
            *_, day, units = sale
            metrics_by_month[day.year, day.month].append(
                (copies, copies * units, 1, units, copies - deliveries, deliveries - 1)
            )
    expected = [
        (*month, *map(sum, zip(*metrics, strict=True)))
        for month, metrics in metrics_by_month.items()
    ]
    assert_same_rows(
        summarise_duplicate_impact(create_landing_df(spark, "sheet_rows", rows)),
        expected,
    )


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_partition_count_scales_with_input_and_size_stays_bounded(
    spark, tasks_per_core
):
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    non_hot_df, hot_df = split_hot_keys(
        spark.range(1000 * n_tasks), ["id"], block_rows=250, task_rows=1000
    )
    sizes = get_partition_sizes(non_hot_df)
    assert hot_df is None and len(sizes) == n_tasks and max(sizes) < 1200


@pytest.mark.parametrize(("key", "n_hot"), [("0", 2000), ("NULL", 2000), ("0", 6000)])
def test_split_isolates_all_rows_of_hot_key(spark, key, n_hot):
    df = spark.range(6000).selectExpr(f"IF(id < {n_hot}, {key}, id) AS key")
    non_hot_df, hot_df = split_hot_keys(df, ["key"], block_rows=100, task_rows=400)
    assert_same_rows(non_hot_df.union(hot_df), df)
    assert hot_df.filter(f"key <=> {key}").count() == n_hot
    assert max(get_partition_sizes(non_hot_df), default=0) < 500
