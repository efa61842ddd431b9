"""Test the validity intervals that record when each sale was present in the source folder."""

import random
from datetime import date, datetime
from itertools import groupby

import pytest

from shelfcast.operators.periods import merge_periods
from shelfcast.plans.sales.history import build_sale_intervals
from tests.support.landing import create_landing_df
from tests.support.rows import assert_same_rows


def day(day_of_month):
    return datetime(2020, 1, day_of_month)


def make_sale(units):
    return 1, "Alfa", 2, "Creme", date(2019, 5, 1), units


def test_sale_intervals_span_corrections_and_copies_and_restart_on_reinsertion(spark):
    events = [
        (1, "a", "put", 1, day(1)),
        (2, "a", "put", 2, day(3)),
        (2, "a", "put", 2, day(3)),
        (3, "b", "put", 2, day(4)),
        (4, "a", "delete", None, day(5)),
        (5, "b", "put", None, day(6)),
        (6, "a", "put", 3, day(8)),
        (7, "a", "put", 1, day(8)),
    ]
    units_by_delivery = {1: [10, 11, 11], 2: [10, 12, None], 3: [13], 4: [14]}
    rows = [
        (delivery, n, day(30), *make_sale(units))
        for delivery in units_by_delivery
        for n, units in enumerate(units_by_delivery[delivery])
    ]
    assert_same_rows(
        build_sale_intervals(
            create_landing_df(spark, "folder_events", events),
            create_landing_df(spark, "sheet_rows", rows),
        ),
        [
            (*make_sale(10), 1, day(1), day(6)),
            (*make_sale(10), 2, day(8), None),
            (*make_sale(11), 1, day(1), day(3)),
            (*make_sale(11), 2, day(8), None),
            (*make_sale(12), 1, day(3), day(6)),
        ],
    )


def test_merges_hot_key_periods_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    starts = [(key, rng.randrange(3_000)) for key in [5] * 1_500 + list(range(10)) * 20]
    periods = [(key, start, start + rng.randrange(6)) for key, start in starts] + [
        (5, 500, 1_900)
    ]
    expected = []
    for key in range(10):
        covered_ticks = sorted(
            {
                tick
                for period_key, start, stop in periods
                if period_key == key
                for tick in range(start, stop)
            }
        )
        runs = [
            [tick for _, tick in run]
            for _, run in groupby(
                enumerate(covered_ticks), lambda pair: pair[1] - pair[0]
            )
        ]
        expected += [
            (key, period_no, run[0], run[-1] + 1)
            for period_no, run in enumerate(runs, start=1)
        ]
    df = spark.createDataFrame(periods, "key int, valid_from int, valid_to int")
    assert_same_rows(merge_periods(df, ["key"], block_rows=100), expected)


@pytest.mark.parametrize("block_rows", [1, 100])
def test_open_ended_period_merges_with_all_later_periods(spark, block_rows):
    periods = [(0, 0), (1, 2), (1, 3), (3, 4), (5, None), (5, 6), (8, 9)]
    df = spark.createDataFrame(
        [("a", *period) for period in periods],
        "key string, valid_from int, valid_to int",
    )
    assert_same_rows(
        merge_periods(df, ["key"], block_rows), [("a", 1, 1, 4), ("a", 2, 5, None)]
    )
