"""Test the physical plan properties that jobs rely on to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import discover_jobs
from shelfcast.operators import sizing
from shelfcast.operators.joins import lookup_join, filter_by_values
from shelfcast.plans.sales.incremental import (
    MonthlySalesTable,
    AppendOnlySalesTable,
    find_new_sales,
)
from shelfcast.sinks.scratch import materialize
from shelfcast.sources.landing import read_table

JOBS = discover_jobs()


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names in data flow order."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def large(spark, sample_dir, as_if_large):
    """Yield a function that builds a job as if the landing area were large."""
    with patch.object(sizing, "_estimated_bytes", return_value=2**46):
        yield lambda name: JOBS[name](spark, sample_dir)


@pytest.fixture
def written_plans(spark):
    """Capture the plan of every DataFrame written during the test, including intermediate results."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget
    with patch.object(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or get_writer(df)),
    ):
        yield plans


@pytest.fixture
def fetched_plans(spark):
    """Capture the plan of every DataFrame collected with ``toArrow`` during the test, such as a join's hot keys."""
    df_class, plans = type(spark.range(0)), []
    to_arrow = df_class.toArrow
    with patch.object(
        df_class, "toArrow", lambda df: plans.append(get_query_plan(df)) or to_arrow(df)
    ):
        yield plans


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("workbook_rows", 0),
        ("shows_flatten", 0),
        ("response_status", 0),
        ("response_item_rejects", 0),
        ("episode_mentions", 0),
        ("staged_file_rejects", 0),
        ("merged_sales", 1),
        ("brand_mentions", 1),
        ("workbook_audit", 1),
        ("unmatched_deliveries", 1),
    ],
)
def test_shuffle_count_and_python_operators_only_in_workbook_jobs(
    large, name, shuffles
):
    operators = get_plan_operators(large(name))
    assert operators.count("Exchange") == shuffles
    assert [op for op in operators if re.search("Python|Pandas|Arrow", op)] == [
        "MapInArrow"
    ] * ("workbook" in name)


@pytest.mark.parametrize(
    ("name", "step"),
    [("merged_sales", "HashAggregate"), ("brand_mentions", "WindowGroupLimit")],
)
def test_deduplicates_before_shuffle(large, name, step):
    operators = get_plan_operators(large(name))
    assert operators[operators.index("Exchange") - 1] == step


def test_response_body_is_parsed_once(large):
    assert get_query_plan(large("episodes_flatten")).count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("merged_sales", "IsNotNull(qtd_venda)", "received_at"),
        ("workbook_rows", "StringEndsWith(path,.xlsx)", "modified_at"),
        ("approx_heavy_brand_lines", "IsNotNull(marca)", "data_venda"),
    ],
)
def test_predicate_pushdown_and_column_pruning(large, name, pushed, unread):
    plan = get_query_plan(large(name))
    assert pushed in plan and unread not in plan


def test_short_value_list_is_pushed_down(spark, sample_dir):
    df = filter_by_values(
        read_table(spark, sample_dir, "sheet_rows"), spark.range(50).toDF("delivery_id")
    )
    assert "PushedFilters: [In(delivery_id" in get_query_plan(df)


def test_lookup_is_broadcast_only_if_known_to_be_small(spark):
    df = spark.range(10)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert "BroadcastHashJoin" not in get_plan_operators(
        lookup_join(df, unknown_size_df, ["id"], "left")
    )
    assert "BroadcastHashJoin" in get_plan_operators(
        lookup_join(df, materialize(unknown_size_df), ["id"], "left")
    )


def test_hot_key_shuffles_always_include_salt(spark, as_if_large):
    df = spark.range(100).selectExpr("id % 2 AS key")
    lookup_df = spark.range(2).toDF("key")
    shuffles = re.findall(
        r"hashpartitioning\(.*",
        get_query_plan(lookup_join(df, lookup_df, ["key"], block_rows=10)),
    )
    assert shuffles and all("_block" in keys for keys in shuffles)


def test_staged_files_are_scanned_once(large):
    assert get_plan_operators(large("staged_file_rejects")).count("Scan") == 1


@pytest.mark.parametrize("name", ["shows_refresh", "episodes_refresh"])
def test_refresh_reads_response_bodies_once_without_shuffling_them(
    large, written_plans, name
):
    large(name)
    [parse_plan] = [plan for plan in written_plans if "body#" in plan]
    assert "Exchange" not in parse_plan and len(written_plans) > 3


def test_similarity_index_scans_sales_once(large, written_plans):
    large("overlapping_deliveries")
    assert "".join(written_plans).count("sheet_rows.parquet") == 1


def test_similarity_index_does_not_rescan_sales_to_find_hot_keys(
    large, written_plans, fetched_plans
):
    large("overlapping_deliveries")
    written = "".join(written_plans)
    fetched = "".join(fetched_plans)
    locations = set(
        re.findall(
            r"(Location: .*)\n(?:Pushed.*\n)?ReadSchema: struct<set_id:bigint,key_high:bigint",
            written,
        )
    )
    assert [
        (written.count(location), fetched.count(location)) for location in locations
    ] == [(3, 0), (3, 0)]


def test_lineage_uses_one_shuffle_and_sort_for_unskewed_sales(large):
    operators = get_plan_operators(large("sales_distinct_lineage"))
    assert [op for op in operators if re.search("Exchange|Sort|Aggregate", op)] == [
        "Exchange",
        "Sort",
    ]


def test_dedup_impact_groups_only_by_month(large):
    impact_df = large("dedup_impact_by_month")
    operators = [
        op
        for op in get_plan_operators(impact_df)
        if re.search("Exchange|Sort|Aggregate", op)
    ]
    assert operators == [
        "Exchange",
        "Sort",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert "received_at" not in get_query_plan(impact_df)


def test_sales_history_shuffles_and_sorts_once(spark, sample_dir, written_plans):
    JOBS["sales_history"](spark, sample_dir)
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort)\b", written_plans[-1], re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]


def test_find_new_sales_prunes_partitions_to_batch_months(spark, database, odd_dir):
    df = read_table(spark, odd_dir, "sheet_rows").dropna()
    append_only = AppendOnlySalesTable(database)
    monthly = MonthlySalesTable(database)
    append_only.merge(df, 1)
    monthly.backfill(df)
    batch_df = df.limit(3).withColumn("data_venda", F.expr("DATE'2020-03-09'"))
    for table in (append_only.table, monthly.table):
        assert re.search(
            r"PartitionFilters: .*ano.*mes.*202003",
            get_query_plan(find_new_sales(batch_df, table)),
        )
