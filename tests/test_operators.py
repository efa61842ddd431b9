"""Test the generic operators against brute-force results. Low thresholds trigger the skew handling on small inputs."""

from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate, combinations
from math import ceil
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import joins
from shelfcast.operators.components import with_component
from shelfcast.operators.day_bitmaps import bitmap_difference, pack_days, unpack_days
from shelfcast.operators.joins import lookup_join, many_to_many_join, filter_by_values
from shelfcast.operators.keywords import match_keywords
from shelfcast.operators.kmeans import kmeans
from shelfcast.operators.ordering import RangePartitionedWindow
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.relational import top_k_rows, union_by_name
from shelfcast.operators.similarity import SimilarSets
from shelfcast.sources.landing import read_table
from tests.support.odd_tables import DESCRIPTIONS, odd_tables
from tests.support.rows import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_skewed_df(spark, n_rows=900):
    """Create a DataFrame whose ``key`` is 0 for a third of the rows and null for a few."""
    return spark.range(n_rows, numPartitions=3).selectExpr(
        "nullif(IF(id % 3 = 0, 0, id % 50), 49) AS key", "id"
    )


def max_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = create_skewed_df(spark)
    lookup_df = spark.range(0, 60, 2).selectExpr("id % 40 AS key", "id AS value")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how, block_rows=10),
        df.join(lookup_df, "key", how),
    )


def test_joins_spread_hot_key_across_partitions(spark):
    df = create_skewed_df(spark)
    lookup_df = spark.range(50).toDF("key")
    assert (
        max_partition_fraction(lookup_join(df, lookup_df, ["key"], block_rows=10))
        < 0.25
    )
    right_df = create_skewed_df(spark, 90).toDF("key", "other")
    joined_df = many_to_many_join(df, right_df, "key", block_rows=4)
    assert_same_rows(joined_df, df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize("excess", [0, 25])
def test_precomputed_counts_salt_hot_key_without_scanning_input(spark, excess):
    df = create_skewed_df(spark)
    lookup_df = spark.range(40).selectExpr("id AS key", "id AS value")
    counts_df = df.groupBy("key").agg((F.count("*") + excess).alias("n_rows"))
    joined_df = lookup_join(
        df, lookup_df, ["key"], "left", block_rows=10, counts=counts_df
    )
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max_partition_fraction(joined_df) < 0.25
    failing_df = df.filter(F.assert_true(F.col("id") < 0).isNull())
    assert (
        lookup_join(
            failing_df, lookup_df, ["key"], block_rows=10, counts=counts_df
        ).columns
        == joined_df.columns
    )


def test_salts_all_hot_keys_above_broadcast_limit(spark):
    left_df = spark.range(1200, numPartitions=3).selectExpr("id % 4 AS key", "id")
    right_df = left_df.filter("id < 12").toDF("key", "other")
    with patch.object(joins, "_BROADCAST_KEYS", 1):
        joined_df = many_to_many_join(left_df, right_df, "key", block_rows=2)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert all(count > 4 for _, count in collect_rows(partition_counts_df))


@pytest.mark.parametrize(
    ("values", "most_listed"), [([0, 7, 7, None], 2), ([0, 7, -3], 2), ([], 2)]
)
def test_filter_by_values_matches_semi_join(spark, values, most_listed):
    df = create_skewed_df(spark)
    values_df = spark.createDataFrame(zip(values), "key long")
    assert_same_rows(
        filter_by_values(df, values_df, most_listed),
        df.join(values_df, "key", "left_semi"),
    )


def test_day_bitmaps_compute_distinct_rows_and_set_difference(spark):
    rng = Random(8)
    days = [
        date.min,
        date.max,
        *(date(1969, 9, 1) + timedelta(offset) for offset in range(260)),
    ]
    new = [(day, "every day") for day in days] + [
        (rng.choice(days), rng.choice(["a", None])) for _ in range(300)
    ]
    old = rng.sample(new, 200) + [(date(2020, 1, 1), "only old")]
    tagged_rows = [(*row, True) for row in new] + [(*row, False) for row in old]
    df = spark.createDataFrame(tagged_rows, "day date, name string, is_new boolean")
    packed_df = pack_days(
        df, ["day", "name"], "day", new=F.col("is_new"), old=~F.col("is_new")
    )
    assert packed_df.count() < 30
    assert_same_rows(
        unpack_days(packed_df, "day", F.col("new")).select("day", "name"), set(new)
    )
    assert_same_rows(
        unpack_days(packed_df, "day", bitmap_difference("new", "old")).select(
            "day", "name"
        ),
        set(new) - set(old),
    )


def test_window_computes_running_total_lag_and_lead_across_partitions(spark):
    df = create_skewed_df(spark).dropna()
    window = RangePartitionedWindow.of(df, ["key"], "id")
    assert window.sliced.filter("key = 0").select("_slice").distinct().count() > 1
    expected, input_rows = [], collect_rows(df)
    for key in {key for key, _ in input_rows}:
        ids = [row_id for row_key, row_id in input_rows if row_key == key]
        expected += zip(
            ids, accumulate(ids), [None, *ids[:-1]], [*ids[1:], None], strict=True
        )
    result_df = window.with_running_total("total", F.col("id")).with_neighbours().rows
    assert_same_rows(
        result_df.selectExpr(
            "id", "total", "previous.id AS before", "next.id AS after"
        ),
        expected,
    )


def test_quantiles_are_exact(spark):
    rng = Random(2)
    probabilities = {"low": Fraction(1, 4), "high": Fraction(3, 4), "top": Fraction(1)}
    groups = {
        size: sorted(rng.randint(-size, size) for _ in range(size))
        for size in (1, 2, 3, 4, 5, 8, 999)
    }
    rows = [(key, value) for key, values in groups.items() for value in (None, *values)]
    result_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, value int"),
        ["key"],
        "value",
        **probabilities,
    )
    assert_same_rows(
        result_df,
        [
            (n, *(groups[n][ceil(p * n) - 1] for p in probabilities.values()))
            for n in groups
        ],
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = Random(4)
    nodes = rng.sample(range(-500, 5000), 900)
    edges = [
        *zip(nodes[:299], nodes[1:300], strict=True),
        *((nodes[300], leaf) for leaf in nodes[300:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)]
    nodes_df = spark.createDataFrame(zip(nodes), "id long")
    edges_df = spark.createDataFrame(edges * 2, "a long, b long")
    assert_same_rows(
        with_component(nodes_df, "id", edges_df, "component"),
        brute_force_components(nodes, edges).items(),
    )


@pytest.mark.parametrize(
    ("threshold", "options"),
    [(Fraction(4, 5), {}), (Fraction(3, 5), {"chunk_size": 8, "crowd": 3})],
)
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    spark, threshold, options
):
    rng, element_sets = Random(6), []
    for size in [*range(1, 21), 31, 32, 40, 64, 70, 300]:
        element_sets.append({0, *rng.sample(range(1, 40 + 2 * size), size - 1)})
        for _ in range(6):
            base = sorted(rng.choice(element_sets[-2:]))
            n_edits = rng.randint(0, 1 + size // 6)
            element_sets.append(
                {
                    *base[: len(base) - rng.randint(0, n_edits)],
                    *rng.sample(range(999), n_edits),
                }
                or {0}
            )
    sets = dict(
        zip(rng.sample(range(1000), len(element_sets)), element_sets, strict=True)
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert any(
        n_shared == threshold * (n_a + n_b - n_shared)
        for _, _, n_a, n_b, n_shared in expected
    )

    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    df = spark.createDataFrame(members + members[::3], "set_id long, element long")
    index = SimilarSets(df, "set_id", ["element"], threshold, **options)
    assert_same_rows(index.pairs(), expected)
    assert_same_rows(
        index.groups(),
        brute_force_components(sets, [pair[:2] for pair in expected]).items(),
    )


def test_similar_sets_handles_identical_sets_duplicate_rows_and_null_ids(spark):
    sets = {
        1: [1, 2, 3, 4],
        2: [1, 2, 3, 4, *[5] * 20],
        3: [4, 3, 2, 1, 1],
        4: [1, 5, *range(100, 120)],
        5: [7],
        6: [7, 7],
        7: [8, 9],
        None: [1, 2, 3, 4, 8, 9, 10],
    }
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    df = spark.createDataFrame(members, "set_id long, element long")
    index = SimilarSets(df, "set_id", ["element"], Fraction(4, 5))
    assert_same_rows(
        index.pairs(),
        [(1, 2, 4, 5, 4), (1, 3, 4, 4, 4), (2, 3, 5, 4, 4), (5, 6, 1, 1, 1)],
    )
    assert_same_rows(
        index.groups(),
        [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (7, 7), (None, None)],
    )


@pytest.mark.parametrize("inline_limit", [1, 1000])
def test_keyword_matches_do_not_depend_on_inline_limit(spark, odd_dir, inline_limit):
    texts_df = spark.createDataFrame(
        enumerate([*DESCRIPTIONS, None]), "id int, text string"
    )
    expected = {
        (brand, text_id)
        for brand, keyword in odd_tables()["brand_keywords"]
        for text_id, text in enumerate(DESCRIPTIONS)
        if brand is not None and keyword and keyword.lower() in text.lower()
    }
    keywords_df = read_table(spark, odd_dir, "brand_keywords")
    assert_same_rows(
        match_keywords(texts_df, "text", keywords_df, "marca", inline_limit), expected
    )


def test_kmeans_caps_cluster_count_at_number_of_distinct_points(spark):
    points_df = spark.createDataFrame(
        [([0.0, 1.0],), ([0.0, 1.0],), ([4.0, 1.0],)], "point array<double>"
    )
    assigned_df, centroids = kmeans(points_df, "point", 4)
    assert sorted(centroids) == [[0.0, 1.0], [4.0, 1.0]]
    assert all(
        centroids[cluster] == point and distance == 0
        for point, cluster, distance in collect_rows(assigned_df)
    )


def test_kmeans_raises_if_not_converged(spark):
    points_df = spark.range(4).selectExpr("array(double(id)) AS point")
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans(points_df, "point", 2, max_passes=1)


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    left_df = spark.sql("SELECT 1 AS a, 'x' AS b")
    right_df = spark.sql("SELECT 'y' AS b, true AS c")
    assert_same_rows(
        union_by_name([left_df, right_df, left_df]),
        [(1, "x", None), (None, "y", True), (1, "x", None)],
    )


def test_top_k_rows_preserves_column_order(spark):
    assert collect_rows(top_k_rows(create_skewed_df(spark), ["id"], 2)) == [
        (1, 0, 0),
        (2, 1, 1),
    ]
