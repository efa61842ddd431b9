import re
from random import Random
from unittest.mock import patch

import duckdb
import pytest

from shelfcast.llm.decontamination import decontaminate, with_contamination
from shelfcast.llm.definitions import BENCHMARK_CONTAMINATION_SQL
from shelfcast.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lowercase_ascii,
    random_text,
    table,
)
from tests.support.rows import assert_same_rows


def brute_force_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def get_contamination_fields(row):
    return row.n_words, row.n_hit, row.item_ids, row.contaminated


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_contamination_matches_brute_force_across_ngram_sizes(
    spark, as_if_large, broadcast_keys
):
    rng = Random(7)

    def sample_words(count):
        return rng.choices(["a", "B", "é", "É", "7"], k=count)

    passages = [
        sample_words(length) for length in (2, 3, 4, 5, 6, 12, 13, 14, 30, 30)
    ] + [["single"]]
    items = [
        *enumerate(map(" ".join, passages)),
        (10, "-".join(passages[8])),
        (None, " ".join(sample_words(3))),
    ]
    items += [(20, None), (21, "?!")]
    texts = [
        rng.choice([" ", ", ", "_", "\n"]).join(
            sample_words(rng.choice([0, 2, 90]))
            + rng.choice(passages)[rng.randint(0, 1) :][:20]
            + sample_words(i % 3)
        )
        for i in range(150)
    ]
    with patch("shelfcast.llm.rows._BROADCAST_KEYS", broadcast_keys):
        rows = with_contamination(
            documents(spark, enumerate(texts)), table(spark, "benchmark", items)
        ).collect()
    assert {row.doc_id: get_contamination_fields(row) for row in rows} == {
        i: brute_force_contamination(text, items) for i, text in enumerate(texts)
    }


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = documents(
        spark,
        [
            (n_words, f"{random_text(0, 13)} {random_text(1, n_words - 13)}")
            for n_words in (260, 261)
        ],
    )
    assert_same_rows(
        decontaminate(
            docs, table(spark, "benchmark", [(1, random_text(0, 40))])
        ).select("doc_id"),
        [(261,)],
    )


def test_edge_case_documents(spark, odd_docs, odd_results):
    items = [(seed, random_text(seed, 20)) for seed in (1, 2, 3, 4, 6)] + [
        (7, "été"),
        (8, "k"),
        (9, "İ ß"),
    ]
    benchmark = table(spark, "benchmark", items)
    for row in odd_results(with_contamination(odd_docs, benchmark)):
        assert get_contamination_fields(row) == brute_force_contamination(
            row.text, items
        )
    clean_df = decontaminate(odd_docs, benchmark)
    assert clean_df.columns == odd_docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [
            row
            for row in EDGE_CASE_DOCUMENTS
            if not brute_force_contamination(row[1], items)[3]
        ],
    )


def test_empty_benchmark_flags_no_contamination(spark, empty_corpus):
    annotated_df = with_contamination(
        documents(spark, [(1, "a b")]), table(spark, "benchmark", [])
    )
    assert get_contamination_fields(annotated_df.first()) == (2, 0, [], False)
    assert benchmark_contamination(spark, empty_corpus).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, sample_dir), expected)
