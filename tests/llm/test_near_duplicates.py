"""Test MinHash and spot signatures against an all-pairs comparison. Tiny blocks make small clusters span many blocks."""

from random import Random
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import linking
from shelfcast.llm.definitions import NEAR_DUPLICATE_CLASSES_SQL
from shelfcast.llm.minhash import BottomKMinHash
from shelfcast.llm.queries import near_duplicate_classes
from shelfcast.llm.spot_signatures import SpotSignatures
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_words,
    random_text,
    brute_force_clusters,
    tokenize_on_whitespace,
)
from tests.support.rows import assert_same_rows

ANCHORS = ("the", "of")


def shingles(text):
    words = tokenize_on_whitespace(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def spot_signatures(text, chain_length=2, spot_distance=2):
    words = text.split()
    anchor_all_words = sum(word in ANCHORS for word in words) < 3
    suffixes = [
        [next_word for next_word in words[pos + 1 :] if next_word not in ANCHORS]
        for pos in range(len(words))
    ]
    chains = [
        suffix[spot_distance - 1 :: spot_distance][:chain_length] for suffix in suffixes
    ]
    return {
        (word, *chain)
        for word, chain in zip(words, chains)
        if anchor_all_words or word in ANCHORS
    }


def make_near_duplicate_texts():
    """Generate edit chains near the similarity threshold, texts sharing a long passage, and very short texts."""
    rng, texts = Random(5), []
    for length in (3, 8, 12, 30, 60, 150, 400, 900):
        texts.append(
            [rng.choice([word, word, *ANCHORS]) for word in random_words(rng, length)]
        )
        for generation in range(1, 12):
            words = list(rng.choice(texts[-generation:]))
            for _ in range(rng.randint(0, 1 + length // 25)):
                words[rng.randrange(length)] = random_words(rng, 1)[0]
            texts.append(words + random_words(rng, rng.randint(0, 1)))
    passage = random_words(rng, 60)
    texts += [passage + random_words(rng, rng.randint(5, 40)) for _ in range(30)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("measure", "plain_set"),
    [
        (BottomKMinHash(), shingles),
        (
            SpotSignatures(
                anchors=ANCHORS, chain_length=2, spot_distance=2, min_anchors=3
            ),
            spot_signatures,
        ),
    ],
)
def test_clusters_match_brute_force_across_blocks(
    spark, as_if_large, measure, plain_set
):
    feature_sets = {
        doc_id: plain_set(text) for doc_id, text in make_near_duplicate_texts().items()
    }
    expected = [
        (doc_id, len(feature_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_clusters(feature_sets).items()
    ]
    assert 20 < sum(row[3] for row in expected) < 100
    with patch.object(linking, "_BLOCK_BYTES", linking._MIN_DOCUMENT_BYTES):
        assert_same_rows(
            measure.classes(documents(spark, make_near_duplicate_texts().items())),
            expected,
        )


def test_large_cluster_compares_each_block_only_with_itself_and_first_block(spark):
    docs = documents(
        spark, [(doc_id, f"{random_text(0, 100)} {doc_id}") for doc_id in range(3000)]
    )
    block_pair_counts = []
    original_compare = BottomKMinHash._compare

    def compare_spy(self, members, pairs):
        block_pair_counts.append(pairs.count())
        return original_compare(self, members, pairs)

    minhash = type("Counting", (BottomKMinHash,), {"_compare": compare_spy})()
    assert_same_rows(minhash.classes(docs).groupBy("component_id").count(), [(0, 3000)])
    assert block_pair_counts == [12 + 11]


def test_minhash_estimate_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    minhash = BottomKMinHash()
    for seed in range(20):
        words = random_text(seed, 4004).split()
        shingle_sets = minhash.sets(
            pa.array(
                map(" ".join, [words, words[:3004], words[:2000] + words[:1999:-1]])
            )
        )
        assert minhash.promising(shingle_sets, 0, np.array([1, 2])).tolist() == [1]
        for values, min_overlap in (
            minhash.screened(shingle_sets),
            minhash.indexed(shingle_sets),
        ):
            assert len(set(values[0]) & set(values[1])) >= min_overlap[:2].max() > 0


def test_report_matches_reference_sql(spark, sample_dir, empty_corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir),
        connection.sql(NEAR_DUPLICATE_CLASSES_SQL).fetchall(),
    )
    assert near_duplicate_classes(spark, empty_corpus).collect() == []


def test_edge_case_documents(odd_docs):
    duplicate_of = {10: 9, 11: 9}
    expected = [
        (
            doc_id,
            len(shingles(text)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(BottomKMinHash().classes(odd_docs), expected)
    deduplicated_df = BottomKMinHash().deduplicate(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        {row for row in EDGE_CASE_DOCUMENTS if row[0] not in duplicate_of},
    )


def test_fingerprint_ignores_case_punctuation_and_navigation_menus(spark):
    article = " ".join(f"the {random_text(seed, 4)}." for seed in range(20))
    pairs = [
        (
            article,
            f"Home | Shop | Contact\n{article.upper().replace('.', '!')}",
            1.0,
            True,
        ),
        (article, article + " of other words entirely", 20 / 21, True),
        (article, article[: article.index(random_text(10, 4)) - 4], 0.5, False),
        ("no anchors here", "none there either", 0.0, False),
        (None, "...", 1.0, True),
        (None, article, 0.0, False),
    ]
    spot_sigs = SpotSignatures()
    left = F.col("one")
    right = F.col("other")
    fingerprints_df = spot_sigs.fingerprint(
        spark.createDataFrame(pairs, ["a", "b"]), one="a", other="b"
    )
    assert_same_rows(
        fingerprints_df.select(
            "a", "b", spot_sigs.likeness(left, right), spot_sigs.match(left, right)
        ),
        pairs,
    )


def test_equivalent_edge_case_texts_have_equal_fingerprints(odd_docs, odd_results):
    rows = odd_results(SpotSignatures().fingerprint(odd_docs))
    fingerprint_by_text = {
        (row.text or "").lower().strip(): row.fingerprint for row in rows
    }
    assert all(
        row.fingerprint == fingerprint_by_text[(row.text or "").lower().strip()]
        for row in rows
    )
    assert len(set(map(tuple, fingerprint_by_text.values()))) == len(
        fingerprint_by_text
    )
    assert SpotSignatures().fingerprint(odd_docs.limit(0)).collect() == []
