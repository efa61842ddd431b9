"""Tests for boosted trees and the quality and toxicity classifiers. The abusive sentences are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.boosting import TreeEnsemble, IsotonicCalibrator
from shelfcast.llm.examples import sample_labelled_documents
from shelfcast.llm.quality import QualityClassifier, compute_document_statistics
from shelfcast.llm.queries import quality_scores, toxicity_scores
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.toxicity import (
    Lexicon,
    ToxicityClassifier,
    compute_toxicity_features,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    hash_bucket,
    table,
    write_corpus,
)
from tests.support.rows import assert_same_rows

EMPTY_LEXICON = Lexicon(pa.array([], pa.string()), np.zeros(0))


def test_ensemble_learns_feature_interaction_and_matches_naive_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)).astype(float)
    ensemble = TreeEnsemble.fit(samples[:2000], labels[:2000])
    assert ((ensemble.margins(samples[2000:]) > 0) == labels[2000:]).mean() > 0.97

    def traverse_tree(sample, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + 1 + (sample[features[node]] > thresholds[node])
        return leaves[node - len(features)]

    trees = list(zip(ensemble.features, ensemble.thresholds, ensemble.leaves))
    expected = [
        ensemble.bias + sum(traverse_tree(sample, *tree) for tree in trees)
        for sample in samples[:20]
    ]
    assert ensemble.margins(samples[:20]) == pytest.approx(expected)


def test_isotonic_fit_matches_min_max_formula():
    labels = np.random.default_rng(1).random(40) < np.linspace(0, 1, 40)
    expected = [
        max(min(labels[i : j + 1].mean() for j in range(k, 40)) for i in range(k + 1))
        for k in range(40)
    ]
    assert IsotonicCalibrator.fit(np.arange(40.0), labels)(
        np.arange(40.0)
    ) == pytest.approx(expected)
    assert IsotonicCalibrator.fit(np.zeros(4), np.array([0, 1, 1, 1]))(
        np.array([-9.0, 9.0])
    ) == pytest.approx([0.75, 0.75])


def test_document_statistics_for_short_null_and_empty_texts():
    stats = compute_document_statistics(pa.array(["the the THE #1\n\nEnd.", None, ""]))
    assert all(values[1] == values[2] == 0 for values in stats.values())
    expected = {
        "words": 5,
        "lines": 2,
        "capitals": 4 / 15,
        "stuttered_words": 0.2,
        "finished_lines": 0.5,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)


def test_toxicity_features_detect_obfuscated_insults_and_scope_pronouns_per_document():
    features = compute_toxicity_features(
        EMPTY_LEXICON,
        pa.array(["YOU utter 1d10t!!", "m.o.r.o.n", "you are kind", None]),
    )
    assert features["insult_density"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["disguised_insults"] == pytest.approx([1 / 3, 1, 0, 0])
    assert features["closeness_to_second_person"] == pytest.approx([0.5, 0, 0, 0])
    assert (
        features["shouted_words"][0]
        == features["punctuation_runs"][0]
        == pytest.approx(1 / 3)
    )


def test_labelled_sample_is_bounded_and_deduplicated_by_id_and_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "c"), (None, "d"), (5, None)],
    )
    labels = table(
        spark, "labels", [(1, 0), (2, 0), (3, 0), (3, 1), (4, None), (None, 1), (5, 1)]
    )
    assert_same_rows(
        sample_labelled_documents(docs, labels, "quality", 99),
        [("a", 0), ("b", 1), ("", 1)],
    )
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


@pytest.mark.parametrize(
    ("report", "column", "fold", "accuracy"),
    [
        (quality_scores, "quality", (0, 5), 0.97),
        (toxicity_scores, "toxic", (1, 3), 0.95),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, sample_docs, report, column, fold, accuracy
):
    rows = (
        report(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == sample_docs.count()
    assert all(
        row.held_out == (hash_bucket(row.doc_id, fold[1]) == fold[0])
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.predicted == row[column]
        for row in rows
        if row.held_out and row[column] is not None
    ]
    assert np.mean(is_correct) >= accuracy


def test_unlisted_insults_are_learned_by_stem_without_label_leakage(spark, tmp_path):
    rng, doc_ids = Random(3), range(400)
    true_labels = {doc_id: int(doc_id % 5 == 0) for doc_id in doc_ids}
    texts = [
        random_text(doc_id, 30)
        + f" grumbl{random_text(rng.random(), 1)}" * true_labels[doc_id]
        for doc_id in doc_ids
    ]
    corrupted_labels = [
        (doc_id, 1, true_labels[doc_id] ^ (hash_bucket(doc_id, 3) == 1))
        for doc_id in doc_ids
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), labels=corrupted_labels
    )
    assert_same_rows(
        toxicity_scores(spark, corpus_dir).select("doc_id", "predicted"),
        true_labels.items(),
    )


@pytest.mark.parametrize(
    ("classifier", "column"),
    [(QualityClassifier, "quality"), (ToxicityClassifier, "toxicity")],
)
def test_edge_case_documents(spark, odd_docs, odd_results, classifier, column):
    labels = table(
        spark,
        "labels",
        [(row[0], i % 2, i % 3 or None) for i, row in enumerate(EDGE_CASE_DOCUMENTS)],
    )
    rows = odd_results(
        classifier.fit(odd_docs, labels).score(
            odd_docs.withColumn(column, F.lit("replaced"))
        )
    )
    score_by_text = {row.text: row[column] for row in rows}
    assert all(0 <= row[column] == score_by_text[row.text or ""] <= 1 for row in rows)


@pytest.mark.parametrize("report", [quality_scores, toxicity_scores])
def test_score_defaults_to_one_half_without_labels(
    spark, empty_corpus, tmp_path, report
):
    assert report(spark, empty_corpus).collect() == []
    assert report(
        spark, write_corpus(tmp_path, documents=[(1, "text")])
    ).first().score == pytest.approx(0.5)
