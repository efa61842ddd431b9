import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.gru import PAD, ByteGru
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.queries import document_languages
from tests.llm.corpus import assert_gradients, documents, random_text, table

GREEK = "αβγδεζηθικλμ"


@pytest.fixture
def network():
    weights = ByteGru.initial(3, 4, np.random.default_rng(0)).weights
    return ByteGru({name: weight.astype(float) for name, weight in weights.items()})


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit an identifier on imbalanced Latin and Greek texts, with Greek as the minority class."""
    rows = [(i, random_text(i, 20), "latin") for i in range(600)] + [
        (i, random_text(i, 20, GREEK), "greek") for i in range(5)
    ]
    rows += [(7, None, "none"), (8, "123", "digits"), (9, "unlabelled", None)]
    return LanguageIdentifier.fit(
        table(spark, "documents", rows), max_examples=100, steps=40
    )


def test_backpropagation_through_time_matches_finite_differences(network):
    symbols = np.random.default_rng(1).integers(0, 6, (7, 4))
    labels = np.array([0, 2, 1, 2])
    symbols[4:, 1] = PAD

    def loss():
        return -np.log(
            network.probabilities(symbols)[labels, :, np.arange(4)].T[symbols != PAD]
        ).mean()

    assert_gradients(network.weights, network.gradients(symbols, labels), loss)


def test_gru_is_bidirectional_and_ignores_padding(network):
    probs = network.probabilities(
        np.array([[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]).T
    )
    assert probs[:, :3, 0] == pytest.approx(
        network.probabilities(np.array([[1, 2, 3]]).T)[:, :, 0]
    )
    assert len({round(prob, 9) for prob in probs[0, 1]}) == 3


def test_held_out_accuracy(spark, sample_dir, sample_docs):
    rows = document_languages(spark, sample_dir).join(sample_docs, "doc_id").collect()
    assert len(rows) == sample_docs.count()
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_probabilities_are_pooled_over_the_whole_text(spark, identifier):
    docs = documents(
        spark,
        [
            (1, random_text(1, 20_000) + random_text(2, 30_000, GREEK)),
            (2, random_text(3, 9)),
            (3, "42"),
        ],
    )
    row = identifier.identify(docs).filter("doc_id = 1").first()
    assert row.lang_pred == "greek"
    assert row.lang_probabilities == pytest.approx(
        {"greek": 0.735, "latin": 0.265}, abs=0.02
    )
    assert [
        row.doc_id for row in identifier.keep_identified(docs, min_score=0.9).collect()
    ] == [2]


def test_edge_case_documents(odd_docs, odd_results):
    identifier = LanguageIdentifier.fit(
        odd_docs.withColumn("lang", F.lit("only")), steps=2
    )
    for row in odd_results(identifier.identify(odd_docs)):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.lang_score) == (
            ("only", pytest.approx(1)) if has_letter else ("und", 0)
        )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, empty_corpus
):
    assert document_languages(spark, empty_corpus).collect() == []
    unlabelled_df = table(spark, "documents", [(1, "words"), (2, "42")])
    untrained_model = LanguageIdentifier.fit(unlabelled_df)
    assert {
        row.lang_pred for row in untrained_model.identify(unlabelled_df).collect()
    } == {"und"}
    assert [
        row.doc_id for row in untrained_model.keep_identified(unlabelled_df).collect()
    ] == [1]
