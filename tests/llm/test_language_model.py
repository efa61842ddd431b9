import math
from collections import Counter
from dataclasses import replace
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_model
from shelfcast.llm.attention import CausalAttention
from shelfcast.llm.language_model import LanguageModel, with_subwords
from shelfcast.llm.queries import language_model_scores
from shelfcast.llm.steps import keep
from shelfcast.llm.word_unigrams import WordUnigramModel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_gradients,
    documents,
    hash_bucket,
    tokenize_on_whitespace,
)

ANIMALS = "cat dog bird fish horse mouse bear wolf".split()


@pytest.fixture
def network():
    unigram = 1 / np.arange(1, 41)
    rng = np.random.default_rng(0)
    initial_network = CausalAttention.initial(
        unigram / unigram.sum(), width=4, context=6
    )
    return replace(
        initial_network,
        weights={
            name: rng.normal(0, 0.5, weight.shape)
            for name, weight in initial_network.weights.items()
        },
    )


def make_repeated_animal_texts(rng, count):
    """Generate "X and X then" phrases, where predicting the second X needs more than one word of context."""
    return " ".join(
        f"{animal} and {animal} then" for animal in rng.choices(ANIMALS, k=count)
    )


@pytest.fixture(scope="module")
def encoded(spark, pieces):
    return lambda rows: with_subwords(documents(spark, rows), pieces)


@pytest.fixture(scope="module")
def echo_docs(encoded):
    return keep(
        encoded(
            [
                (doc_id, make_repeated_animal_texts(Random(doc_id), 400))
                for doc_id in range(1500)
            ]
        )
    )


@pytest.fixture(scope="module")
def echo_model(echo_docs, pieces):
    with patch.object(language_model, "_TOKENS_PER_REPLICA", 400_000):
        return LanguageModel.fit(echo_docs, pieces)


def fit_unigram_baseline(training_texts):
    counts = Counter(
        token
        for text in training_texts
        for token in [*tokenize_on_whitespace(text), None]
    )

    def score(text):
        token_counts = [
            counts[token] for token in [*tokenize_on_whitespace(text), None]
        ]
        log_prob = sum(
            math.log10((count + 0.5) / (n_tokens + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        return len(token_counts), sum(map(bool, token_counts)), pytest.approx(log_prob)

    n_tokens = counts.total()
    return n_tokens, score


def test_gradients_match_finite_differences(network):
    inputs, targets = np.random.default_rng(1).integers(0, 40, (2, 5, 6))

    def loss():
        return -network.log_probabilities(inputs, np.arange(30), targets.ravel()).mean()

    assert_gradients(network.weights, network.gradients(inputs, targets), loss)


def test_probabilities_sum_to_one_and_ignore_future_tokens(network):
    def predict_fourth_token(*window):
        return np.exp(
            network.log_probabilities(np.array([window]), np.full(40, 2), np.arange(40))
        )

    assert predict_fourth_token(1, 2, 3, 4, 5, 6).sum() == pytest.approx(1)
    assert predict_fourth_token(1, 2, 3, 9, 9, 9) == pytest.approx(
        predict_fourth_token(1, 2, 3, 4, 5, 6)
    )
    assert predict_fourth_token(9, 2, 3, 4, 5, 6) != pytest.approx(
        predict_fourth_token(1, 2, 3, 4, 5, 6)
    )


def test_averaged_replicas_learn_dependencies_beyond_bigrams(encoded, echo_model):
    rng = Random(-1)
    mismatched_text = " ".join(
        "{} and {} then".format(*rng.sample(ANIMALS, 2)) for _ in range(50)
    )
    scored_df = echo_model.score(
        encoded([(1, make_repeated_animal_texts(rng, 50)), (2, mismatched_text)])
    )
    repeated_score, mismatched_score = (
        row.lm_log10 for row in scored_df.orderBy("doc_id").collect()
    )
    # A bigram model can only predict each animal of a pair at chance (1/8).
    assert (
        mismatched_score
        < 50 * 2 * math.log10(1 / 8)
        < 50 * 1.5 * math.log10(1 / 8)
        < repeated_score
    )


def test_overlapping_windows_score_each_token_once(encoded, echo_model, pieces):
    def score_token_by_token(text):
        tokens = echo_model.tokens[
            [*pieces.encode_batch(pa.array([text]))[0], len(pieces)]
        ]
        inputs = np.array([0, *tokens, *[0] * 16])
        log_prob = 0
        for pos, token in enumerate(tokens):
            start = max(pos - 4, 0) // 12 * 12
            window = inputs[None, start : start + 16]
            log_prob += echo_model.network.log_probabilities(
                window, np.array([pos - start]), tokens[[pos]]
            )[0]
            log_prob += echo_model.log_shares[token]
        return len(tokens), pytest.approx(log_prob / math.log(10), rel=1e-4)

    words = (make_repeated_animal_texts(Random(0), 30) + " unseen").split()
    texts = [
        " ".join(words[len(words) - count :]) for count in (0, 1, *range(9, 26), 121)
    ]
    for row in echo_model.score(encoded(enumerate(texts))).collect():
        assert (row.n_subwords, row.lm_log10) == score_token_by_token(row.text)


def test_model_is_independent_of_partitioning(echo_docs, pieces):
    subset_df = echo_docs.filter("doc_id < 40")
    weights, repartitioned_weights = (
        LanguageModel.fit(docs, pieces, phases=1).network.weights
        for docs in (subset_df, subset_df.repartition(5))
    )
    assert all(
        np.allclose(weights[name], repartitioned_weights[name]) for name in weights
    )


def test_replica_training_is_independent_of_task_count(echo_docs, echo_model):
    train_df = echo_docs.filter("doc_id < 12").selectExpr(
        "subwords", "doc_id AS lot", "int(doc_id % 3) AS replica"
    )
    single_task_weights, multi_task_weights = (
        language_model._train_phase(
            echo_model.network,
            train_df,
            n_tasks,
            echo_model.tokens,
            rate=0.04,
            windows=50,
        ).weights
        for n_tasks in (1, 3)
    )
    assert all(
        np.allclose(single_task_weights[name], multi_task_weights[name])
        for name in multi_task_weights
    )
    assert not np.allclose(
        multi_task_weights["output"], echo_model.network.weights["output"]
    )


def test_report_fits_on_training_fold_only(spark, sample_dir, sample_docs):
    texts = {row.doc_id: row.text for row in sample_docs.collect()}
    n_tokens, score = fit_unigram_baseline(
        text for doc_id, text in texts.items() if hash_bucket(doc_id, 5) != 1
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in rows} == set(texts)
    for row in rows:
        assert (row.train_tokens, row.n_tokens, row.n_known, row.base_score) == (
            n_tokens,
            *score(texts[row.doc_id]),
        )
    held_out = [row for row in rows if row.held_out]
    assert (
        -2
        < sum(row.score for row in held_out) / sum(row.n_subwords for row in held_out)
        < 0
    )


@pytest.mark.parametrize("most_frequent_words", [1, 20_000])
def test_edge_case_unigram_scores_are_independent_of_frequent_word_limit(
    odd_docs, odd_results, most_frequent_words
):
    _, score = fit_unigram_baseline(
        text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id != 21
    )
    unigram_model = WordUnigramModel.fit(odd_docs.filter("doc_id IS DISTINCT FROM 21"))
    for row in odd_results(unigram_model.score(odd_docs, most_frequent_words)):
        assert (row.n_tokens, row.n_known, row.unigram_log10) == score(row.text)


def test_attention_model_scores_edge_case_documents(odd_docs, odd_results, pieces):
    encoded_df = keep(with_subwords(odd_docs, pieces))
    rows = odd_results(
        LanguageModel.fit(encoded_df, pieces, phases=2).score(encoded_df)
    )
    score_by_words = {
        tuple(tokenize_on_whitespace(row.text)): row.lm_log10 for row in rows
    }
    assert all(
        row.lm_log10
        == pytest.approx(
            score_by_words[tuple(tokenize_on_whitespace(row.text))], rel=1e-5
        )
        for row in rows
    )
    assert all(-math.inf < score < 0 for score in score_by_words.values())


def test_untrained_model_predicts_uniform_distribution(
    spark, empty_corpus, encoded, pieces
):
    assert language_model_scores(spark, empty_corpus).collect() == []
    row = (
        LanguageModel.fit(encoded([]), pieces, phases=1)
        .score(encoded([(1, "the cat")]))
        .first()
    )
    assert row.lm_log10 == pytest.approx(
        -row.n_subwords * math.log10(len(pieces) + 1), rel=1e-5
    )
