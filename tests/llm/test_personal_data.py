"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from shelfcast.llm.crf import CONTEXT_RADIUS, ChainCrf, PackedSequences
from shelfcast.llm.personal_data import PersonalDataTagger
from shelfcast.llm.personal_examples import generate_synthetic_examples
from shelfcast.llm.personal_patterns import pattern_spans
from shelfcast.llm.queries import personal_data_spans
from shelfcast.llm.ragged import RaggedArray
from tests.llm.corpus import assert_gradients, documents, write_corpus

LINES = [[0, 1, 2], [], [2], [1, 1, 0, 2, 1], [0, 2]]
FEATURES = np.array([[1, 4], [2, 4], [3, 5]])


@pytest.fixture
def crf():
    rng = np.random.default_rng(0)
    token_weights = rng.normal(0, 0.4, (2 * CONTEXT_RADIUS + 1, 6, 3))
    return ChainCrf({"tokens": token_weights, "transitions": rng.normal(0, 2, (3, 3))})


@pytest.fixture
def sequences():
    return PackedSequences(
        RaggedArray.from_lengths(
            np.array(sum(LINES, [])), [len(line) for line in LINES]
        ),
        FEATURES,
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(generate_synthetic_examples(spark))


def score_tag_sequences(crf, line):
    padded = (
        [[0, 0]] * CONTEXT_RADIUS + FEATURES[line].tolist() + [[0, 0]] * CONTEXT_RADIUS
    )
    token_weights = crf.weights["tokens"]
    transitions = crf.weights["transitions"]
    return {
        tags: sum(transitions[pair] for pair in pairwise(tags))
        + sum(
            token_weights[offset, padded[pos + offset], tag].sum()
            for pos, tag in enumerate(tags)
            for offset in range(len(token_weights))
        )
        for tags in product(range(3), repeat=len(line))
    }


def plain_pattern_spans(text):
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] if i % 2 else digit
                for i, digit in enumerate(digits)
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(reversed_digits(value)) <= 19
            and is_luhn_valid(reversed_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_viterbi_finds_highest_scoring_path(crf, sequences):
    expected = [
        tag
        for line in LINES
        for tag in max(
            score_tag_sequences(crf, line).items(), key=lambda path: path[1]
        )[0]
    ]
    assert crf.decode(sequences).tolist() == expected


def test_forward_backward_matches_finite_differences(crf, sequences):
    tags = [
        tuple((token + pos) % 3 for pos, token in enumerate(line)) for line in LINES
    ]

    def loss():
        scores = [score_tag_sequences(crf, line) for line in LINES]
        return (
            sum(
                np.logaddexp.reduce(list(path_scores.values())) - path_scores[true_tags]
                for path_scores, true_tags in zip(scores, tags)
            )
            / 11
        )

    assert_gradients(
        crf.weights, crf.gradients(sequences, np.array(sum(tags, ()))), loss
    )


def test_pattern_spans_match_reference_implementation():
    rng = Random(2)
    parts = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "1.",
        "0255.",
        "256",
        "4242",
        "42424242",
        " ",
        "-",
        "+1",
        "é",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(4000)]
    expected = list(map(plain_pattern_spans, texts))
    assert list(map(pattern_spans, texts)) == expected
    assert len({span[0] for spans in expected for span in spans}) == 4


def test_patterns_avoid_excessive_backtracking_on_repeated_characters():
    text = "a" * 300_000 + " @ " + "1" * 300_000 + " " + "0" * 9_000 + ".1.1.1"
    assert pattern_spans(text) == [("ip", 600_004, 609_010)]


def test_held_out_precision_and_recall(spark, tagger):
    held_out_df = generate_synthetic_examples(spark, 2_000).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = tagger.find(held_out_df).collect()
    predicted = {(row.text, *span[:3]) for row in rows for span in row.personal_spans}
    expected = {(row.text, *span) for row in rows for span in row.spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected)) > 300


def test_redaction(spark, tagger):
    expected_by_text = {
        "😀 ask Dr. Quill Marwen on 555-010-4477 about version 2.4": "😀 ask Dr. [NAME] on [PHONE] about version 2.4",
        "use password=9f3a77c01be24d5586aa\nfrom 10.1.2.3@mail.test now": "use password=[SECRET]\nfrom [EMAIL] now",
        "Nothing here but 12 apples in 2019.": "Nothing here but 12 apples in 2019.",
        None: None,
    }
    redacted_df = tagger.redact(documents(spark, enumerate(expected_by_text))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_text.values()
    )


def test_plain_prose_has_low_false_positive_rate(tagger, sample_docs):
    rows = tagger.find(sample_docs).collect()
    assert all(
        [s[:3] for s in row.personal_spans if s.by_pattern]
        == plain_pattern_spans(row.text)
        for row in rows
    )
    assert (
        np.mean(
            [bool(row.personal_spans) for row in rows if not re.search(r"\d", row.text)]
        )
        < 0.005
    )


def test_report_hashes_pattern_spans_and_lists_all_spans(spark, tmp_path):
    text = "é 4242424242424242 or 4242424242424241 to a@b.test"
    report = personal_data_spans(
        spark, write_corpus(tmp_path, documents=[(1, text), (2, None)])
    )
    assert sorted(report.collect()) == [
        (
            1,
            1,
            0,
            1,
            0,
            sha256(b"email:42:50,card:2:18").hexdigest(),
            "email:42:50,card:2:18,card:22:38",
        ),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_edge_case_documents_and_empty_training_set(
    spark, tagger, odd_docs, odd_results
):
    assert all(
        row.personal_spans == []
        for row in odd_results(tagger.find(odd_docs))
        if not row.text
    )
    untrained_tagger = PersonalDataTagger.fit(
        generate_synthetic_examples(spark).limit(0)
    )
    assert untrained_tagger.find(
        documents(spark, [(1, "a@b.test 555-010-4477")])
    ).first()[2] == [("email", 0, 8, True)]
    assert untrained_tagger.find(documents(spark, [])).collect() == []
