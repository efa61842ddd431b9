from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from shelfcast.llm.pieces import PieceModel
from shelfcast.llm.queries import piece_encodings
from shelfcast.llm.trie import DoubleArrayTrie

BYTE_TOKENS = [f"<0x{byte:02X}>" for byte in range(256)]


def make_encoder(scores):
    vocab = [*BYTE_TOKENS, *scores]
    model = PieceModel.of(vocab, [0] * 256 + list(scores.values()))

    def encode(texts):
        return [
            [vocab[token_id] for token_id in token_ids]
            for token_ids in model.encode_batch(pa.array(texts)).to_lists().tolist()
        ]

    return encode


def test_trie_finds_every_key_at_every_position():
    rng = Random(0)
    entries = {
        bytes(rng.choices([0, 1, 7, 255], k=rng.randint(1, 6))): value
        for value in range(300)
    }
    data = bytes(rng.choices([0, 1, 2, 7, 255], k=400))
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), np.arange(400, 0, -1)
    )
    actual = {
        (start, length, value)
        for length, *columns in matches
        for start, value in zip(*columns)
    }
    assert actual == {
        (start, len(key), value)
        for key, value in entries.items()
        for start in range(400)
        if data.startswith(key, start)
    }


def test_encoder_finds_highest_scoring_segmentation():
    rng = Random(1)
    vocab = [
        *"ab▁é",
        *("".join(rng.choices("ab▁é", k=rng.randint(2, 4))) for _ in range(14)),
    ]
    scores = {token: -rng.uniform(1, 6) for token in vocab}

    @cache
    def best_score(text):
        return (
            max(
                scores[token] + best_score(text[len(token) :])
                for token in scores
                if text.startswith(token)
            )
            if text
            else 0
        )

    texts = ["".join(rng.choices("ab é", k=rng.randint(1, 40))) for _ in range(300)]
    for text, tokens in zip(texts, make_encoder(scores)(texts)):
        assert "".join(tokens) == "▁" + text.replace(" ", "▁")
        assert sum(map(scores.get, tokens)) == pytest.approx(
            best_score("".join(tokens))
        )


def test_tie_breaking_byte_fallback_and_literal_space_marker():
    encode = make_encoder({"▁": -1, "a": -1, "aa": -2, "añ": -3})
    assert encode(["aaa", "ñ", "añ", "▁", ""]) == [
        ["▁", "a", "aa"],
        ["▁", "<0xC3>", "<0xB1>"],
        ["▁", "añ"],
        ["▁", "<0xE2>", "<0x96>", "<0x81>"],
        [],
    ]


def test_vocabulary_requires_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        PieceModel.of(["a"], [-1])


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.text(), min_size=1))
def test_encoding_is_lossless_for_any_text(pieces, texts):
    token_ids = pieces.encode_batch(pa.array(texts))
    decoded = [
        pieces.spellings.take(token_ids[row]).values.tobytes().decode()
        for row in range(len(texts))
    ]
    assert decoded == [text and f" {text}" for text in texts]


def test_edge_case_documents_round_trip(pieces, odd_docs, odd_results):
    rows = odd_results(pieces.decode(pieces.encode(odd_docs)))
    assert all(
        row.decoded == row.text and (row.token_ids is None) == (row.text is None)
        for row in rows
    )
    assert all(row.round_trip for row in odd_results(pieces.encode_checked(odd_docs)))


def test_decode_skips_special_and_invalid_ids_and_replaces_invalid_utf8(spark, pieces):
    [token_id] = pieces.encode_batch(pa.array(["the"]))[0].tolist()
    token_ids_df = spark.createDataFrame(
        [([1, token_id, None, -5, 10**6, int(pieces.byte_ids[0xC3]), 2],)],
        "token_ids array<int>",
    )
    assert pieces.decode(token_ids_df).first().decoded == "the�"


def test_sample_corpus_round_trips(
    spark, sample_dir, sample_docs, empty_corpus, pieces
):
    rows = (
        pieces.decode(piece_encodings(spark, sample_dir))
        .join(sample_docs, "doc_id")
        .drop("token_ids")
        .collect()
    )
    assert len(rows) == sample_docs.count() and all(
        row.round_trip and row.decoded == row.text for row in rows
    )
    assert sum(row.n_tokens for row in rows) < sum(row.n_chars for row in rows) / 2
    assert piece_encodings(spark, empty_corpus).collect() == []
