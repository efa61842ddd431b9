"""Classify text quality using gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.boosting import TreeEnsemble, sigmoid
from shelfcast.llm.examples import (
    collect_feature_matrix,
    sample_labelled_documents,
    with_features,
)
from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import (
    STOP_WORDS,
    TokenizedTexts,
    to_numpy_mask,
    sliced_udf,
    text_column,
)
from shelfcast.operators.sizing import spread

_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return (items.lengths - items.to_sets().lengths) / np.maximum(items.lengths, 1)


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return length, character class, layout and repetition statistics by name. All are zero for null or empty text."""
    words = TokenizedTexts.split(texts)
    lines = TokenizedTexts.split(texts, "\n")
    vocab_bytes = RaggedArray.from_bytes(words.vocabulary)
    word_lengths, line_lengths = (
        unit.each(pc.utf8_length(unit.vocabulary).to_numpy()) for unit in (words, lines)
    )
    char_counts = np.maximum(word_lengths.sums(), 1)
    word_ids = words.codes.values.astype(np.int64)
    bigrams = words.codes.like(np.roll(word_ids, 1) << 32 | word_ids).keep(
        words.codes.positions > 0
    )
    return {
        "words": words.codes.lengths,
        "lines": lines.codes.lengths,
        "mean_word_length": word_lengths.means(),
        "longest_word": word_lengths.reduce(np.maximum),
        "mean_line_length": line_lengths.means(),
        **{
            name: words.each(
                vocab_bytes.like(np.isin(vocab_bytes.values, list(chars))).sums()
            ).sums()
            / char_counts
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "short_words": word_lengths.like(word_lengths.values <= 3).means(),
        "common_words": words.among(STOP_WORDS).means(),
        "words_with_letters": words.matching(r"\pL").means(),
        "shouted_words": words.each(
            to_numpy_mask(pc.utf8_is_upper(words.vocabulary))
        ).means(),
        "short_lines": line_lengths.like(line_lengths.values < 30).means(),
        "finished_lines": lines.matching(r"""[.!?。]["'”)\s]*$""").means(),
        "stuttered_words": words.codes.like(words.codes.repeats()).means(),
        "repeated_words": _duplicate_ratio(words.codes),
        "repeated_word_pairs": _duplicate_ratio(bigrams),
        "repeated_lines": _duplicate_ratio(lines.codes),
    }


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document is labelled high quality, using only its text."""

    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 20_000,
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` documents labelled 0 or 1 in the ``label_col`` column of ``labels``.

        With no labelled documents, every text scores 0.5.
        """
        sample = with_features(
            sample_labelled_documents(docs, labels, label_col, max_examples),
            _extract_features,
        )
        matrix = collect_feature_matrix(
            sample, _extract_features(pa.array([""])).shape[1]
        )
        return cls(TreeEnsemble.fit(matrix[:, :-1], matrix[:, -1]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``quality`` score from 0 to 1. A null text is scored as an empty one."""
        score_udf = sliced_udf(
            lambda texts: pa.array(
                sigmoid(self.forest.margins(_extract_features(texts)))
            ),
            "double",
        )
        return spread(docs).withColumn("quality", score_udf(text_column()))
