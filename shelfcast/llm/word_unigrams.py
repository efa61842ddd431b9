"""A word unigram model with add-half smoothing, used as the baseline for the attention model.

Texts are ASCII-lowercased and split on ASCII whitespace, and each has one additional end-of-text token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import join_on_row_key, row_key
from shelfcast.llm.steps import CheckpointScope, keep
from shelfcast.llm.texts import (
    TokenizedTexts,
    to_struct_array,
    iter_slices,
    text_column,
)
from shelfcast.llm.word_readers import (
    WORD_SLICE_BYTES,
    tokenize_lowercase,
    with_word_features,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sizing import spread

# Words never contain spaces, so this cannot collide with a real word.
_END_TOKEN = " "
# Short words with a relative frequency above 1/N are shipped in the task closure. Fewer than N words can qualify.
_MAX_FREQUENT_WORDS = 4_000_000
_MAX_FREQUENT_WORD_LENGTH = 24


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for [texts] in iter_slices(batch["text"], budget=WORD_SLICE_BYTES):
            words = tokenize_lowercase(texts)
            counts = np.bincount(words.codes.values, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
                pa.array(counts > 0)
            )
            yield pa.record_batch({"word": [_END_TOKEN], "n": [len(texts)]})


@dataclass(frozen=True)
class FrequentWordScorer:
    """Scores the words of each text that appear in ``counts`` and returns the rest as ``rare``.

    A word's ``gain`` is the log10 ratio of its probability to that of an out-of-vocabulary word.
    """

    counts: pa.Table
    returns = "struct<n_tokens: long, n_known: long, gain: double, rare: array<string>>"

    def __call__(self, words: TokenizedTexts) -> pa.Array:
        counts = (
            self.counts["n"]
            .take(pc.index_in(words.vocabulary, self.counts["word"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_codes = words.codes.keep(words.each(counts == 0).values)
        return to_struct_array(
            n_tokens=words.codes.lengths + 1,
            n_known=words.codes.lengths - rare_codes.lengths,
            gain=words.each(np.log10(2 * counts + 1)).sums(),
            rare=pa.ListArray.from_arrays(
                pa.array(rare_codes.offsets, pa.int32()),
                words.vocabulary.take(rare_codes.values),
            ),
        )


@dataclass(frozen=True)
class WordUnigramModel:
    """A unigram model holding the count ``n`` of each ``word`` and the corpus totals of tokens, types and texts."""

    counts: DataFrame
    n_tokens: int
    n_types: int
    n_texts: int

    @classmethod
    def fit(cls, docs: DataFrame) -> WordUnigramModel:
        """Count every token in ``docs``. Null texts are treated as empty."""
        texts_df = spread(docs.select(text_column().alias("text")))
        counts_df = keep(
            texts_df.mapInArrow(_count_words, "word string, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts_df.agg(
            F.sum("n"),
            F.count("*"),
            F.sum(F.when(F.col("word") == _END_TOKEN, F.col("n"))),
        ).first()
        return cls(counts_df, *(total or 0 for total in totals))

    def score(
        self, docs: DataFrame, max_frequent_words: int = _MAX_FREQUENT_WORDS
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and ``unigram_log10``. Null texts are treated as empty."""
        features_df = with_word_features(
            docs.select("doc_id", "text"),
            frequent=self.frequent_words(max_frequent_words),
        )
        with CheckpointScope() as checkpoints:
            materialized_df = checkpoints.store(
                features_df.select(
                    row_key(),
                    "frequent",
                    F.monotonically_increasing_id().alias("serial"),
                )
            )
            return join_on_row_key(
                docs,
                keep(
                    self.with_rare_words(materialized_df)
                    .drop("serial")
                    .dropDuplicates(["row"])
                ),
            )

    def frequent_words(
        self, max_words: int = _MAX_FREQUENT_WORDS
    ) -> FrequentWordScorer:
        """Build a scorer for the frequent words that would skew a join. It holds fewer than ``max_words`` words."""
        frequent_df = self.counts.filter(F.col("n") > self.n_tokens / max_words)
        frequent_df = frequent_df.filter(
            F.octet_length("word") <= _MAX_FREQUENT_WORD_LENGTH
        )
        return FrequentWordScorer(frequent_df.toArrow().combine_chunks())

    def with_rare_words(self, features_df: DataFrame) -> DataFrame:
        """Join in the rare word counts and replace the scorer's ``frequent`` column with those of :meth:`score`.

        ``features_df`` must be materialized and have a unique ``serial`` column.
        """
        rare_df = lookup_join(
            features_df.select("serial", F.explode("frequent.rare").alias("word")),
            self.counts,
            ["word"],
        )
        rare_df = rare_df.groupBy("serial").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(2 * F.col("n") + 1)).alias("rare_gain"),
        )
        oov_log_prob = math.log10(0.5 / (self.n_tokens + 0.5 * (self.n_types + 1)))
        gain = (
            F.col("frequent.gain")
            + F.zeroifnull("rare_gain")
            + math.log10(2 * self.n_texts + 1)
        )
        return features_df.join(rare_df, "serial", "left").select(
            *features_df.drop("frequent").columns,
            "frequent.n_tokens",
            (
                F.col("frequent.n_known")
                + F.zeroifnull("rare_known")
                + min(self.n_texts, 1)
            ).alias("n_known"),
            (gain + oov_log_prob * F.col("frequent.n_tokens")).alias("unigram_log10"),
        )
