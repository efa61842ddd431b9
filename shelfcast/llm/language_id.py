"""Language identification with a recurrent network that classifies each byte of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.descent import Adam
from shelfcast.llm.gru import PAD, ByteGru
from shelfcast.llm.ragged import RaggedArray, concat_ranges
from shelfcast.llm.rows import temp_column_name, with_struct_fields
from shelfcast.llm.texts import to_numpy_mask, to_struct_array, sliced_udf, text_column
from shelfcast.operators.sizing import spread

UNDETERMINED = "und"
_LETTER = r"\p{L}"

# Texts are split into consecutive segments of this many bytes, which are scored in batches.
_SEGMENT_BYTES = 128
_SEGMENTS_PER_BATCH = 512
_EXCERPT_CHARACTERS = 400
_TRAINING_BYTES = 48
_TRAINING_SEGMENTS = 96
_PREDICTION_SCHEMA = "struct<lang_pred: string, lang_score: double, lang_probabilities: map<string, double>>"


def _extract_padded_segments(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, length: int
) -> np.ndarray:
    """Extract each byte range, truncated or padded to ``length``, into an array of shape (time, segment)."""
    indices = starts + np.arange(length)[:, None]
    return np.where(
        indices < stops, data.take(indices, mode="clip").astype(np.intp), PAD
    )


def _sample_excerpts(docs: DataFrame, label_column: str, max_examples: int) -> pa.Table:
    """Sample ``lang`` and a ``text`` excerpt from at most ``max_examples`` documents, roughly balanced by language."""
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"), text_column().alias("text")
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
        .collect()
    )
    fractions = [
        (lang, max_examples / len(lang_counts) / count) for lang, count in lang_counts
    ]
    fractions = docs.sparkSession.createDataFrame(
        fractions, "lang string, share double"
    )
    uniform_hash = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    )
    return (
        labelled.join(F.broadcast(fractions), "lang")
        .filter(uniform_hash < F.col("share"))
        .select("lang", F.substring("text", start, _EXCERPT_CHARACTERS).alias("text"))
        .distinct()
        .filter(F.col("text").rlike(_LETTER))
        .orderBy(F.xxhash64("text"), "lang")
        .limit(max_examples)
        .toArrow()
    )


def _train(
    excerpts: RaggedArray, labels: np.ndarray, hidden: int, steps: int
) -> ByteGru:
    """Train a network on random segments of the excerpts, sampling each language with equal probability."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    network = ByteGru.initial(len(class_counts), hidden, rng)
    optimiser = Adam(network.weights)
    sampling_probs = 1 / (len(class_counts) * class_counts[labels])
    for step in range(steps):
        indices = rng.choice(len(labels), _TRAINING_SEGMENTS, p=sampling_probs)
        # Include some short segments so the model also learns to classify short texts.
        lengths = np.minimum(
            rng.integers(4, 4 * _TRAINING_BYTES, len(indices)), _TRAINING_BYTES
        )
        lengths = np.minimum(lengths, excerpts.lengths[indices])
        starts = rng.integers(
            excerpts.offsets[indices], excerpts.offsets[indices + 1] - lengths + 1
        )
        tokens = _extract_padded_segments(
            excerpts.values, starts, starts + lengths, _TRAINING_BYTES
        )
        optimiser.step(
            network.gradients(tokens, labels[indices]),
            0.04 * min(1, 2 * (1 - step / steps)),
        )
    return network


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifies documents into the ``languages`` it was trained on, using only their text."""

    languages: tuple[str, ...]
    network: ByteGru | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_column: str = "lang",
        max_examples: int = 8_000,
        hidden: int = 8,
        steps: int = 250,
    ) -> LanguageIdentifier:
        """Train on excerpts from at most ``max_examples`` documents, with languages taken from ``label_column``.

        Rows with no language or no letters are ignored. The defaults for ``hidden`` (units per direction)
        and training ``steps`` suit a handful of languages; increase both for more.
        """
        excerpts = _sample_excerpts(docs, label_column, max_examples)
        if not excerpts.num_rows:
            return cls((), None)
        languages, labels = np.unique(excerpts["lang"].to_numpy(), return_inverse=True)
        texts = RaggedArray.from_bytes(excerpts["text"].combine_chunks())
        return cls(tuple(languages), _train(texts, labels, hidden, steps))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_probabilities`` (averaged over bytes), the top prediction ``lang_pred`` and its ``lang_score``.

        Ties are broken alphabetically. Texts that are null or have no letters get ``und`` with score 0,
        as do all texts if the model has no languages.
        """
        return with_struct_fields(
            spread(docs), sliced_udf(self._guesses, _PREDICTION_SCHEMA)(text_column())
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents whose top language probability is at least ``min_score``, leaving them unchanged.

        If the model has no languages, texts cannot be scored, so every text containing a letter is kept.
        """
        if not self.languages:
            return docs.filter(text_column().rlike(_LETTER))
        temp_column = temp_column_name()
        pred = F.col(temp_column)
        scored = spread(docs).withColumn(
            temp_column, sliced_udf(self._guesses, _PREDICTION_SCHEMA)(text_column())
        )
        return scored.filter(
            (pred["lang_pred"] != UNDETERMINED) & (pred["lang_score"] >= min_score)
        ).drop(temp_column)

    def _pooled(self, texts: RaggedArray) -> np.ndarray:
        counts = -(-texts.lengths // _SEGMENT_BYTES)
        doc_idx = np.repeat(np.arange(len(texts)), counts)
        starts = texts.offsets[doc_idx] + _SEGMENT_BYTES * concat_ranges(0, counts)
        stops = texts.offsets[doc_idx + 1]
        totals = np.zeros((len(texts), len(self.languages)))
        for offset in (
            range(0, len(doc_idx), _SEGMENTS_PER_BATCH) if self.network else ()
        ):
            batch = slice(offset, offset + _SEGMENTS_PER_BATCH)
            probs = self.network.probabilities(
                _extract_padded_segments(
                    texts.values, starts[batch], stops[batch], _SEGMENT_BYTES
                )
            )
            np.add.at(totals, doc_idx[batch], probs.sum(axis=1).T)
        return np.minimum(totals / np.maximum(texts.lengths, 1)[:, None], 1)

    def _guesses(self, texts: pa.Array) -> pa.Array:
        probs = (
            self._pooled(RaggedArray.from_bytes(texts))
            * to_numpy_mask(pc.match_substring_regex(texts, _LETTER))[:, None]
        )
        scores = np.column_stack([np.zeros(len(texts)), probs])
        offsets = pa.array(np.arange(len(texts) + 1) * len(self.languages), pa.int32())
        keys = pa.array(self.languages * len(texts), pa.string())
        return to_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            lang_score=scores.max(axis=1),
            lang_probabilities=pa.MapArray.from_arrays(
                offsets, keys, pa.array(probs.ravel())
            ),
        )
